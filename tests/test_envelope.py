import os
import random

import numpy as np
import pytest
from shoplens.operators.recommend import cosine_scores, top_k
from shoplens.plans.recommendations import recommend_all_customers, recommend_top_k_cosine


def test_limits_give_the_limited_recommendations(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    limited = recommend_all_customers(spark, folder, item_number=500, user_number=1000).collect()
    wanted = recommend_top_k_cosine(spark, folder).collect()
    assert sorted((r.customer_unique_id, r.product_id) for r in limited) == sorted((r.customer_unique_id, r.product_id) for r in wanted)
