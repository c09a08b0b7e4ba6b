"""Reference SQL (DuckDB dialect) for the jobs on whole orders and the test against later purchases."""

from shoplens.plans.sql_clusters import RECOMMEND_CLUSTERED_COSINE_SQL
from shoplens.plans.sql_core import with_base
from shoplens.plans.sql_recommendations import RECOMMEND_TOP_K_COSINE_SQL

REPEAT_PURCHASE_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT b.customer_unique_id AS c, date_trunc('month', p.order_purchase_timestamp) AS m
  FROM purchases p JOIN buyers b ON b.customer_id = p.customer_id WHERE p.order_purchase_timestamp IS NOT NULL),
first AS (SELECT c, min(m) AS f FROM active GROUP BY c),
sizes AS (SELECT f, count(*) AS n FROM first GROUP BY f)
SELECT strftime(f, '%Y-%m') AS cohort_month, CAST(date_diff('month', f, m) AS INTEGER) AS months_later,
  count(*) AS customers, count(*) / any_value(n) AS share
FROM active JOIN first ON active.c IS NOT DISTINCT FROM first.c JOIN sizes USING (f) GROUP BY f, m
"""

SELLER_DELIVERY_DELAY_SQL = """
WITH sold AS (
  SELECT DISTINCT l.seller_id, p.order_id,
    date_diff('day', CAST(p.order_estimated_delivery_date AS DATE), CAST(p.order_delivered_customer_date AS DATE)) AS past
  FROM purchase_lines l JOIN purchases p ON p.order_id = l.order_id WHERE p.order_delivered_customer_date IS NOT NULL),
sellers AS (
  SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE past > 0) AS late_orders, avg(past) AS mean_days_past
  FROM sold GROUP BY seller_id)
SELECT *, CAST(row_number() OVER (ORDER BY mean_days_past DESC, seller_id) AS INTEGER) AS rank FROM sellers
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM purchase_lines),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together,
  count(*) / any_value(s.n) AS confidence,
  count(*) / any_value(s.n) / (any_value(t.n) / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
JOIN sold s ON s.product_id = a.product_id JOIN sold t ON t.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

_CUTOFF = "TIMESTAMPTZ '2018-06-01 00:00:00+00'"
_ALL = "JOIN rv r ON r.order_id = p.order_id"


def _past(sql: str) -> str:
    return sql.replace(_ALL, f"{_ALL} AND p.order_purchase_timestamp < {_CUTOFF}")


RECOMMENDATION_BACKTEST_SQL = f"""
WITH recs AS (
  SELECT 'plain' AS method, * FROM ({_past(RECOMMEND_TOP_K_COSINE_SQL)})
  UNION ALL SELECT 'clustered', * FROM ({_past(RECOMMEND_CLUSTERED_COSINE_SQL)})),
future AS (SELECT DISTINCT customer_unique_id AS u, product_id AS i FROM ({with_base("SELECT * FROM interactions")})
  WHERE order_purchase_timestamp >= {_CUTOFF}),
english AS (
  SELECT product_category_name, min(product_category_name_english) AS en FROM category_names GROUP BY product_category_name),
kinds AS (
  SELECT DISTINCT f.u, e.en FROM future f JOIN products p ON p.product_id = f.i
  JOIN english e ON e.product_category_name = p.product_category_name),
judged AS (
  SELECT method, customer_unique_id AS u, (customer_unique_id, product_id) IN (SELECT (u, i) FROM future) AS bought,
    (customer_unique_id, product_category_name) IN (SELECT (u, en) FROM kinds) AS alike
  FROM recs WHERE customer_unique_id IN (SELECT u FROM future))
SELECT m.method, count(DISTINCT u) AS customers, count(u) AS recommendations,
  count(*) FILTER (WHERE bought) AS product_hits, count(*) FILTER (WHERE alike) AS category_hits
FROM (VALUES ('plain'), ('clustered')) m(method) LEFT JOIN judged j ON j.method = m.method GROUP BY m.method
"""
