"""shoplens: collaborative filtering and sales analytics for marketplace order data on Spark.

The library turns raw order tables (purchases, buyers, purchase lines, products,
reviews, category names) into an interaction table, sparse customer-by-product
rating cells, user and item similarities (cosine, adjusted cosine, Triangle-prime,
URP, ITR), top-k recommendations for every customer in one distributed job, and
the reports built on them: category hit rates, monthly revenue uplift, exploratory
aggregates and market-basket association rules.

Every operator is a plain function from DataFrames to a DataFrame written with
built-in Spark operators; nothing is collected to the driver.
"""

from shoplens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
