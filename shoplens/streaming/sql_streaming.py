"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs: once every
row has arrived they equal batch computations over the whole tables."""

from shoplens.plans.sql_core import BUILD_INTERACTIONS_SQL, with_base

STREAMING_INTERACTIONS_SQL = BUILD_INTERACTIONS_SQL

STREAMING_MONTHLY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines), p AS (SELECT DISTINCT * FROM purchases)
SELECT CAST(year(p.order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year,
  CAST(month(p.order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS month,
  sum(l.price) AS revenue, sum(l.freight_value) AS freight, count(*) AS lines
FROM l JOIN p ON l.order_id = p.order_id GROUP BY 1, 2"""

STREAMING_RATING_CELLS_SQL = with_base(
    """SELECT customer_unique_id, product_id, avg(review_score) AS rating, count(*) AS rated_rows
FROM interactions WHERE review_score IS NOT NULL GROUP BY customer_unique_id, product_id"""
)
