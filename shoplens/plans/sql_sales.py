"""Reference SQL (DuckDB dialect) for the monthly sales jobs."""

from shoplens.plans.sql_core import with_base

_SALES = """,
sales AS (
  SELECT customer_unique_id, product_id, order_purchase_timestamp, price FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id, product_id
                                 ORDER BY order_purchase_timestamp, price) AS k
    FROM filtered) WHERE k = 1),
dated AS (
  SELECT *, CAST(year(order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year,
    CAST(month(order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS month
  FROM sales),
ms AS (SELECT * FROM dated WHERE year IN (2017, 2018))
"""

MONTHLY_REVENUE_SQL = with_base(
    _SALES + "SELECT year, month, sum(price) AS revenue, count(*) AS sales FROM ms GROUP BY year, month"
)

MONTHLY_PURCHASERS_SQL = with_base(
    _SALES
    + "SELECT year, month, customer_unique_id, count(*) AS purchases FROM ms GROUP BY year, month, customer_unique_id"
)


def _expected_uplift() -> str:
    from shoplens.plans.sql_clusters import FALLBACK_CTES, with_clusters

    return with_clusters(
        FALLBACK_CTES
        + _SALES
        + """,
best AS (
  SELECT customer_unique_id, price FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY round(score, 9) DESC, product_id) AS k FROM fb)
  WHERE k = 1),
offers AS (SELECT ms.year, ms.month, best.price AS offer_price FROM ms JOIN best ON best.customer_unique_id = ms.customer_unique_id),
tot AS (SELECT year, month, count(*) AS n, sum(offer_price) AS v FROM offers GROUP BY year, month),
rev AS (SELECT year, month, sum(price) AS revenue FROM ms GROUP BY year, month),
grid AS (
  SELECT p.pct, rev.year, rev.month, rev.revenue, coalesce(tot.n, 0) AS n, tot.v
  FROM rev LEFT JOIN tot ON tot.year = rev.year AND tot.month = rev.month,
  (SELECT CAST(unnest(range(0, 101, 10)) AS INTEGER) AS pct) p),
q AS (
  SELECT *, CASE WHEN n > 0 AND n < 5 AND pct <= 10 THEN 1
                 ELSE CAST(round_even(CAST(n * pct AS DECIMAL(30, 0)) / 100, 0) AS BIGINT) END AS accepted
  FROM grid)
SELECT pct, year, month, CAST(n AS BIGINT) AS offers, CAST(accepted AS BIGINT) AS accepted,
  CASE WHEN n > 0 THEN accepted / n * v ELSE 0.0 END AS expected_amount,
  CASE WHEN n > 0 THEN accepted / n * v ELSE 0.0 END * 100 / revenue AS expected_uplift_pct
FROM q"""
    )


EXPECTED_UPLIFT_BY_PERCENTAGE_SQL = _expected_uplift()
