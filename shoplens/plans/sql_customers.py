"""Reference SQL (DuckDB dialect) for the jobs on all customers of the shop."""

from shoplens.plans.sql_core import with_base
from shoplens.plans.sql_recommendations import RECOMMEND_ALL_CUSTOMERS_SQL

CUSTOMER_VALUE_SCORES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, order_item_id, price FROM purchase_lines),
paid AS (SELECT order_id, sum(price) AS paid FROM lines GROUP BY order_id),
orders AS (
  SELECT b.customer_unique_id, CAST(p.order_purchase_timestamp AS DATE) AS day, d.paid
  FROM (SELECT DISTINCT * FROM purchases) p JOIN buyers b ON b.customer_id = p.customer_id LEFT JOIN paid d ON d.order_id = p.order_id),
customers AS (
  SELECT customer_unique_id, CAST(date_diff('day', max(day), (SELECT max(day) FROM orders)) AS INTEGER) AS days_since,
    count(*) AS orders, round(coalesce(sum(paid), 0), 2) AS spent
  FROM orders GROUP BY customer_unique_id)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM customers
"""

NEXT_CATEGORY_PURCHASES_SQL = """
WITH kinds AS (
  SELECT DISTINCT l.order_id, p.product_category_name AS c
  FROM purchase_lines l JOIN products p ON p.product_id = l.product_id WHERE p.product_category_name IS NOT NULL),
orders AS (
  SELECT b.customer_unique_id AS u, p.order_id AS o, epoch_us(p.order_purchase_timestamp) AS t
  FROM purchases p JOIN buyers b ON b.customer_id = p.customer_id WHERE p.order_id IN (SELECT order_id FROM kinds)),
steps AS (
  SELECT * FROM (SELECT o, t, lead(o) OVER w AS o2, lead(t) OVER w AS t2 FROM orders WINDOW w AS (PARTITION BY u ORDER BY t, o))
  WHERE o2 IS NOT NULL),
gone AS (SELECT k.c, count(*) AS n FROM steps s JOIN kinds k ON k.order_id = s.o GROUP BY k.c),
came AS (SELECT k.c, count(*) AS n FROM steps s JOIN kinds k ON k.order_id = s.o2 GROUP BY k.c),
pairs AS (
  SELECT a.c AS category, b.c AS next_category, count(*) AS steps, median(s.t2 - s.t) AS m
  FROM steps s JOIN kinds a ON a.order_id = s.o JOIN kinds b ON b.order_id = s.o2 GROUP BY a.c, b.c)
SELECT category, next_category, steps, steps / gone.n AS share,
  steps / gone.n / (came.n / (SELECT count(*) FROM steps)) AS lift, m / 86400000000 AS median_days
FROM pairs JOIN gone ON gone.c = category JOIN came ON came.c = next_category
"""

OFFERS_FOR_EVERY_CUSTOMER_SQL = f"""
WITH personal AS ({RECOMMEND_ALL_CUSTOMERS_SQL}),
english AS (SELECT product_category_name, min(product_category_name_english) AS en FROM category_names GROUP BY product_category_name),
prices AS (
  SELECT product_id, avg(price) AS price FROM (SELECT DISTINCT order_id, order_item_id, product_id, price FROM purchase_lines) GROUP BY product_id),
popular AS (
  SELECT i.product_id, any_value(e.en) AS en, count(*) AS n FROM ({with_base("SELECT * FROM interactions")}) i
  JOIN products p ON p.product_id = i.product_id JOIN english e ON e.product_category_name = p.product_category_name
  WHERE e.en IS NOT NULL GROUP BY i.product_id),
have AS (
  SELECT b.customer_unique_id AS u, l.product_id AS i FROM purchase_lines l
  JOIN purchases p ON p.order_id = l.order_id JOIN buyers b ON b.customer_id = p.customer_id
  UNION SELECT customer_unique_id, product_id FROM personal),
fill AS (
  SELECT c.u, popular.* FROM (SELECT DISTINCT customer_unique_id AS u FROM buyers) c, popular
  WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.u = c.u AND h.i = popular.product_id)),
offers AS (
  SELECT customer_unique_id AS u, product_id, product_category_name, 'personal' AS source, -round(score, 9) AS turn FROM personal
  UNION ALL SELECT u, product_id, en, 'popular', -n FROM fill)
SELECT u AS customer_unique_id, CAST(k AS INTEGER) AS rank, o.product_id, product_category_name, prices.price, source
FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY source, turn, product_id) AS k FROM offers) o
LEFT JOIN prices ON prices.product_id = o.product_id WHERE k <= 2
"""
