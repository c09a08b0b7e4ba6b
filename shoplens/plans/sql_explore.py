"""Reference SQL (DuckDB dialect) for the exploratory jobs."""

from shoplens.plans.sql_core import with_base


def _nulls(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_PER_COLUMN_SQL = "\nUNION ALL\n".join(
    [
        _nulls("purchases", ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                             "order_delivered_customer_date", "order_estimated_delivery_date"]),
        _nulls("buyers", ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]),
        _nulls("purchase_lines", ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                                  "freight_value"]),
        _nulls("products", ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                            "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                            "product_width_cm"]),
        _nulls("reviews", ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                           "review_creation_date", "review_answer_timestamp"]),
    ]
)

_HIST = """
WITH per_order AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY order_id),
hist AS (SELECT CAST(n AS INTEGER) AS lines, count(*) AS orders, n * count(*) AS line_rows FROM per_order GROUP BY n)
"""

LINES_PER_ORDER_HISTOGRAM_SQL = _HIST + "SELECT lines, orders, CAST(line_rows AS BIGINT) AS line_rows FROM hist"

TOP_LINE_COUNT_SHARE_SQL = _HIST + """,
top AS (SELECT lines, line_rows FROM hist ORDER BY line_rows DESC, lines LIMIT 7)
SELECT lines, CAST(line_rows AS BIGINT) AS line_rows, 100.0 * line_rows / (SELECT sum(line_rows) FROM top) AS share_pct FROM top"""

TOP_CUSTOMERS_BY_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY accounts DESC, customer_unique_id) AS INTEGER) AS rank, customer_unique_id, accounts
FROM (SELECT customer_unique_id, count(*) AS accounts FROM (SELECT DISTINCT * FROM buyers) GROUP BY customer_unique_id)
ORDER BY accounts DESC, customer_unique_id LIMIT 30"""

REVIEW_SCORE_HISTOGRAM_SQL = """
SELECT review_score, count(*) AS reviews FROM (SELECT DISTINCT * FROM reviews)
WHERE review_score IS NOT NULL GROUP BY review_score"""

SALES_TOTALS_SQL = with_base(
    """SELECT sum(price - freight_value) AS earnings, sum(freight_value) AS freight, sum(price) AS total_price
FROM lines WHERE product_id IN (SELECT product_id FROM interactions)"""
)

REVENUE_BY_YEAR_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines), p AS (SELECT DISTINCT * FROM purchases), b AS (SELECT DISTINCT * FROM buyers),
j AS (
  SELECT strftime(p.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y') AS year,
         strftime(p.order_purchase_timestamp AT TIME ZONE 'UTC', '%m') AS month, l.price, l.freight_value
  FROM l JOIN p ON l.order_id = p.order_id
  WHERE p.customer_id IN (SELECT customer_id FROM b))
SELECT year, month, sum(price) AS revenue, sum(freight_value) AS freight FROM j WHERE year > '2016' GROUP BY year, month"""

_CITY = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines), p AS (SELECT DISTINCT * FROM purchases), b AS (SELECT DISTINCT * FROM buyers),
tr AS (SELECT product_category_name, min(product_category_name_english) AS en FROM category_names GROUP BY 1),
cs AS (
  SELECT b.customer_city, tr.en AS category, count(*) AS sales
  FROM l JOIN p ON l.order_id = p.order_id JOIN b ON b.customer_id = p.customer_id
  JOIN products pr ON pr.product_id = l.product_id
  JOIN tr ON tr.product_category_name = pr.product_category_name
  WHERE b.customer_city IS NOT NULL GROUP BY 1, 2)
"""

CITY_CATEGORY_SALES_SQL = _CITY + "SELECT customer_city, category, sales FROM cs"

TOP_CATEGORY_PER_CITY_SQL = _CITY + """
SELECT customer_city, category, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_city ORDER BY sales DESC, category) AS k FROM cs) WHERE k = 1"""

ORDER_DRILLDOWN_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines), r AS (SELECT DISTINCT * FROM reviews),
o AS (SELECT min(order_id) AS oid FROM purchase_lines),
sc AS (
  SELECT list(review_score ORDER BY review_score) FILTER (WHERE review_score IS NOT NULL) AS s
  FROM r WHERE order_id = (SELECT oid FROM o))
SELECT l.order_id, l.order_item_id, l.product_id, l.price, pr.product_category_name,
  coalesce((SELECT s FROM sc), []::INTEGER[]) AS review_scores
FROM l LEFT JOIN products pr ON pr.product_id = l.product_id
WHERE l.order_id = (SELECT oid FROM o)"""

PRODUCT_VALUE_PER_LINE_SQL = """
SELECT order_id, order_item_id, product_id, price, freight_value, price - freight_value AS product_value
FROM (SELECT DISTINCT * FROM purchase_lines)"""

CITY_SALES_NORMALISED_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases), b AS (SELECT DISTINCT * FROM buyers),
j AS (
  SELECT regexp_replace(trim(lower(strip_accents(b.customer_city))), '\\s+', ' ', 'g') AS city_key,
    b.customer_state, p.order_id, b.customer_unique_id
  FROM p JOIN b ON p.customer_id = b.customer_id WHERE b.customer_city IS NOT NULL)
SELECT city_key, customer_state, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons
FROM j GROUP BY city_key, customer_state"""

REVENUE_MONTH_BY_YEAR_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines), p AS (SELECT DISTINCT * FROM purchases), b AS (SELECT DISTINCT * FROM buyers),
j AS (
  SELECT strftime(p.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y') AS year,
         strftime(p.order_purchase_timestamp AT TIME ZONE 'UTC', '%m') AS month, l.price
  FROM l JOIN p ON l.order_id = p.order_id
  WHERE p.customer_id IN (SELECT customer_id FROM b))
SELECT month,
  sum(price) FILTER (WHERE year = '2017') AS "2017",
  sum(price) FILTER (WHERE year = '2018') AS "2018"
FROM j WHERE year > '2016' GROUP BY month"""

SELLER_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines)
SELECT seller_id, sum(price) AS revenue, sum(freight_value) AS freight, count(*) AS lines,
  sum(price) * 100.0 / (SELECT sum(price) FROM l) AS revenue_share_pct
FROM l GROUP BY seller_id"""

DELIVERY_DELAY_BY_STATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases), b AS (SELECT DISTINCT * FROM buyers)
SELECT b.customer_state,
  CAST(year(p.order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year,
  CAST(month(p.order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS month,
  count(*) AS delivered_orders,
  avg((epoch_us(p.order_delivered_customer_date) - epoch_us(p.order_purchase_timestamp)) / 86400000000.0) AS mean_delivery_days,
  avg((epoch_us(p.order_delivered_customer_date) - epoch_us(p.order_estimated_delivery_date)) / 86400000000.0) AS mean_delay_days,
  count(*) FILTER (WHERE p.order_delivered_customer_date > p.order_estimated_delivery_date) AS late_orders
FROM p JOIN b ON p.customer_id = b.customer_id
WHERE p.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2, 3"""

REVIEW_TEXT_LENGTH_BY_SCORE_SQL = """
SELECT review_score, count(*) AS reviews, count(review_comment_title) AS with_title,
  count(review_comment_message) AS with_message, avg(length(review_comment_message)) AS mean_message_chars
FROM (SELECT DISTINCT * FROM reviews) WHERE review_score IS NOT NULL GROUP BY review_score"""
