"""Reference SQL (DuckDB dialect) for the interaction, cell and matrix jobs.

Each constant states what a job returns in plain relational terms, over views named
like the stored tables. It is written in the dense, direct form (full-row DISTINCT,
cross joins, explicit sums over filled vectors), independent of the closed forms and
key-based shortcuts the Spark jobs use, so the tests compare two different routes.
"""

# Shared common table expressions: interactions, filter, cells, item means, users and
# the dense mean-filled matrix.
BASE_CTES = """
lines AS (SELECT DISTINCT * FROM purchase_lines),
rv AS (SELECT DISTINCT * FROM reviews),
pu AS (SELECT DISTINCT * FROM purchases),
bu AS (SELECT DISTINCT * FROM buyers),
interactions AS (
  SELECT p.order_purchase_timestamp, b.customer_unique_id, l.product_id, l.price, r.review_score
  FROM pu p JOIN bu b ON p.customer_id = b.customer_id
  JOIN lines l ON l.order_id = p.order_id
  JOIN rv r ON r.order_id = p.order_id),
top_items AS (
  SELECT product_id FROM interactions GROUP BY product_id
  ORDER BY count(*) DESC, product_id LIMIT 500),
kept AS (SELECT * FROM interactions WHERE product_id IN (SELECT product_id FROM top_items)),
top_users AS (
  SELECT customer_unique_id, count(*) AS cnt FROM kept GROUP BY customer_unique_id
  ORDER BY cnt DESC, customer_unique_id LIMIT 1000),
filtered AS (
  SELECT k.order_purchase_timestamp, k.customer_unique_id, k.product_id, k.price, k.review_score, t.cnt AS "count"
  FROM kept k JOIN top_users t ON k.customer_unique_id = t.customer_unique_id),
cells AS (
  SELECT customer_unique_id AS u, product_id AS i, avg(review_score) AS r
  FROM filtered WHERE review_score IS NOT NULL GROUP BY 1, 2),
item_means AS (SELECT i, count(*) AS raters, avg(r) AS m FROM cells GROUP BY i),
users AS (SELECT DISTINCT u FROM cells),
dense AS (
  SELECT us.u, im.i, coalesce(c.r, im.m) AS x, c.r IS NOT NULL AS rated, im.m, c.r
  FROM users us CROSS JOIN item_means im
  LEFT JOIN cells c ON c.u = us.u AND c.i = im.i)
"""


def with_base(body: str) -> str:
    return "WITH " + BASE_CTES + body


BUILD_INTERACTIONS_SQL = with_base("SELECT * FROM interactions")

TOP_FILTER_INTERACTIONS_SQL = with_base("SELECT * FROM filtered")

BUILD_RATING_CELLS_SQL = with_base(
    "SELECT u AS customer_unique_id, i AS product_id, r AS rating FROM cells"
)

ITEM_RATING_MEANS_SQL = with_base("SELECT i AS product_id, raters, m AS item_mean FROM item_means")

USER_INDEX_SQL = with_base(
    "SELECT u AS customer_unique_id, CAST(row_number() OVER (ORDER BY u) - 1 AS INTEGER) AS customer_idx FROM users"
)

CATEGORY_TRANSLATION_SQL = """
SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
FROM category_names GROUP BY product_category_name
"""

TRANSLATED_PRODUCT_CATEGORIES_SQL = """
WITH tr AS (
  SELECT product_category_name, min(product_category_name_english) AS en
  FROM category_names GROUP BY product_category_name)
SELECT p.product_id, p.product_category_name, tr.en AS category_english
FROM products p LEFT JOIN tr ON p.product_category_name = tr.product_category_name
"""

IMPUTED_RATING_MATRIX_SQL = with_base(
    "SELECT u AS customer_unique_id, i AS product_id, x AS value, rated FROM dense"
)

ZERO_FILLED_RATING_MATRIX_SQL = with_base(
    "SELECT u AS customer_unique_id, i AS product_id, coalesce(r, 0.0) AS value FROM dense"
)

USER_MEAN_IMPUTED_MATRIX_SQL = with_base(
    """, umean AS (SELECT u, avg(r) AS um FROM cells GROUP BY u)
SELECT d.u AS customer_unique_id, d.i AS product_id, coalesce(d.r, um.um) AS value
FROM dense d JOIN umean um ON d.u = um.u"""
)

USER_MEAN_CENTRED_RATINGS_SQL = with_base(
    """, rowmean AS (SELECT u, avg(x) AS mu FROM dense GROUP BY u)
SELECT d.u AS customer_unique_id, d.i AS product_id, d.x - rm.mu AS centred
FROM dense d JOIN rowmean rm ON d.u = rm.u"""
)

ITEM_MEAN_CENTRED_RATINGS_SQL = with_base(
    """SELECT c.u AS customer_unique_id, c.i AS product_id, c.r - im.m AS deviation
FROM cells c JOIN item_means im ON c.i = im.i"""
)

MISSING_RATERS_PER_ITEM_SQL = with_base(
    "SELECT i AS product_id, raters, (SELECT count(*) FROM users) - raters AS missing FROM item_means"
)

MIN_MAX_NORMALISED_RATINGS_SQL = with_base(
    """, b AS (SELECT min(x) AS lo, max(x) AS hi FROM dense)
SELECT u AS customer_unique_id, i AS product_id,
  CASE WHEN hi = lo THEN NULL ELSE (x - lo) / (hi - lo) END AS normalised,
  CASE WHEN hi = lo THEN NULL ELSE (x - lo) / (hi - lo) * (hi - lo) + lo END AS restored
FROM dense, b"""
)

RATING_CELL_SUMS_SQL = with_base(
    """SELECT customer_unique_id, product_id, sum(review_score) AS score_sum, count(*) AS "rows"
FROM filtered WHERE review_score IS NOT NULL GROUP BY 1, 2"""
)

INTERACTIONS_FOR_YEAR_SQL = with_base(
    """SELECT * FROM interactions
WHERE order_purchase_timestamp >= TIMESTAMPTZ '2017-01-01 00:00:00+00'
  AND order_purchase_timestamp < TIMESTAMPTZ '2018-01-01 00:00:00+00'"""
)

DISTINCT_COUNTS_SQL = with_base(
    """SELECT 'interactions' AS stage, count(*) AS "rows", count(DISTINCT customer_unique_id) AS users,
  count(DISTINCT product_id) AS items FROM interactions
UNION ALL
SELECT 'filtered', count(*), count(DISTINCT customer_unique_id), count(DISTINCT product_id) FROM filtered"""
)

RATING_CELLS_UPSERT_SQL = with_base(
    """SELECT customer_unique_id, product_id, CAST(sum(review_score) AS BIGINT) AS score_sum,
  count(*) AS rated_rows, sum(review_score) / count(*) AS rating
FROM interactions WHERE review_score IS NOT NULL GROUP BY customer_unique_id, product_id"""
)


def _load_row(table: str, parent: str | None = None, key: str | None = None) -> str:
    orphans = "0"
    if parent:
        orphans = (
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) c "
            f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key}))"
        )
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_distinct, CAST({orphans} AS BIGINT) AS orphans"
    )


LOAD_MARKETPLACE_TABLES_SQL = (
    "SELECT table_name, rows_read, rows_distinct, orphans, rows_distinct - orphans AS rows_kept FROM (\n"
    + "\nUNION ALL\n".join(
        [
            _load_row("purchases", "buyers", "customer_id"),
            _load_row("buyers"),
            _load_row("purchase_lines", "purchases", "order_id"),
            _load_row("products"),
            _load_row("reviews", "purchases", "order_id"),
            _load_row("category_names"),
        ]
    )
    + ")"
)
