"""Reference SQL (DuckDB dialect) for the market-basket jobs.

Frequent itemsets are grown level by level in a recursive query (apriori style): a set
is extended by a larger frequent single item and kept when enough baskets contain it.
"""

from shoplens.plans.sql_core import with_base

_GROCERY = """
gb AS (
  SELECT basket_no,
    coalesce(list_sort(list_distinct(list_filter(
      list_transform(goods, lambda g: regexp_replace(g, '^\\s+|\\s+$', '', 'g')),
      lambda g: g IS NOT NULL AND g <> ''))), []::VARCHAR[]) AS goods
  FROM market_baskets)
"""

GROCERY_BASKETS_SQL = "WITH " + _GROCERY + "SELECT basket_no, goods, CAST(len(goods) AS INTEGER) AS size FROM gb"


def _itemsets(baskets: str, items: str, weight: str) -> str:
    return f""",
tx AS (SELECT {items} AS items, {weight} AS w FROM {baskets}),
total AS (SELECT sum(w) AS n FROM tx),
singles AS (
  SELECT g, sum(w) AS c FROM (SELECT unnest(items) AS g, w FROM tx) GROUP BY g
  HAVING sum(w) / (SELECT n FROM total) >= 0.0045),
sets(items, last, c) AS (
  SELECT [g], g, c FROM singles
  UNION ALL
  SELECT cand, last, c FROM (
    SELECT list_append(s.items, f.g) AS cand, f.g AS last, sum(tx.w) AS c
    FROM sets s JOIN singles f ON f.g > s.last
    JOIN tx ON list_has_all(tx.items, list_append(s.items, f.g))
    GROUP BY 1, 2)
  WHERE c / (SELECT n FROM total) >= 0.0045),
itemsets AS (SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(c AS BIGINT) AS baskets, c / (SELECT n FROM total) AS support FROM sets)
"""


def _rules() -> str:
    return """,
splits AS (
  SELECT items, support, baskets, unnest(range(1, (1 << size) - 1)) AS mask FROM itemsets WHERE size >= 2),
sides AS (
  SELECT support, baskets,
    list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS antecedent,
    list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 0) AS consequent
  FROM splits),
rules AS (
  SELECT sd.antecedent, sd.consequent, sd.support, sd.baskets / a.baskets AS confidence,
    (sd.baskets * total.n) / (a.baskets * c.baskets) AS lift,
    5 * sd.baskets >= a.baskets AND sd.baskets * total.n >= 3 * a.baskets * c.baskets AS kept
  FROM sides sd JOIN itemsets a ON a.items = sd.antecedent JOIN itemsets c ON c.items = sd.consequent, total)
"""


GROCERY_FREQUENT_ITEMSETS_SQL = (
    "WITH RECURSIVE " + _GROCERY + _itemsets("gb", "goods", "1") + "SELECT items, size, baskets, support FROM itemsets"
)

GROCERY_ASSOCIATION_RULES_SQL = (
    "WITH RECURSIVE "
    + _GROCERY
    + _itemsets("gb", "goods", "1")
    + _rules()
    + "SELECT antecedent, consequent, support, confidence, lift FROM rules WHERE kept"
)

TOP_RULES_BY_LIFT_SQL = (
    "WITH RECURSIVE "
    + _GROCERY
    + _itemsets("gb", "goods", "1")
    + _rules()
    + """
SELECT CAST(row_number() OVER (ORDER BY lift DESC, support DESC, antecedent, consequent) AS INTEGER) AS rank,
  antecedent, consequent, support, confidence, lift
FROM rules WHERE kept
ORDER BY lift DESC, support DESC, antecedent, consequent LIMIT 5"""
)

_CUSTOMER = """,
cb AS (
  SELECT customer_unique_id, list_sort(list_distinct(list(product_id))) AS products, count(*) AS weight
  FROM interactions GROUP BY customer_unique_id)
"""

CUSTOMER_BASKETS_SQL = with_base(_CUSTOMER + "SELECT customer_unique_id, products, weight FROM cb")

# Customer rules from itemsets of one or two products (weighted baskets).
CUSTOMER_PAIR_RULES_SQL = with_base(
    _CUSTOMER
    + """,
tot AS (SELECT sum(weight) AS n FROM cb),
ci AS (SELECT customer_unique_id, unnest(products) AS p, weight FROM cb),
s1 AS (SELECT p, sum(weight) AS c FROM ci GROUP BY p HAVING sum(weight) / (SELECT n FROM tot) >= 0.0045),
s2 AS (
  SELECT a.p AS a, b.p AS b, sum(a.weight) AS c
  FROM ci a JOIN ci b ON a.customer_unique_id = b.customer_unique_id AND a.p < b.p
  WHERE a.p IN (SELECT p FROM s1) AND b.p IN (SELECT p FROM s1)
  GROUP BY a.p, b.p HAVING sum(a.weight) / (SELECT n FROM tot) >= 0.0045),
rules AS (
  SELECT [s2.a] AS antecedent, [s2.b] AS consequent, s2.c / tot.n AS support,
    s2.c / sa.c AS confidence, (s2.c * tot.n) / (sa.c * sb.c) AS lift, 5 * s2.c >= sa.c AND s2.c * tot.n >= 3 * sa.c * sb.c AS kept
  FROM s2 JOIN s1 sa ON sa.p = s2.a JOIN s1 sb ON sb.p = s2.b, tot
  UNION ALL
  SELECT [s2.b], [s2.a], s2.c / tot.n, s2.c / sb.c, (s2.c * tot.n) / (sa.c * sb.c), 5 * s2.c >= sb.c AND s2.c * tot.n >= 3 * sa.c * sb.c
  FROM s2 JOIN s1 sa ON sa.p = s2.a JOIN s1 sb ON sb.p = s2.b, tot)
SELECT antecedent, consequent, support, confidence, lift FROM rules WHERE kept"""
)

SIZABLE_BASKET_COUNT_SQL = "WITH " + _GROCERY + "," + with_base(
    _CUSTOMER
    + """
SELECT 'grocery' AS source, count(*) AS baskets, count(*) FILTER (WHERE len(goods) > 1) AS sizable FROM gb
UNION ALL
SELECT 'customer', CAST(coalesce(sum(weight), 0) AS BIGINT), CAST(coalesce(sum(weight) FILTER (WHERE weight > 1), 0) AS BIGINT) FROM cb"""
)[len("WITH "):]

# every closed set is an intersection of baskets
CUSTOMER_CLOSED_ITEMSETS_SQL = f"""
WITH RECURSIVE baskets AS (SELECT products, sum(weight) AS weight FROM ({CUSTOMER_BASKETS_SQL}) GROUP BY products),
common AS (
  SELECT products FROM baskets
  UNION SELECT list_sort(list_intersect(c.products, b.products)) FROM common c, baskets b),
weighed AS (
  SELECT c.products, CAST(sum(b.weight) AS BIGINT) AS weight
  FROM common c JOIN baskets b ON list_has_all(b.products, c.products) WHERE len(c.products) > 0 GROUP BY c.products)
SELECT products, CAST(len(products) AS INTEGER) AS size, weight, weight / (SELECT sum(weight) FROM baskets) AS support
FROM weighed WHERE weight * 10000 >= 45 * (SELECT sum(weight) FROM baskets)
"""
