"""Reference SQL (DuckDB dialect) for the similarity and recommendation jobs.

Written over the dense mean-filled matrix ``dense`` of ``sql_core.BASE_CTES``: every
similarity is summed entry by entry over the full vectors, and every score over the
full similarity matrix, so the closed forms of the Spark jobs are checked against the
definitions themselves.
"""

from shoplens.plans.sql_core import with_base

# Per-user statistics and per-pair products of the dense vectors. Each user's vector
# is the list of its filled entries in item order; pair sums use DuckDB's list
# functions over the whole vectors.
PAIR_CTES = """,
norms AS (
  SELECT u, sqrt(sum(x * x)) AS n, avg(x) AS mu, stddev_pop(x) AS sd,
    coalesce(avg(x) FILTER (WHERE x <> 0), 0) AS nz_mu,
    coalesce(stddev_pop(x) FILTER (WHERE x <> 0), 0) AS nz_sd
  FROM dense GROUP BY u),
vecs AS (
  SELECT d.u, list(d.x ORDER BY d.i) AS v, list(d.x - n.mu ORDER BY d.i) AS cv, list(d.x - d.m ORDER BY d.i) AS iv
  FROM dense d JOIN norms n ON d.u = n.u GROUP BY d.u),
pairs AS (
  SELECT a.u AS ua, b.u AS ub,
    list_inner_product(a.v, b.v) AS dot,
    list_distance(a.v, b.v) AS dist,
    list_inner_product(a.cv, b.cv) AS cdot,
    list_inner_product(a.iv, b.iv) AS idot,
    sqrt(list_inner_product(a.cv, a.cv)) AS cna, sqrt(list_inner_product(b.cv, b.cv)) AS cnb,
    sqrt(list_inner_product(a.iv, a.iv)) AS ina, sqrt(list_inner_product(b.iv, b.iv)) AS inb
  FROM vecs a JOIN vecs b ON a.u < b.u),
sims AS (
  SELECT p.ua, p.ub,
    CASE WHEN na.n * nb.n > 0 THEN p.dot / (na.n * nb.n) END AS cosine,
    CASE WHEN p.cna * p.cnb > 0 THEN p.cdot / (p.cna * p.cnb) END AS adjusted,
    CASE WHEN p.ina * p.inb > 0 THEN p.idot / (p.ina * p.inb) END AS item_centred,
    CASE WHEN na.n + nb.n > 0 THEN 1 - p.dist / (na.n + nb.n) END AS triangle,
    1 - 1 / (1 + exp(-abs(na.nz_mu - nb.nz_mu) * abs(na.nz_sd - nb.nz_sd))) AS urp,
    1 - 1 / (1 + exp(abs(na.mu - nb.mu) + abs(na.sd - nb.sd))) AS urp_add
  FROM pairs p JOIN norms na ON na.u = p.ua JOIN norms nb ON nb.u = p.ub)
"""


def with_pairs(body: str) -> str:
    return with_base(PAIR_CTES + body)


USER_COSINE_SIMILARITY_SQL = with_pairs("SELECT ua AS user_a, ub AS user_b, cosine AS similarity FROM sims")
USER_ADJUSTED_COSINE_SQL = with_pairs("SELECT ua AS user_a, ub AS user_b, adjusted AS similarity FROM sims")
ITEM_CENTRED_COSINE_SQL = with_pairs("SELECT ua AS user_a, ub AS user_b, item_centred AS similarity FROM sims")
USER_TRIANGLE_SIMILARITY_SQL = with_pairs("SELECT ua AS user_a, ub AS user_b, triangle FROM sims")
USER_URP_SIMILARITY_SQL = with_pairs("SELECT ua AS user_a, ub AS user_b, urp FROM sims")
USER_ITR_SIMILARITY_SQL = with_pairs(
    "SELECT ua AS user_a, ub AS user_b, triangle, urp, triangle * urp AS itr FROM sims"
)
URP_ADDITIVE_SIMILARITY_SQL = with_pairs("SELECT ua AS user_a, ub AS user_b, urp_add FROM sims")
SIMILAR_USER_PAIRS_ABOVE_THRESHOLD_SQL = with_pairs(
    "SELECT ua AS user_a, ub AS user_b, cosine AS similarity FROM sims WHERE cosine > 0.8"
)

# Directed weights and the weighted mean of raters' ratings for unrated cells.
_SCORE_CTES = """,
directed AS (
  SELECT ua AS u, ub AS v, cosine AS s, triangle * urp AS w FROM sims
  UNION ALL SELECT ub, ua, cosine, triangle * urp FROM sims),
cos_scores AS (
  SELECT d.u, d.i, sum(dr.s * c.r) / im.raters AS score
  FROM dense d JOIN item_means im ON im.i = d.i
  JOIN cells c ON c.i = d.i JOIN directed dr ON dr.u = d.u AND dr.v = c.u
  WHERE NOT d.rated GROUP BY d.u, d.i, im.raters),
sym_scores AS (
  SELECT d.u, d.i, sum(dr.w * c.r) / im.raters AS score
  FROM dense d JOIN item_means im ON im.i = d.i
  JOIN cells c ON c.i = d.i JOIN directed dr ON dr.u = d.u AND dr.v = c.u
  WHERE NOT d.rated GROUP BY d.u, d.i, im.raters),
later_scores AS (
  SELECT d.u, d.i,
    coalesce((SELECT sum(c.r) FROM cells c WHERE c.i = d.i AND c.u > d.u), 0) / im.raters AS score
  FROM dense d JOIN item_means im ON im.i = d.i WHERE NOT d.rated),
tr AS (
  SELECT product_category_name, min(product_category_name_english) AS en
  FROM category_names GROUP BY product_category_name),
mean_price AS (SELECT product_id, avg(price) AS price FROM lines GROUP BY product_id),
first_price AS (
  SELECT product_id, price FROM (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY order_id, order_item_id) AS k
    FROM lines) WHERE k = 1)
"""


def with_scores(body: str) -> str:
    return with_pairs(_SCORE_CTES + body)


def _top2(scores: str) -> str:
    return f"""
SELECT r.u AS customer_unique_id, r.i AS product_id, tr.en AS product_category_name, r.score, mp.price
FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY round(score, 9) DESC, i) AS k FROM {scores}) r
JOIN products p ON p.product_id = r.i
JOIN tr ON tr.product_category_name = p.product_category_name
LEFT JOIN mean_price mp ON mp.product_id = r.i
WHERE r.k <= 2"""


UNRATED_ITEM_SCORES_COSINE_SQL = with_scores(
    "SELECT u AS customer_unique_id, i AS product_id, score FROM cos_scores"
)
UNRATED_ITEM_SCORES_ITR_SQL = with_scores(
    "SELECT u AS customer_unique_id, i AS product_id, score FROM later_scores"
)
ROUNDED_INFERRED_RATINGS_SQL = with_scores(
    """SELECT u AS customer_unique_id, i AS product_id, score, CAST(round_even(round(score, 9), 0) AS INTEGER) AS inferred_rating
FROM cos_scores"""
)
RECOMMEND_TOP_K_COSINE_SQL = with_scores(_top2("cos_scores"))

# Without limits the matrix of all similarities is too large here. The sum over an item's raters is
# taken first, entry by entry of their vectors, and then multiplied with the customer's vector.
_WITHOUT_LIMITS = with_base(
    """,
norms AS (SELECT u, sqrt(sum(x * x)) AS n, list(x ORDER BY i) AS v FROM dense GROUP BY u),
pulls AS (
  SELECT i, list(y ORDER BY j) AS y FROM (
    SELECT c.i, d.i AS j, sum(c.r * d.x / n.n) AS y
    FROM cells c JOIN dense d ON d.u = c.u JOIN norms n ON n.u = c.u GROUP BY c.i, d.i) GROUP BY i),
all_scores AS (
  SELECT n.u, p.i, list_inner_product(n.v, p.y) / (n.n * im.raters) AS score
  FROM norms n CROSS JOIN pulls p JOIN item_means im ON im.i = p.i
  WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.u = n.u AND c.i = p.i)),
tr AS (
  SELECT product_category_name, min(product_category_name_english) AS en
  FROM category_names GROUP BY product_category_name),
mean_price AS (SELECT product_id, avg(price) AS price FROM lines GROUP BY product_id)
"""
).replace(" LIMIT 500", "").replace(" LIMIT 1000", "")
RECOMMEND_ALL_CUSTOMERS_SQL = _WITHOUT_LIMITS + _top2("all_scores")
RECOMMEND_TOP_K_ITR_SQL = with_scores(_top2("later_scores"))
RECOMMEND_TOP_K_ITR_SYMMETRIC_SQL = with_scores(_top2("sym_scores"))

_BOUGHT = """
SELECT c.u AS customer_unique_id, c.i AS product_id,
  CAST(row_number() OVER (PARTITION BY c.u ORDER BY round(c.r, 9) DESC, c.i) AS INTEGER) AS position,
  c.r AS rating, tr.en AS product_category_name, fp.price
FROM cells c JOIN products p ON p.product_id = c.i
LEFT JOIN tr ON tr.product_category_name = p.product_category_name
LEFT JOIN first_price fp ON fp.product_id = c.i"""

BOUGHT_ITEMS_ALL_SQL = with_scores(_BOUGHT)
BOUGHT_ITEMS_TOP_K_SQL = with_scores(
    f"""SELECT customer_unique_id, product_id, rating, product_category_name, price
FROM ({_BOUGHT}) WHERE position <= 2"""
)

KNN_RECOMMENDATIONS_SQL = with_scores(
    """,
nb AS (
  SELECT u, v, s FROM (
    SELECT u, v, s, row_number() OVER (PARTITION BY u ORDER BY round(s, 9) DESC, v) AS k
    FROM directed WHERE s IS NOT NULL) WHERE k <= 100),
nbc AS (SELECT u, count(*) AS kn FROM nb GROUP BY u),
nbx AS (
  SELECT nb.u, dv.i, sum(nb.s * dv.x) AS sx
  FROM nb JOIN dense dv ON dv.u = nb.v GROUP BY nb.u, dv.i),
ks AS (
  SELECT d.u, d.i, nbx.sx / nbc.kn AS score
  FROM dense d JOIN nbx ON nbx.u = d.u AND nbx.i = d.i JOIN nbc ON nbc.u = d.u
  WHERE NOT d.rated)
SELECT customer_unique_id, CAST(k AS INTEGER) AS rank, product_id, score FROM (
  SELECT u AS customer_unique_id, i AS product_id, score,
    row_number() OVER (PARTITION BY u ORDER BY round(score, 9) DESC, i) AS k FROM ks)
WHERE k <= 10"""
)

ITEM_ITR_SIMILARITY_SQL = with_base(
    """,
inorm AS (
  SELECT i, sqrt(sum(x * x)) AS n,
    coalesce(avg(x) FILTER (WHERE x <> 0), 0) AS mu,
    coalesce(stddev_pop(x) FILTER (WHERE x <> 0), 0) AS sd
  FROM dense GROUP BY i),
ivecs AS (SELECT i, list(x ORDER BY u) AS v FROM dense GROUP BY i),
ipairs AS (
  SELECT a.i AS ia, b.i AS ib, list_distance(a.v, b.v) AS dist
  FROM ivecs a JOIN ivecs b ON a.i < b.i),
isims AS (
  SELECT p.ia, p.ib,
    CASE WHEN na.n + nb.n > 0 THEN 1 - p.dist / (na.n + nb.n) END AS triangle,
    1 - 1 / (1 + exp(-abs(na.mu - nb.mu) * abs(na.sd - nb.sd))) AS urp
  FROM ipairs p JOIN inorm na ON na.i = p.ia JOIN inorm nb ON nb.i = p.ib)
SELECT ia AS item_a, ib AS item_b, triangle, urp, triangle * urp AS itr FROM isims"""
)

# Position 0 is the customer whose id sorts first among the rating customers.
RECOMMEND_FOR_CUSTOMER_SQL = with_scores(
    f"""SELECT * FROM ({_top2("cos_scores")}) WHERE customer_unique_id = (SELECT min(u) FROM users)"""
)
