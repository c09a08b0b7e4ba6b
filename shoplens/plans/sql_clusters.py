"""Reference SQL (DuckDB dialect) for the co-purchase cluster jobs.

The cluster cosine is written from its definition split by item: the dot product of the
target's filled vector x_t with a member's filled vector is the sum over the member's
rated items of x_t * rating plus the sum over the other cluster items of x_t * item
mean, so no per-target dense matrix is needed, and the route differs from the
deviation-based closed form of the Spark job.
"""

from shoplens.plans.sql_core import with_base
from shoplens.plans.sql_recommendations import with_scores

CLUSTER_CTES = """,
bp AS (SELECT DISTINCT customer_unique_id AS u, product_id AS i FROM filtered),
rel AS (
  SELECT a.u AS target, b.u AS member, count(*) AS shared_items
  FROM bp a JOIN bp b ON a.i = b.i
  WHERE a.u IN (SELECT u FROM users) GROUP BY a.u, b.u),
dc AS (
  SELECT customer_unique_id AS u, product_id AS i, avg(review_score) AS r
  FROM (SELECT DISTINCT * FROM filtered) WHERE review_score IS NOT NULL GROUP BY 1, 2),
cc AS (SELECT rel.target AS t, rel.member AS v, dc.i, dc.r FROM rel JOIN dc ON dc.u = rel.member),
cim AS (SELECT t, i, avg(r) AS m, count(*) AS raters FROM cc GROUP BY t, i),
ccm AS (SELECT cc.t, cc.v, cc.i, cc.r, cim.m FROM cc JOIN cim ON cim.t = cc.t AND cim.i = cc.i),
own AS (SELECT t, i, r AS rt FROM ccm WHERE v = t),
xt AS (SELECT cim.t, cim.i, cim.m, coalesce(own.rt, cim.m) AS x FROM cim LEFT JOIN own ON own.t = cim.t AND own.i = cim.i),
xtot AS (SELECT t, sum(x * m) AS xm_all, sqrt(sum(x * x)) AS nt, sum(m * m) AS mt FROM xt GROUP BY t),
vs AS (SELECT t, v, sum(r * r) AS rr, sum(m * m) AS mm FROM ccm GROUP BY t, v),
dv AS (
  SELECT c.t, c.v, sum(xt.x * c.r) AS xr, sum(xt.x * c.m) AS xm_v
  FROM ccm c JOIN xt ON xt.t = c.t AND xt.i = c.i GROUP BY c.t, c.v),
csim AS (
  SELECT dv.t, dv.v, (dv.xr + x.xm_all - dv.xm_v) / (x.nt * sqrt(vs.rr + x.mt - vs.mm)) AS s
  FROM dv JOIN xtot x ON x.t = dv.t JOIN vs ON vs.t = dv.t AND vs.v = dv.v),
unrated AS (
  SELECT cim.t, cim.i, cim.raters FROM cim
  WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.t = cim.t AND own.i = cim.i)),
ccos AS (
  SELECT un.t AS u, un.i, sum(s.s * c.r) / un.raters AS score
  FROM unrated un JOIN ccm c ON c.t = un.t AND c.i = un.i JOIN csim s ON s.t = c.t AND s.v = c.v
  GROUP BY un.t, un.i, un.raters),
clater AS (
  SELECT un.t AS u, un.i, coalesce(sum(c.r) FILTER (WHERE c.v > un.t), 0) / un.raters AS score
  FROM unrated un JOIN ccm c ON c.t = un.t AND c.i = un.i GROUP BY un.t, un.i, un.raters)
"""


def with_clusters(body: str) -> str:
    return with_scores(CLUSTER_CTES + body)


def _top2(scores: str) -> str:
    return f"""
SELECT r.u AS customer_unique_id, r.i AS product_id, tr.en AS product_category_name, r.score, mp.price
FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY round(score, 9) DESC, i) AS k FROM {scores}) r
JOIN products p ON p.product_id = r.i
JOIN tr ON tr.product_category_name = p.product_category_name
LEFT JOIN mean_price mp ON mp.product_id = r.i
WHERE r.k <= 2"""


CO_PURCHASE_CLUSTERS_SQL = with_clusters("SELECT target, member, shared_items FROM rel")

CLUSTERED_RATING_CELLS_SQL = with_clusters(
    "SELECT t AS target, v AS member, i AS product_id, r AS rating FROM cc"
)

CLUSTER_COSINE_SIMILARITY_SQL = with_clusters("SELECT t AS target, v AS member, s AS similarity FROM csim")

RECOMMEND_CLUSTERED_COSINE_SQL = with_clusters(_top2("ccos"))

RECOMMEND_CLUSTERED_ITR_SQL = with_clusters(_top2("clater"))

FALLBACK_CTES = f""",
crec AS ({_top2("ccos")}),
prec AS ({_top2("cos_scores")}),
fb AS (
  SELECT *, 'cluster' AS mode FROM crec
  UNION ALL
  SELECT *, 'plain' AS mode FROM prec
  WHERE customer_unique_id NOT IN (SELECT customer_unique_id FROM crec))
"""

RECOMMEND_WITH_FALLBACK_SQL = with_clusters(
    FALLBACK_CTES + "SELECT customer_unique_id, product_id, product_category_name, score, price, mode FROM fb"
)

TOP_RECOMMENDED_PRICE_SQL = with_clusters(
    FALLBACK_CTES
    + """
SELECT customer_unique_id, product_id, price, mode FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY round(score, 9) DESC, product_id) AS k FROM fb)
WHERE k = 1"""
)

_HITS = """,
bought2 AS (
  SELECT c.u AS customer_unique_id, tr.en AS cat,
    row_number() OVER (PARTITION BY c.u ORDER BY round(c.r, 9) DESC, c.i) AS k
  FROM cells c JOIN products p ON p.product_id = c.i
  LEFT JOIN tr ON tr.product_category_name = p.product_category_name),
cats AS (SELECT DISTINCT customer_unique_id, cat FROM bought2 WHERE k <= 2 AND cat IS NOT NULL),
ph AS (
  SELECT r.customer_unique_id, count(*) AS recs, count(c.cat) AS hits
  FROM prec r LEFT JOIN cats c ON c.customer_unique_id = r.customer_unique_id AND c.cat = r.product_category_name
  GROUP BY r.customer_unique_id),
ch AS (
  SELECT r.customer_unique_id, count(*) AS recs, count(c.cat) AS hits
  FROM crec r LEFT JOIN cats c ON c.customer_unique_id = r.customer_unique_id AND c.cat = r.product_category_name
  GROUP BY r.customer_unique_id),
hits AS (
  SELECT us.u AS customer_unique_id,
    CAST(coalesce(ph.recs, 0) AS INTEGER) AS plain_recs, CAST(coalesce(ph.hits, 0) AS INTEGER) AS plain_hits,
    CAST(coalesce(ch.recs, 0) AS INTEGER) AS cluster_recs, CAST(coalesce(ch.hits, 0) AS INTEGER) AS cluster_hits
  FROM users us LEFT JOIN ph ON ph.customer_unique_id = us.u LEFT JOIN ch ON ch.customer_unique_id = us.u)
"""

CATEGORY_HITS_PER_USER_SQL = with_clusters(
    FALLBACK_CTES + _HITS + "SELECT customer_unique_id, plain_recs, plain_hits, cluster_recs, cluster_hits FROM hits"
)

CATEGORY_HIT_TOTALS_SQL = with_clusters(
    FALLBACK_CTES
    + _HITS
    + """SELECT count(*) AS users, CAST(sum(plain_recs) AS BIGINT) AS plain_recs, CAST(sum(plain_hits) AS BIGINT) AS plain_hits,
  CAST(sum(cluster_recs) AS BIGINT) AS cluster_recs, CAST(sum(cluster_hits) AS BIGINT) AS cluster_hits FROM hits"""
)

RECOMMENDATION_DISPLAY_SQL = with_clusters(
    FALLBACK_CTES
    + """,
bought3 AS (
  SELECT c.u AS customer_unique_id, c.i AS product_id, tr.en AS category, c.r AS v, fp.price,
    row_number() OVER (PARTITION BY c.u ORDER BY round(c.r, 9) DESC, c.i) AS k
  FROM cells c JOIN products p ON p.product_id = c.i
  LEFT JOIN tr ON tr.product_category_name = p.product_category_name
  LEFT JOIN first_price fp ON fp.product_id = c.i)
SELECT customer_unique_id, 'bought' AS section, product_id, category,
  CAST(trunc(round(v, 9)) AS INTEGER) AS shown_value, CAST(trunc(round(price, 9)) AS INTEGER) AS shown_price
FROM bought3 WHERE k <= 2
UNION ALL
SELECT customer_unique_id, 'plain', product_id, product_category_name,
  CAST(trunc(round(score, 9)) AS INTEGER), CAST(trunc(round(price, 9)) AS INTEGER) FROM prec
UNION ALL
SELECT customer_unique_id, 'cluster', product_id, product_category_name,
  CAST(round_even(round(score, 9), 0) AS INTEGER), CAST(round_even(round(price, 9), 0) AS INTEGER) FROM crec"""
)

SHARED_PRODUCT_RATINGS_SQL = with_base(
    """,
rated AS (
  SELECT customer_unique_id AS member, product_id, avg(review_score) AS rating
  FROM interactions WHERE review_score IS NOT NULL GROUP BY 1, 2),
bought AS (
  SELECT DISTINCT customer_unique_id AS target, product_id FROM interactions
  WHERE customer_unique_id IN (SELECT u FROM users))
SELECT target, member, product_id, rating FROM bought JOIN rated USING (product_id)"""
)
