"""Reference SQL (DuckDB dialect) for the title-rating jobs, over dense viewer vectors."""

_BASE = """
WITH tr AS (SELECT DISTINCT * FROM title_ratings),
latest AS (
  SELECT user_name, title, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name, title ORDER BY rated_at DESC) AS k FROM tr)
  WHERE k = 1 AND rating IS NOT NULL),
tc AS (SELECT user_name AS u, title AS i, CAST(rating AS DOUBLE) AS r FROM latest),
tm AS (SELECT i, count(*) AS raters, avg(r) AS m FROM tc GROUP BY i),
tu AS (SELECT DISTINCT u FROM tc),
tdense AS (
  SELECT tu.u, tm.i, coalesce(c.r, tm.m) AS x, c.r IS NOT NULL AS rated, coalesce(c.r, 0.0) AS z
  FROM tu CROSS JOIN tm LEFT JOIN tc c ON c.u = tu.u AND c.i = tm.i),
tn AS (SELECT u, sqrt(sum(x * x)) AS n, list(x ORDER BY i) AS v FROM tdense GROUP BY u),
tsim AS (
  SELECT a.u AS ua, b.u AS ub, list_inner_product(a.v, b.v) / (a.n * b.n) AS s
  FROM tn a JOIN tn b ON a.u <> b.u)
"""

TITLE_RATINGS_LATEST_SQL = _BASE + "SELECT user_name, title, rating, rated_at FROM latest"

TITLE_ITEM_MEANS_SQL = _BASE + "SELECT i AS title, raters, m AS mean_rating FROM tm"

TITLE_USER_NEIGHBOURS_SQL = _BASE + """
SELECT user_name, CAST(k AS INTEGER) AS rank, neighbour, similarity FROM (
  SELECT ua AS user_name, ub AS neighbour, s AS similarity,
    row_number() OVER (PARTITION BY ua ORDER BY round(s, 9) DESC, ub) AS k FROM tsim)
WHERE k <= 10"""

TITLE_RECOMMENDATIONS_SQL = _BASE + """,
sc AS (
  SELECT d.u, d.i, sum(t.s * c.r) / m.raters AS score
  FROM tdense d JOIN tm m ON m.i = d.i JOIN tc c ON c.i = d.i JOIN tsim t ON t.ua = d.u AND t.ub = c.u
  WHERE NOT d.rated GROUP BY d.u, d.i, m.raters)
SELECT user_name, title, score, CAST(round_even(round(score, 9), 0) AS INTEGER) AS inferred_rating FROM (
  SELECT u AS user_name, i AS title, score,
    row_number() OVER (PARTITION BY u ORDER BY round(score, 9) DESC, i) AS k FROM sc)
WHERE k <= 2"""

TITLE_ITEM_ITR_SQL = _BASE + """,
iv AS (
  SELECT d.i, list(d.z ORDER BY d.u) AS v, sqrt(sum(d.z * d.z)) AS n FROM tdense d GROUP BY d.i),
istat AS (SELECT i, avg(r) AS mu, stddev_pop(r) AS sd FROM tc GROUP BY i),
p AS (
  SELECT a.i AS ia, b.i AS ib,
    CASE WHEN a.n + b.n > 0 THEN 1 - list_distance(a.v, b.v) / (a.n + b.n) END AS triangle,
    1 - 1 / (1 + exp(-abs(sa.mu - sb.mu) * abs(sa.sd - sb.sd))) AS urp
  FROM iv a JOIN iv b ON a.i < b.i JOIN istat sa ON sa.i = a.i JOIN istat sb ON sb.i = b.i)
SELECT ia AS title_a, ib AS title_b, triangle, urp, triangle * urp AS itr FROM p"""

TITLE_USER_ANGLE_SQL = _BASE + """,
axes AS (
  SELECT i, row_number() OVER (ORDER BY c DESC, i) AS k FROM (SELECT i, count(*) AS c FROM tc GROUP BY i)
  ORDER BY c DESC, i LIMIT 2),
xr AS (SELECT u, CAST(r AS INTEGER) AS x FROM tc WHERE i = (SELECT i FROM axes WHERE k = 1)),
yr AS (SELECT u, CAST(r AS INTEGER) AS y FROM tc WHERE i = (SELECT i FROM axes WHERE k = 2))
SELECT xr.u AS user_name, x AS x_rating, y AS y_rating, degrees(atan(CAST(y AS DOUBLE) / x)) AS angle_deg
FROM xr JOIN yr ON xr.u = yr.u"""
