"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt

        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def canon(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """Equal as multisets; doubles agree to about ``digits`` decimals.

    Rows are sorted on values rounded coarser than the tolerance and then compared
    pairwise with a tolerance, so a value lying on a rounding boundary (two sums that
    differ in the last bit) does not count as a difference.
    """
    cols, drows = rows_of_duck(con, sql)
    if list(cols) != list(spark_df.columns):
        return False, f"columns differ: spark {spark_df.columns} duck {cols}"
    raw_s = rows_of_spark(spark_df)
    srows, drows_c = canon(raw_s, digits), canon(drows, digits)
    if srows == drows_c:
        return True, f"{len(srows)} rows equal"
    if len(raw_s) == len(drows):
        sfull = sorted((tuple(_norm(v, 12) for v in r) for r in raw_s), key=lambda t: _key(t, digits - 2))
        dfull = sorted((tuple(_norm(v, 12) for v in r) for r in drows), key=lambda t: _key(t, digits - 2))
        if all(_close(a, b, 10.0 ** -digits) for a, b in zip(sfull, dfull)):
            return True, f"{len(sfull)} rows equal within tolerance"
    ss, ds = set(srows), set(drows_c)
    only_s = [r for r in srows if r not in ds][:3]
    only_d = [r for r in drows_c if r not in ss][:3]
    return False, f"spark {len(srows)} rows, duck {len(drows_c)} rows; only spark {only_s}; only duck {only_d}"


def _key(t, digits):
    return tuple((x is None, str(type(x)), str(_norm(x, digits) if isinstance(x, float) else x)) for x in t)
