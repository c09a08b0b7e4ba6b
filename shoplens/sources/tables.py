"""Reading the marketplace tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.sources.schemas import COPY_KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's column names or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``check`` the file's own schema (Parquet footer only, no data is read) must
    carry exactly the declared column names and types, else ``SchemaMismatch``.
    Reading with the declared schema then lets Catalyst prune columns and push
    filters into the scan without any inference pass.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        stored = spark.read.parquet(path).schema
        got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        if got != want:
            raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")
    return spark.read.schema(declared).parquet(path)


def distinct_rows(df: DataFrame, name: str, *cols: str) -> DataFrame:
    """Project ``cols`` (default: all) and count exact repeated rows once.

    The rows are first hash-partitioned on the order, or else on the table's copy key; the
    distinct then runs inside those partitions without a second exchange, and a following
    join on the order reuses the partitioning.
    """
    key = list(COPY_KEYS[name])
    projected = df.select(*(cols or df.columns))
    missing = [k for k in key if k not in projected.columns]
    if missing:
        return projected.distinct()
    return projected.repartition(*(["order_id"] if "order_id" in key else key)).distinct()


class Tables:
    """Lazy accessor for the tables under one folder; each table's reader is made once."""

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.check)
        return self._cache[name]

    def distinct(self, name: str, *cols: str) -> DataFrame:
        return distinct_rows(self[name], name, *cols)


def read_csv_table(spark: SparkSession, path: str, name: str, index_column: bool = False) -> DataFrame:
    """Read table ``name`` from a header CSV export with its declared schema (no inference).

    Columns are matched by header name, in any order; a missing, unknown or repeated one raises
    ``SchemaMismatch``. All files under ``path`` must have the same header. Texts may hold line breaks and
    doubled quotes; ids stay strings, so leading zeros of zip code prefixes survive, and text keeps its
    surrounding white space. An empty cell is null. ``index_column`` skips a first, unnamed column of row numbers.

    Since texts may hold line breaks, Spark reads each file in one task: large exports should come as several files.
    """
    options = {
        "header": True,
        "mode": "FAILFAST",
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    declared = SCHEMAS[name]
    header = spark.read.options(**options).csv(path).columns
    named = header[int(index_column) :]
    if sorted(named) != sorted(declared.names) or (index_column and header[0] != "_c0"):
        raise SchemaMismatch(f"{name}: the header has {header}, declared are {declared.names}")
    first = [StructField("_c0", StringType())] if index_column else []
    rows = spark.read.schema(StructType(first + [declared[n] for n in named])).options(**options).csv(path)
    return rows.select(*declared.names)


def column_report(df: DataFrame, name: str) -> DataFrame:
    """What each column of a table holds: rows, filled cells, different values, and a total.

    The total is the number of characters of texts, the sum of numbers, or the seconds since 1970 of timestamps.
    Cells are counted per column and value first, so that no task holds all values of a column.
    """
    cells = []
    for field in df.schema.fields:
        value = F.col(field.name)
        kind = field.dataType.typeName()
        size = F.char_length(value) if kind == "string" else F.unix_micros(value) / 1e6 if kind == "timestamp" else value
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"), size.cast("double").alias("size")))
    values = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    figures = values.groupBy("column_name").agg(
        F.sum("n").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.sum("size").alias("total"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.lit(df.columns)).alias("column_name"))
    out = names.join(figures, "column_name", "left").fillna(0, ["rows_read", "filled", "distinct_values"])
    return out.select(F.lit(name).alias("table_name"), "column_name", "rows_read", "filled", "distinct_values", "total")


def read_basket_sheet(spark: SparkSession, path: str, width: int = 20) -> DataFrame:
    """Read headerless receipt rows (one basket per record, blanks allowed) into the ``market_baskets``
    shape: basket_no (record position) and goods (all cells, nulls kept, ``width`` cells at least).

    Records may differ in length, whatever the first one has. Cells may hold commas, doubled quotes and line breaks. A first
    pass finds the longest record: Spark gives the text of each record that does not have exactly one cell.
    ``basket_no`` is a unique increasing number in file order (split index in the high
    bits, record within the split in the low bits), assigned without a single-task step. Spark reads each
    file in one task, so large sheets should come as several files.
    """
    options = {"header": False, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    records = spark.read.schema("cell string, record string").options(**options, columnNameOfCorruptRecord="record").csv(path)
    commas = F.length("record") - F.length(F.translate("record", ",", ""))
    longest = (records.agg(F.max(commas), F.count("cell")).first()[0] or 0) + 1
    columns = [f"c{i}" for i in range(max(width, longest))]
    rows = spark.read.schema(StructType([StructField(c, StringType()) for c in columns])).options(**options, maxColumns=len(columns) + 1).csv(path)
    return rows.select(F.monotonically_increasing_id().alias("basket_no"), F.array(*columns).alias("goods"))
