"""Structured Streaming jobs over the order tables arriving as files.

Each job reads the tables with ``readStream`` (declared schemas), keeps its progress
in a checkpoint under the shared checkpoint folder, and writes through a sink that
is exactly-once across stops and restarts:

* ``streaming_interactions`` appends interactions through the file sink, whose
  commit log skips a batch that was already written;
* ``streaming_monthly_revenue`` and ``streaming_rating_cells`` write each micro-batch's
  partial sums under its batch id (a rerun of a batch overwrites the same folder), and
  the current totals are the sums over those deltas.

The parts of an interaction may arrive in any order and arbitrarily late, so every row is kept: as a stored table beside the
progress, which each batch joins with its own rows. Millions of rows take seconds that way. The state of a stream-stream
join, looked up and written row by row, takes minutes.

The revenue job joins within a time bound and keeps its rows in the RocksDB state store. Every batch opens and commits that
state once per state partition, however few rows arrive. So a batch takes many files, up to a number of bytes, and the state
has a few partitions per core.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from shoplens.functions import utc_month, utc_year
from shoplens.operators.indexing import join_small, small_enough
from shoplens.operators.interactions import INTERACTION_COLUMNS
from shoplens.plans.storage import run_folder
from shoplens.session import checkpoint_root
from shoplens.sources import SCHEMAS, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Stored bytes of each table that one batch reads, and state partitions per core.
BATCH_SIZE, STATE_PARTITIONS = 256 << 20, 2
#: What an interaction takes from each table: the key that copies of a row share, and further columns.
PARTS = {
    "purchases": (["order_id"], ["customer_id", "order_purchase_timestamp"]),
    "buyers": (["customer_id"], ["customer_unique_id"]),
    "purchase_lines": (["order_id", "order_item_id"], ["product_id", "price"]),
    "reviews": (["order_id", "review_id"], ["review_score"]),
}


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state has at most ``STATE_PARTITIONS`` partitions per core; a stored stream keeps the number it began with."""
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, min(int(usual), STATE_PARTITIONS * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, usual)


def read_stream(spark: SparkSession, root: str, name: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Stream the files of table ``name`` with its declared schema.

    A table stored as a folder of files is streamed from that folder; a table stored as
    one file beside the others is streamed from the shared folder with a file-name
    filter, since a file stream source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_size)
    path = table_path(root, name)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
    return reader.parquet(path)


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all four tables as one stream, each with the name of its table."""
    tables = [
        read_stream(spark, root, name).select(F.lit(name).alias("source"), *keys, *values) for name, (keys, values) in PARTS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def completed_interactions(arrived: DataFrame, batch_id: int) -> DataFrame:
    """The interactions whose last missing part came with batch ``batch_id``, the latest of the ``arrived`` rows.

    Of copies, the row that came first counts. If the batch concerns few orders, only their rows are joined.
    """
    tables = {name: arrived.where(F.col("source") == name) for name in PARTS}
    if batch_id > 0:
        new = arrived.where(F.col("batch") == batch_id)
        moved = tables["purchases"].join(new.where("source = 'buyers'").select("customer_id"), "customer_id", "left_semi")
        orders = new.select("order_id").union(moved.select("order_id")).dropna().distinct().checkpoint()
        n = orders.count()
        if small_enough(orders, n):
            for name in ("purchases", "purchase_lines", "reviews"):
                tables[name] = join_small(tables[name], orders, "order_id", n, "left_semi")
    parts = []
    for name, (keys, values) in PARTS.items():
        # dealt by the order, so that the join needs no second exchange
        first = tables[name].repartition(keys[0]).groupBy(*keys).agg(F.min(F.struct("batch", *values)).alias("first"))
        parts.append(first.select(*keys, "first.*").withColumnRenamed("batch", f"{name}_batch"))
    purchases, buyers, lines, reviews = parts
    joined = purchases.join(buyers, "customer_id").join(lines, "order_id").join(reviews, "order_id")
    return joined.where(F.greatest(*[f"{name}_batch" for name in PARTS]) == batch_id).select(*INTERACTION_COLUMNS)


def for_new_interactions(spark: SparkSession, root: str, checkpoint: str, use: Callable[[DataFrame, int], None]) -> None:
    """Process every available file and stop; ``use`` gets the new interactions of each batch and the batch's number.

    Calling it again with the same ``checkpoint`` resumes where the last run stopped. A batch that was cut off is
    repeated with the same rows and number, so ``use`` must overwrite what it wrote for that number.
    """
    checkpoint_root(spark)
    stream, stored = arrivals(spark, root), os.path.join(checkpoint, "rows")
    schema = StructType([*stream.schema, StructField("batch", IntegerType())])

    def join(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("source").parquet(os.path.join(stored, f"batch={batch_id}"))
        arrived = spark.read.schema(schema).parquet(stored)
        use(completed_interactions(arrived, batch_id), batch_id)

    writer = stream.writeStream.foreachBatch(join).option("checkpointLocation", os.path.join(checkpoint, "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()


def run_interactions(spark: SparkSession, root: str, out: str, checkpoint: str) -> None:
    """Process every available file into the interaction table at ``out`` and stop.

    Calling it again with the same ``checkpoint`` resumes where the last run stopped. New interactions are stored
    by batch first; the file sink then appends each stored file to the table once.
    """
    new = os.path.join(checkpoint, "new")
    for_new_interactions(spark, root, checkpoint, lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{new}/{batch_id}"))
    writer = (
        spark.readStream.schema(_interaction_schema())
        .parquet(f"{new}/*")
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(checkpoint, "appended"))
        .outputMode("append")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()


def streaming_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interaction table kept up to date from streams of the four order tables."""
    base = run_folder(spark, "stream-interactions")
    out = os.path.join(base, "table")
    run_interactions(spark, root, out, os.path.join(base, "checkpoint"))
    return spark.read.schema(_interaction_schema()).parquet(out)


def _interaction_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("order_purchase_timestamp", T.TimestampType()),
            T.StructField("customer_unique_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("review_score", T.IntegerType()),
        ]
    )


def _write_delta(folder: str):
    """foreachBatch writer: each batch's partial aggregate goes to its own batch-id folder,
    overwritten if the batch is replayed, so a restart never counts a batch twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    return write


def revenue_stream(spark: SparkSession, root: str, late: str = "90 days") -> DataFrame:
    """Purchase lines joined with their purchases, purchases accepted up to ``late`` behind
    the newest purchase time seen (the watermark)."""
    purchases = (
        read_stream(spark, root, "purchases")
        .select("order_id", "order_purchase_timestamp")
        .withWatermark("order_purchase_timestamp", late)
        .dropDuplicates(["order_id", "order_purchase_timestamp"])
    )
    lines = (
        read_stream(spark, root, "purchase_lines")
        .select(F.col("order_id").alias("l_order"), "order_item_id", "price", "freight_value")
        .dropDuplicates(["l_order", "order_item_id"])
    )
    return purchases.join(lines, F.col("order_id") == F.col("l_order"))


def run_monthly_revenue(spark: SparkSession, root: str, deltas: str, checkpoint: str) -> None:
    use_disk_state(spark)

    def monthly(batch: DataFrame, batch_id: int) -> None:
        part = (
            batch.withColumn("year", utc_year("order_purchase_timestamp"))
            .withColumn("month", utc_month("order_purchase_timestamp"))
            .groupBy("year", "month")
            .agg(F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"), F.count(F.lit(1)).alias("lines"))
        )
        _write_delta(deltas)(part, batch_id)

    writer = (
        revenue_stream(spark, root)
        .writeStream.foreachBatch(monthly)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    start_stream(spark, writer).awaitTermination()


def monthly_totals(spark: SparkSession, deltas: str) -> DataFrame:
    d = spark.read.parquet(deltas)
    return d.groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"), F.sum("lines").cast("long").alias("lines")
    )


def streaming_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue, freight and line count per purchase month from streamed purchases and lines."""
    base = run_folder(spark, "stream-revenue")
    deltas = os.path.join(base, "deltas")
    run_monthly_revenue(spark, root, deltas, os.path.join(base, "checkpoint"))
    return monthly_totals(spark, deltas)


def run_rating_cells(spark: SparkSession, root: str, deltas: str, checkpoint: str) -> None:
    write = _write_delta(deltas)

    def cells(rows: DataFrame, batch_id: int) -> None:
        part = (
            rows.where(F.col("review_score").isNotNull())
            .groupBy("customer_unique_id", "product_id")
            .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("rated_rows"))
        )
        write(part, batch_id)

    for_new_interactions(spark, root, checkpoint, cells)


def cell_totals(spark: SparkSession, deltas: str) -> DataFrame:
    d = spark.read.parquet(deltas)
    sums = d.groupBy("customer_unique_id", "product_id").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("rated_rows").cast("long").alias("rated_rows")
    )
    return sums.select(
        "customer_unique_id", "product_id", (F.col("score_sum") / F.col("rated_rows")).alias("rating"), "rated_rows"
    )


def streaming_rating_cells(spark: SparkSession, root: str) -> DataFrame:
    """Customer-by-product rating cells over all streamed interactions (no top filter)."""
    base = run_folder(spark, "stream-cells")
    deltas = os.path.join(base, "deltas")
    run_rating_cells(spark, root, deltas, os.path.join(base, "checkpoint"))
    return cell_totals(spark, deltas)
