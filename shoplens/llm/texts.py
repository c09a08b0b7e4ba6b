"""Helpers shared by the text operators: bounded Arrow batches, code points, learning split, tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplens.session import checkpoint_root, ship_package

#: Texts are handled in runs of rows of about so many bytes, so that the arrays made from them stay small.
RUN_BYTES = 1 << 20


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps read the files, so that neither a second use nor a lost executor repeats the work.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(0))


def runs(batch: pa.RecordBatch, column: str, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``limit`` bytes; a longer text comes alone."""
    texts = batch.column(batch.schema.get_field_index(column))
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_text_columns(
    df: DataFrame, text: str, make: Callable[[], Callable[[list], dict[str, pa.Array]]], fields: list[StructField]
) -> DataFrame:
    """Add columns computed from the texts of each run of rows.

    ``make`` is called once per task and returns the function from a list of texts (None for
    null) to one array per field. A column of ``df`` that has the name of a new field is replaced.
    """
    new = [f.name for f in fields]
    kept = [f for f in df.schema.fields if f.name not in new]
    source = df if text in [f.name for f in kept] else df.withColumn("_text", F.col(text))
    text_name = text if source is df else "_text"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or make()
            for part in runs(batch, text_name):
                out = compute(part.column(part.schema.get_field_index(text_name)).to_pylist())
                columns = [part.column(part.schema.get_field_index(f.name)) for f in kept] + [out[n] for n in new]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + new)

    return map_batches(source, work, StructType(kept + fields))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled texts at most, chosen by a hash of the id: doc_id, text, y (0 or 1).

    Several labels of one id count by their mean. Only the chosen ids are joined, so that the
    texts are not shuffled.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("y"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return documents.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
