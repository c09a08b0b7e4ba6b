"""Centroid clustering (k-means) of whole-number vectors, with lookup tables in place of arithmetic.

A component takes few different whole numbers, so every block of vectors is stored once as the
numbers that occur in each dimension and, for each vector, their places among them. A round
tabulates the squared difference of each dimension, occurring number and centroid; the distances
of a block are then table gathers and sums. All sums are of whole numbers, so results are exact
and do not depend on how Spark deals out the rows.

Only sums leave the tasks: one number for each cluster and dimension, which Spark adds up.

Defined results: vectors that are null, have another number of dimensions or hold null or
non-finite components are left out, and so are those with a component beyond ``LARGEST``, whose
squared distances would not fit a long. Repeated rows count as often as they occur. An empty table
gives an empty result; with fewer vectors than centroids each vector starts one. A row with a
null id is clustered but is the last to start a centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from shoplens.llm.texts import map_batches, stored

#: Vectors of a block; their places fit two bytes.
BLOCK_ROWS = 8192
#: Highest absolute value of a component.
LARGEST = 1 << 27


@dataclass
class Clusters:
    """Centroids (one row each), and the squared distances of each cluster's vectors, added up."""

    centroids: np.ndarray
    inertia: np.ndarray

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components, written as decimal numbers with commas between."""
        return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in self.centroids.tolist()]


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def encode_blocks(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Blocks of vectors: ``ids``, the numbers that ``occur`` in each dimension, how many, and the vectors' ``places``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
                columns = whole(flat.reshape(-1, dims), scale).T
                found = [np.unique(c, return_inverse=True) for c in columns]
                cells = [
                    np.concatenate([f[0] for f in found]).tobytes(),
                    np.array([len(f[0]) for f in found], dtype=np.int64).tobytes(),
                    np.array([f[1] for f in found], dtype=np.uint16).tobytes(),
                ]
                ids = pa.array([part.column(0).to_pylist()], pa.list_(part.column(0).type))
                arrays = [ids, *(pa.array([c], pa.binary()) for c in cells)]
                yield pa.RecordBatch.from_arrays(arrays, names=["ids", "occur", "counts", "places"])

    kind = ArrayType(vectors.schema["id"].dataType)
    binary = [StructField(name, BinaryType()) for name in ("occur", "counts", "places")]
    return map_batches(vectors.select("id", "vector"), work, StructType([StructField("ids", kind), *binary]))


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Ids of each block, the numbers that occur by dimension, and places by dimension and vector."""
    for batch in batches:
        for i in range(batch.num_rows):
            occur, counts, places = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in ((1, "i8"), (2, "i8"), (3, "u2")))
            yield batch.column(0)[i].values, np.split(occur, np.cumsum(counts)[:-1]), places.reshape(len(counts), -1)


def nearest(occur: list[np.ndarray], places: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first one among equals, and the squared distance to it."""
    total = np.zeros((places.shape[1], len(centroids)), dtype=np.int64)
    for numbers, place, centre in zip(occur, places, centroids.T, strict=True):
        table = (numbers[:, None] - centre) ** 2
        total += table[place]
    chosen = total.argmin(axis=1)
    return chosen, total[np.arange(len(total)), chosen]


def _sums(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each cluster the component sums of its vectors, then their number and summed distance."""
    k, dims = centroids.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dims + 2), dtype=np.int64)
        for _, occur, places in _opened(batches):
            chosen, distance = nearest(occur, places, centroids)
            for d in range(dims):  # exact: a block's sums stay far below 2 ** 53
                sums[:, d] += np.bincount(chosen, occur[d][places[d]], k).astype(np.int64)
            sums[:, dims] += np.bincount(chosen, minlength=k)
            np.add.at(sums[:, dims + 1], chosen, distance)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "value"])

    cells = map_batches(blocks, work, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(k * (dims + 2), dtype=np.int64)
    for row in cells.collect():
        out[row["cell"]] = row["value"]
    return out.reshape(k, -1)


def cluster_vectors(
    df: DataFrame, key: str, vector: str, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, Clusters]:
    """Cluster of every usable vector after ``rounds`` rounds, and the clusters themselves.

    Components x count as floor(``scale`` * x). The vectors whose ids have the smallest seeded
    SHA-256 start the ``k`` centroids. A round moves each centroid to the rounded-down mean of
    its vectors; one without vectors stays. The rows have ``key``, ``cluster`` and ``distance`` (squared).
    """
    low, high = -LARGEST / scale, LARGEST / scale
    usable = F.forall("vector", lambda x: x.isNotNull() & (x.cast("double") >= low) & (x.cast("double") <= high))
    vectors = df.select(F.col(key).alias("id"), F.col(vector).alias("vector")).filter((F.size("vector") == dims) & usable)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(mark.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    kind = df.schema[key].dataType
    if not first:
        empty = StructType([StructField(key, kind), StructField("cluster", LongType()), StructField("distance", LongType())])
        return df.sparkSession.createDataFrame([], empty), Clusters(np.zeros((0, dims), dtype=np.int64), np.zeros(0, dtype=np.int64))
    centroids = whole(np.array([r["vector"] for r in first]), scale)
    blocks = stored(encode_blocks(vectors, dims, scale), "vector-blocks")
    for _ in range(rounds):
        sums = _sums(blocks, centroids)
        counts = sums[:, dims : dims + 1]
        moved = np.where(counts > 0, sums[:, :dims] // np.maximum(counts, 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, occur, places in _opened(batches):
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, nearest(occur, places, centroids))], names=[key, "cluster", "distance"])

    fields = [StructField(key, kind), StructField("cluster", LongType()), StructField("distance", LongType())]
    return map_batches(blocks, assign, StructType(fields)), Clusters(centroids, _sums(blocks, centroids)[:, dims + 1])
