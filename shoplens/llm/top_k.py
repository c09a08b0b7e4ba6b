"""Exact top-k search by inner product in three phases with a uniform threshold.

Components are divided into groups, and a score is the sum of one partial score per group.

1. Every part of the candidates takes, for each query and group, the k best partial scores and
   reports the k best totals among them. The k-th best reported total is a cutoff
   that the k-th best of all scores cannot lie below.
2. The cutoffs go back to all parts. With g groups, a total can reach the cutoff only if a partial
   score reaches the g-th part of it, so each part collects just such entries.
3. The totals of the collected entries are resolved exactly; those at or above the cutoff are ranked.

Queries and candidates meet in blocks of a bounded size.

Defined results: vectors that are null, empty or hold null or non-finite components take no part,
nor do rows without id. Only vectors of the same length are compared. Rows that repeat an id and
its vector count once. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.embedding_join import is_usable
from shoplens.llm.texts import map_batches, stored

#: Candidates and queries of a block, and groups of components.
PART_ROWS, QUERY_ROWS, GROUPS = 1024, 512, 2
#: Lists of scores that are merged at once.
MERGED = 64
_NONE = -(1 << 62)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks of a partition that is sorted by block; the first column is the block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and start < stop and held[0].column(0)[0].as_py() != block[start]:
                yield pa.Table.from_batches(held)
                held = []
            if start < stop:
                held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _scored(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Query ids, their cutoffs, candidate ids in order, partial scores by group, and which pairs count."""
    flags = table.column("is_query").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(flags), -1)
    ids, cutoffs = table.column("id").to_numpy(), table.column("cutoff").to_numpy()
    queries, rest = np.flatnonzero(flags), np.flatnonzero(~flags)
    rest = rest[np.argsort(ids[rest], kind="stable")]
    q, c = values[queries], values[rest]
    # floating point is exact, and fast, as long as no sum can pass 2 ** 53
    if len(q) and len(c) and np.abs(q).max().astype(float) * np.abs(c).max() * q.shape[1] < 2**53:
        q, c = q.astype(np.float64), c.astype(np.float64)
    groups = np.array_split(np.arange(values.shape[1]), min(GROUPS, values.shape[1]))
    partial = [(q[:, g] @ c[:, g].T).astype(np.int64) for g in groups]
    return ids[queries], cutoffs[queries], ids[rest], partial, ids[queries][:, None] != ids[rest]


def _report(k: int):
    """Phase 1: the best totals among the entries with the best partial scores."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            queries, _, candidates, partial, counts = _scored(table)
            if not len(queries) or not len(candidates):
                continue
            known = np.zeros(counts.shape, dtype=bool)
            most = min(k, len(candidates))
            for scores in partial:
                best = np.argpartition(np.where(counts, scores, _NONE), len(candidates) - most, axis=1)[:, -most:]
                np.put_along_axis(known, best, True, axis=1)
            totals = np.where(known & counts, sum(partial), _NONE)
            totals = np.partition(totals, len(candidates) - most, axis=1)[:, -most:]
            lists = [t[t > _NONE] for t in totals]
            parts = pa.array(np.full(len(queries), table.column("part")[0].as_py()))
            arrays = [pa.array(queries), parts, pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "part", "scores"])

    return work


def _collect(k: int):
    """Phases 2 and 3: entries that may reach the cutoff, and their exact totals; k per query at most."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            queries, cutoffs, candidates, partial, counts = _scored(table)
            enough = np.zeros(counts.shape, dtype=bool)
            for scores in partial:
                enough |= scores * len(partial) >= cutoffs[:, None]
            row, column = np.nonzero(enough & counts)
            totals = sum(scores[row, column] for scores in partial)
            reached = totals >= cutoffs[row]
            row, column, totals = row[reached], column[reached], totals[reached]
            order = np.lexsort((column, -totals, row))
            row, column, totals = row[order], column[order], totals[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            arrays = map(pa.array, (queries[row[first]], candidates[column[first]], totals[first]))
            yield pa.RecordBatch.from_arrays(list(arrays), names=["query_id", "vec_id", "score"])

    return work


def search_top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` best rows for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``id``, ``vector`` (whole numbers) and the boolean column ``is_query``; every
    row is a candidate for all queries but those of its own id.
    """
    rows = vectors.select("id", "vector", F.col(is_query).alias("is_query")).dropna().distinct()
    rows = stored(rows.withColumn("size", F.size("vector")), "search-vectors")
    count = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, groups = max(1, -(-count[0] // PART_ROWS)), max(1, -(-count[1] // QUERY_ROWS))
    part, group = F.pmod(F.xxhash64("id"), F.lit(parts)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))

    def dealt(queries: DataFrame) -> DataFrame:
        every_part, every_group = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1))) for n in (parts, groups))
        asked = queries.withColumns({"is_query": F.lit(True), "group": group}).withColumn("part", every_part)
        offered = rows.withColumns({"is_query": F.lit(False), "part": part, "cutoff": F.lit(_NONE)})
        both = asked.unionByName(offered.withColumn("group", every_group))
        block = (F.col("size") * groups + F.col("group")) * parts + F.col("part")
        both = both.select(block.alias("block"), "part", "is_query", "id", "cutoff", "vector")
        return both.repartition("block").sortWithinPartitions("block")

    queries = rows.filter("is_query")
    lists = map_batches(dealt(queries.withColumn("cutoff", F.lit(_NONE))), _report(k), "id long, part long, scores array<long>")
    left = parts
    while left:
        lists = lists.groupBy("id", F.floor(F.col("part") / MERGED).alias("part")).agg(F.flatten(F.collect_list("scores")).alias("scores"))
        lists = lists.withColumn("scores", F.slice(F.sort_array("scores", asc=False), 1, k))
        left = (left - 1) // MERGED
    cutoffs = lists.select("id", F.when(F.size("scores") == k, F.element_at("scores", -1)).alias("cutoff"))
    asked = queries.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(_NONE)))
    found = map_batches(dealt(asked), _collect(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with each component x as floor(scale * x), without unusable vectors."""
    usable = df.filter(is_usable(vector))
    return usable.select(F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
