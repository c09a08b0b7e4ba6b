"""Near-duplicate embeddings by an exact metric range join.

Vectors are scaled to length 1, where a cosine bound is a distance bound r. Each vector belongs to the
cell of its nearest pivot. By the triangle inequality a vector can have a partner in another cell
only if it lies within r of the cell's border and within r of the cell's radius, so it visits just
those cells. Each cell is then joined on its own: its vectors are held in memory, in blocks of a
bounded size, and visitors stream past them. Of two cells only one is visited by the other.

Equal vectors are one class with a count, so a vector with very many copies costs as much as one.

Defined results: a vector that is null, empty, zero or holds null or non-finite components links
with nothing, and neither do vectors of different length. A row without id never names a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.texts import map_batches, stored

LEAST_COSINE = 0.9
#: Vectors that a task holds in memory while others stream past, and pivots at most.
BLOCK_ROWS, PIVOTS = 1024, 1024
#: Rounding of single precision that is settled in double precision.
DOUBT = 1e-5


def is_usable(vector: str) -> Column:
    """Whether a vector has components and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column in which all lists have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


@dataclass
class Cells:
    """Pivots of one vector length, with each cell's radius and its blocks."""

    pivots: np.ndarray
    reach: float
    radius: np.ndarray | None = None
    first: np.ndarray | None = None
    parts: np.ndarray | None = None

    def distances(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * rows @ self.pivots.T, 0))

    def deal(self, rows: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Rows with the block that each belongs to, then rows with the blocks that each visits."""
        far = self.distances(rows)
        own = far.argmin(axis=1)
        mixed = (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        home = self.first[own] + mixed % self.parts[own]
        yield np.arange(len(rows)), home, False
        apart = np.maximum(Cells(self.pivots, 0).distances(self.pivots), 1e-12)
        near = far[np.arange(len(rows)), own][:, None]
        border = (far**2 - near**2) / (2 * apart[own])
        border[np.arange(len(rows)), own] = 0
        visits = (border <= self.reach + DOUBT) & (far <= self.radius + self.reach + DOUBT)
        cell_of = np.repeat(np.arange(len(self.parts)), self.parts)
        blocks = self.first[0] + np.arange(len(cell_of))
        # of two blocks the one that the sum of their numbers picks is visited
        ours = (home[:, None] < blocks) == ((home[:, None] + blocks) % 2 == 0)
        row, block = np.nonzero(visits[:, cell_of] & ours & (home[:, None] != blocks))
        yield row, blocks[block], True


def _lengths(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of a batch (node, copies, vector) by the vectors' length."""
    sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield int(size), batch.take(pa.array(np.flatnonzero(sizes == size)))


def _measure(classes: DataFrame, cells: dict[int, Cells]) -> dict[int, Cells]:
    """Count each cell's vectors and find its radius; blocks are numbered over all cells."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in _lengths(batch):
                far = cells[size].distances(unit_rows(matrix(part.column(2))))
                own, least = far.argmin(axis=1), far.min(axis=1)
                for cell in np.unique(own):
                    mine = least[own == cell]
                    yield pa.RecordBatch.from_pydict({"size": [size], "cell": [int(cell)], "n": [len(mine)], "radius": [mine.max()]})

    measured = map_batches(classes, work, "size long, cell long, n long, radius double").groupBy("size", "cell")
    rows, first = measured.agg(F.sum("n").alias("n"), F.max("radius").alias("radius")).collect(), 0
    for size, known in sorted(cells.items()):
        count, known.radius = np.zeros(len(known.pivots), dtype=np.int64), np.zeros(len(known.pivots))
        for r in rows:
            if r["size"] == size:
                count[r["cell"]], known.radius[r["cell"]] = r["n"], r["radius"]
        known.parts = np.maximum(1, -(-count // BLOCK_ROWS))
        known.first = first + np.cumsum(known.parts) - known.parts
        first += int(known.parts.sum())
    return cells


def _deal(cells: dict[int, Cells]):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                for size, part in _lengths(batch.slice(start, 2000)):
                    nodes = part.column(0).to_numpy()
                    for row, block, visitor in cells[size].deal(unit_rows(matrix(part.column(2))), nodes):
                        for i in range(0, len(row), 10_000):
                            sent = part.take(pa.array(row[i : i + 10_000]))
                            flags = pa.array(np.full(sent.num_rows, visitor))
                            arrays = [pa.array(block[i : i + 10_000]), flags, *sent.columns]
                            yield pa.RecordBatch.from_arrays(arrays, names=["block", "visitor", "node", "copies", "vector"])

    return work


class _Block:
    """The vectors of one block, what each is linked with, and which of them are connected."""

    def __init__(self, least: float):
        self.least, self.nodes, self.copies, self.rows = least, np.zeros(0, np.int64), np.zeros(0), None

    def add(self, nodes: np.ndarray, copies: np.ndarray, rows: np.ndarray) -> None:
        self.nodes, self.copies = np.append(self.nodes, nodes), np.append(self.copies, copies)
        self.rows = rows if self.rows is None else np.concatenate((self.rows, rows))

    def close(self) -> None:
        """All own vectors are there: compare them with each other."""
        self.single, self.root = self.rows.astype(np.float32), np.arange(len(self.nodes))
        self.links = np.zeros(len(self.nodes))
        for start in range(0, len(self.nodes), 512):
            a, b = self.pairs(self.rows[start : start + 512])
            a = a + start
            apart = a != b
            self.links += np.bincount(a[apart], self.copies[b[apart]], len(self.nodes))
            self.join(a[apart], b[apart])

    def pairs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = rows.astype(np.float32) @ self.single.T
        a, b = np.nonzero(near >= self.least - DOUBT)
        doubt = np.flatnonzero(near[a, b] < self.least + DOUBT)
        keep = np.ones(len(a), dtype=bool)
        keep[doubt] = (rows[a[doubt]] * self.rows[b[doubt]]).sum(axis=1) >= self.least
        return a[keep], b[keep]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        apart = self.root[a] != self.root[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            while self.root[x] != x:
                x = self.root[x]
            while self.root[y] != y:
                y = self.root[y]
            self.root[max(x, y)] = min(x, y)
        while not np.array_equal(self.root, above := self.root[self.root]):
            self.root = above

    def visit(self, nodes: np.ndarray, copies: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        a, b = self.pairs(rows)
        self.links += np.bincount(b, copies[a], len(self.nodes))
        visitors, first = np.unique(a, return_index=True)
        partner = b[first]
        self.join(np.repeat(partner, np.diff(np.append(first, len(a)))), b)
        links = np.bincount(a, self.copies[b], len(nodes))[visitors]
        return _found(nodes[visitors], self.nodes[partner], links)

    def result(self) -> pa.RecordBatch:
        return _found(self.nodes, self.nodes[self.root], self.links)


def _found(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links.astype(np.int64))], names=["a", "b", "links"])


def _join_blocks(least: float):
    """Join each block of a partition that is sorted by block, with the block's own vectors before its visitors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number, closed = None, None, False
        for batch in batches:
            kind = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop or kind[start] % 2 and number != kind[start] // 2:  # visitors of an empty block
                    continue
                if number != kind[start] // 2:
                    if block is not None:
                        if not closed:
                            block.close()
                        yield block.result()
                    block, number, closed = _Block(least), kind[start] // 2, False
                for at in range(start, stop, 1000):
                    part = batch.slice(at, min(1000, stop - at))
                    own = part.column(2).to_numpy(), part.column(3).to_numpy(), unit_rows(matrix(part.column(4)))
                    if kind[start] % 2 == 0:
                        block.add(*own)
                        continue
                    if not closed:
                        block.close()
                        closed = True
                    yield block.visit(*own)
        if block is not None:
            if not closed:
                block.close()
            yield block.result()

    return work


def link_embeddings(df: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors with a cosine of at least ``least``),
    ``component_id`` (smallest key reachable over links) and ``kept`` (whether that is the row's own key)."""
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = is_usable("vector") & F.exists("vector", lambda x: x != 0)
    classes = rows.filter(usable).groupBy("vector").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    # a class without any id gets a number of its own that is no id
    node = F.coalesce("node", -F.shiftrightunsigned(F.xxhash64("vector"), 2) - (1 << 62))
    classes = stored(classes.select(node.alias("node"), "copies", "vector"), "vector-classes")
    cells = {}
    for size in classes.groupBy(F.size("vector").alias("size")).count().collect():
        own = classes.filter(F.size("vector") == size["size"])
        count = min(PIVOTS, -(-size["count"] // BLOCK_ROWS))
        chosen = own.orderBy(F.xxhash64("node"), "node").limit(count).select("vector").collect()
        pivots = unit_rows(np.array([r[0] for r in chosen], dtype=float))
        # of pivots with one direction, as v and 2v, the first stays: rounding would decide between their cells
        pivots = pivots[~np.triu(pivots @ pivots.T > 1 - 1e-12, 1).any(axis=0)]
        cells[size["size"]] = Cells(pivots, float(np.sqrt(2 - 2 * least)))
    if cells:
        _measure(classes, cells)
    kind = classes.schema["vector"].dataType.simpleString()
    dealt = map_batches(classes, _deal(cells), f"block long, visitor boolean, node long, copies long, vector {kind}")
    dealt = dealt.repartition("block").sortWithinPartitions("block", "visitor")
    found = stored(map_batches(dealt, _join_blocks(least), "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    linked = classes.join(counts, "node").join(roots, "node", "left")
    linked = linked.select("vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("root", "node").alias("root"))
    component = F.when(F.col("root") > -(1 << 62), F.col("root"))
    single = rows.filter(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    joined = rows.filter(usable).join(linked, "vector").select("key", F.col("links").alias("n_links"), component.alias("component_id"))
    out = joined.unionAll(single)
    same = F.coalesce(F.col("key") == F.col("component_id"), F.lit(False))
    return out.select(F.col("key").alias(key), "n_links", "component_id", same.alias("kept"))
