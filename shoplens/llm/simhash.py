"""Near-duplicate texts by SimHash fingerprints compared as bit planes.

A fingerprint has a 1 wherever more than half of the text's word shingles have one in their
hash. Fingerprints that differ in at most ``radius`` bits are linked. If 64 bits are cut into
``radius + 2`` blocks, such a pair agrees on two whole blocks, so only fingerprints that share the
values of two blocks are compared. There, bit planes are stored one by one: word i of a plane has
the bit of 64 neighbouring fingerprints. A row of fingerprints is compared with itself, shifted
by 1, 2, ... places; carry-save counters add up 64 distances at once, and words of which
all distances exceed the radius are dropped early.

Defined results: a text with fewer words than a shingle has one shingle of all its words; without
a word, or null, its fingerprint is zero, which is linked like any other. Equal fingerprints
form one class before any comparison. A row without id joins its class but links nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from shoplens.llm.components import connected_components
from shoplens.llm.texts import map_batches, stored, with_text_columns

SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
#: Fingerprints that are compared with each other at once; larger buckets are split into pairs of parts.
PART = 1024
#: Buckets up to this size are compared together, larger ones alone.
SMALL = 32


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """Majority bits over the XXH64 hashes of the text's shingles, repeats included."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - size + 1)
    spans = zip(starts[:last].tolist(), ends[min(size, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(df: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit integer."""

    def make():
        def compute(texts: list) -> dict[str, pa.Array]:
            found = np.array([fingerprint(t, size) if t else 0 for t in texts], dtype=np.uint64)
            return {"fingerprint": pa.array(found.view(np.int64))}

        return compute

    return with_text_columns(df, text, make, [StructField("fingerprint", LongType())])


def close_pairs(prints: np.ndarray, left: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same bucket whose fingerprints differ in at most ``radius`` bits.

    ``left`` says how many fingerprints of its bucket follow each one.
    """
    count, words = len(prints), -(-len(prints) // 64)
    bits = np.zeros((64, (2 * words + 2) * 64), dtype=np.uint8)
    bits[:, :count] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    for shift in range(1, int(left.max(initial=0)) + 1):
        valid = np.zeros(words * 64, dtype=bool)
        valid[:count] = left >= shift
        open_pairs = np.packbits(valid, bitorder="little").view("<u8")
        at = np.flatnonzero(open_pairs)
        open_pairs = open_pairs[at]
        counters = [np.full(len(at), np.uint64(2**64 - 1) if start >> d & 1 else np.uint64(0)) for d in range(digits)]
        skip, rest = divmod(shift, 64)
        for first in range(0, 64, 8):
            near = planes[first : first + 8]
            other = near[:, at + skip] >> np.uint64(rest)
            if rest:
                other |= near[:, at + skip + 1] << np.uint64(64 - rest)
            for carry in near[:, at] ^ other:
                for d in range(digits):
                    counters[d], carry = counters[d] ^ carry, counters[d] & carry
                open_pairs &= ~carry
            alive = open_pairs != 0
            if not alive.all():
                at, open_pairs, counters = at[alive], open_pairs[alive], [c[alive] for c in counters]
            if not len(at):
                break
        if len(at):
            word, bit = np.nonzero(np.unpackbits(open_pairs.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found = at[word] * 64 + bit
            yield found, found + shift


def _forest(pairs: Iterator[tuple[np.ndarray, np.ndarray]], count: int) -> np.ndarray:
    """For each position the first one that it is connected with."""
    root = np.arange(count)
    for a, b in pairs:
        apart = root[a] != root[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while apart.any() and not np.array_equal(root, above := root[root]):
            root = above
    return root


def _bucket_links(radius: int):
    """Links within the buckets of a partition that is sorted by bucket: each node with the first it is connected with."""

    def links(prints: np.ndarray, nodes: np.ndarray, left: np.ndarray) -> pa.RecordBatch:
        root = _forest(close_pairs(prints, left, radius), len(prints))
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["a", "b"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                table = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                rest = table if rest is None else [np.concatenate(x) for x in zip(rest, table, strict=True)]
            if rest is None or not len(rest[0]):
                continue
            buckets, parts, prints, nodes = rest
            new = np.flatnonzero((np.diff(buckets) != 0) | (np.diff(parts) != 0)) + 1
            starts = np.concatenate(([0], new))
            whole = len(prints) if batch is None else starts[-1]  # the last bucket may go on in the next batch
            ends = np.append(new, len(prints))
            left = np.repeat(ends, ends - starts) - np.arange(len(prints)) - 1
            sizes = np.repeat(ends - starts, ends - starts)
            few = np.flatnonzero((sizes[:whole] > 1) & (sizes[:whole] <= SMALL))
            if len(few):
                yield links(prints[few].view(np.uint64), nodes[few], left[few])
            for i in np.flatnonzero((ends - starts > SMALL) & (ends <= whole)):
                own = slice(starts[i], ends[i])
                yield links(prints[own].view(np.uint64), nodes[own], left[own])
            rest = [x[whole:] for x in rest]

    return work


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_fingerprints(classes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of close fingerprints, enough to connect all that are connected."""
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    widest = max(b - a for a, b in zip(edges, edges[1:]))
    keys = [
        F.shiftleft(F.shiftleft(F.lit(i).cast("long"), widest).bitwiseOR(bits[x]), widest).bitwiseOR(bits[y])
        for i, (x, y) in enumerate(combinations(range(blocks), 2))
    ]
    rows = classes.filter(F.col("node").isNotNull()).select("fingerprint", "node", F.explode(F.array(*keys)).alias("bucket"))
    large = rows.groupBy("bucket").count().filter(F.col("count") > PART)
    large = large.select("bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    # a large bucket is split: every pair of its parts meets in one place
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.least(own, i) * F.col("parts") + F.greatest(own, i)
    )
    dealt = rows.join(large, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.select("bucket", F.explode(pairs).alias("part"), "fingerprint", "node")
    dealt = dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return map_batches(dealt, _bucket_links(radius), "a long, b long")


def group_near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per text: ``key``, ``fingerprint`` and ``component_id``, the smallest key reachable over links."""
    prints = stored(add_fingerprints(df.select(key, text), text, size).select(key, "fingerprint"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "fingerprint-classes")
    roots = connected_components(link_fingerprints(classes, radius))
    found = classes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select(key, "fingerprint", "component_id")
