"""Packing token sequences of documents into training sequences by cutting stock.

A document's tokens are cut at multiples of the sequence length; what is left is cut once more at a
multiple of ``GRAIN`` tokens. So there are few different lengths, and the whole job is described by
how many pieces there are of each. A linear program over this histogram finds patterns of lengths
that fill a sequence. New patterns come from a knapsack that is priced with the program's
duals. The rounded patterns, and the few pieces that rounding leaves over, form a plan whose
size depends on the lengths only. Pieces are ranked within their length, and the plan turns a rank into a
sequence and a place in it, without moving any tokens.

Defined results: a null text counts as empty; a document has at least its end token. Rows that
repeat an id are packed each on its own.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import byte_letters
from shoplens.llm.texts import map_batches, runs, stored

SEQUENCE, GRAIN, END_TOKEN = 1024, 32, 0
#: Pieces that are ranked in one group (about).
RANKED = 20_000
#: Where byte-level vocabularies cut a text into words.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class DocumentEncoder:
    """Ids that the tokenizers library gives for a byte-level vocabulary file, by the faster tiktoken.

    tiktoken joins the pair whose result has the smallest id. That is the order of the file's merges if
    each merge makes a larger id than the one before, which is checked.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made = [vocabulary[left + right] for left, right in merges]
        if made != sorted(set(made)):
            raise ValueError(f"{path}: the ids do not follow the order of the merges")
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in self.special}
        self.library = tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return self.library.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@cache
def load_encoder(path: str) -> DocumentEncoder:
    return DocumentEncoder(path)


def cut_lengths(tokens: int) -> list[int]:
    """Lengths of the pieces of a document."""
    whole, rest = divmod(tokens, SEQUENCE)
    return [SEQUENCE] * whole + [n for n in (rest // GRAIN * GRAIN, rest % GRAIN) if n]


def cut_documents(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``, and the ids themselves."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            for part in runs(batch, "text"):
                rows = []
                for i, value in enumerate(part.column(1).to_pylist()):
                    ids, start = encoder.encode(value or "") + END_TOKEN.to_bytes(4, "little"), 0
                    for length in cut_lengths(len(ids) // 4):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((i, start, length, zlib.crc32(own), len(ids) // 4))
                        start += length
                columns = np.array(rows, dtype=np.int64).T
                keys = part.column(0).take(pa.array(columns[0]))
                names = ["key", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns[1:])], names=names)

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return map_batches(df.select(F.col(key).alias("key"), F.col(text).alias("text")), work, schema)


def best_pattern(lengths: np.ndarray, worth: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence, each length as often as wanted."""
    value, last = np.zeros(SEQUENCE + 1), np.full(SEQUENCE + 1, -1)
    for room in range(1, SEQUENCE + 1):
        fits = lengths <= room
        offers = np.where(fits, value[np.maximum(room - lengths, 0)] + worth, 0)
        best = int(offers.argmax())
        value[room], last[room] = value[room - 1], -1
        if offers[best] > value[room] + 1e-12:
            value[room], last[room] = offers[best], best
    pattern, room = np.zeros(len(lengths), dtype=np.int64), SEQUENCE
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= int(lengths[last[room]])
    return float(value[SEQUENCE]), pattern


def solve_patterns(lengths: np.ndarray, demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column generation: patterns (columns) and how often each is used in the linear program."""
    basis = np.diag(SEQUENCE // lengths).astype(float)
    inverse = np.linalg.inv(basis)
    for step in range(3000):
        worth = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(lengths, worth)
        if value <= 1 + 1e-7:
            break
        used, change = inverse @ demand, inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        basis[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        if step % 50 == 49:
            inverse = np.linalg.inv(basis)
    return basis.astype(np.int64), np.maximum(inverse @ demand, 0)


def plan_sequences(histogram: dict[int, int]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length: ranks from ``low`` to ``high`` lie ``copies`` to a sequence, from sequence ``first`` on, at ``offset``."""
    lengths = np.array(sorted(histogram, reverse=True), dtype=np.int64)
    left = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    runs_of: list[tuple[np.ndarray, int]] = []
    if len(lengths):
        patterns, used = solve_patterns(lengths, left.astype(float))
        for i in np.argsort(-used):
            pattern = patterns[:, i]
            times = min(int(used[i] + 1e-6), *(left[pattern > 0] // pattern[pattern > 0]).tolist())
            if times:
                runs_of.append((pattern, times))
                left = left - pattern * times
    while left.any():  # what rounding leaves over: the longest that fits, again and again
        pattern, room = np.zeros(len(lengths), dtype=np.int64), SEQUENCE
        for i in np.flatnonzero(left):
            pattern[i] = min(left[i], room // lengths[i])
            room -= int(pattern[i] * lengths[i])
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        runs_of.append((pattern, times))
        left = left - pattern * times
    plan, ranked, first = [], dict.fromkeys(lengths.tolist(), 0), 0
    for pattern, times in runs_of:
        offset = 0
        for length, copies in zip(lengths.tolist(), pattern.tolist(), strict=True):
            if copies:
                low = ranked[length]
                ranked[length] = low + copies * times
                plan.append((length, low, ranked[length], copies, first, offset))
                offset += copies * length
        first += times
    return plan


def pack_documents(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: the columns of ``cut_documents``, then ``sequence_id`` and ``offset``."""
    pieces = stored(cut_documents(df, path, key, text), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram)
    schema = "length long, low long, high long, copies long, first long, begin long"
    places = df.sparkSession.createDataFrame(plan, schema)
    groups = max(64, sum(histogram.values()) // RANKED)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("key", "start"), F.lit(groups)))
    counts = pieces.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "group").orderBy("key", "start", "ids_crc32", "doc_tokens")
    ranked = pieces.withColumn("place", F.row_number().over(order) - 1).join(counts, ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("place") + F.col("before"))
    # the plan has some thousand rows at most, whatever the number of documents
    placed = ranked.join(F.broadcast(places), "length").filter("rank >= low and rank < high")
    index = F.col("rank") - F.col("low")
    return placed.select(
        F.col("key").alias(key),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first") + F.floor(index / F.col("copies"))).alias("sequence_id"),
        (F.col("begin") + index % F.col("copies") * F.col("length")).alias("offset"),
    )
