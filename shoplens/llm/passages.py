"""Removal of passages that repeat anywhere in a corpus, exact to the byte.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts earlier, in a row with a
smaller key or earlier in the same row. Every such string is found through its anchor, the
least hash of 16 bytes within it: equal strings have equal anchors at equal places. Neighbouring
strings that share an anchor form a run. A run goes through the cluster as an anchor, a hash of its
bytes and a position, so that nothing is compared but runs with equal anchors:

* of runs with equal bytes, all but the earliest are repeats; each task first settles those it holds itself;
* where runs share an anchor and differ, the bytes of one of each kind are fetched. A run-length index
  (``run_index``) is built from them, through which each streams to mark its matches with earlier ones.

Defined results: a null text counts as empty. Rows that repeat a key and its text are the same
document, so neither repeats the other. A null key comes last in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shoplens.llm.run_index import find_repeats
from shoplens.llm.texts import map_batches, runs, stored

LENGTH, GRAM = 100, 16
#: Runs that a task settles at once before it sends the rest on.
HELD_RUNS = 1_000_000
_ODD, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_PLACE = np.uint64((1 << 32) - 1)
_COLUMNS = ["anchor", "content", "doc", "uid", "start", "stop"]
_LAST_KEY = (1 << 63) - 1


def find_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text, first and last start, anchor hash, hash of the bytes."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    x = data.astype(np.uint64)
    for n in (1, 2, 4):
        x = x[:-n] | x[n:] << np.uint64(8 * n)
    x = x[:-8] * _ODD ^ (x[8:] * _STEP >> np.uint64(31) | x[8:] * _STEP << np.uint64(33))
    x = (x ^ x >> np.uint64(29)) * _ODD
    least = (x & ~_PLACE) | np.arange(len(x), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    anchor = (least & _PLACE).astype(np.int64)
    long = np.flatnonzero(sizes >= LENGTH)
    valid = np.zeros(len(anchor) + 1, dtype=np.int8)
    np.add.at(valid, begins[long], 1)
    np.add.at(valid, begins[long] + sizes[long] - LENGTH + 1, -1)
    inside = np.cumsum(valid[:-1]) > 0
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first[begins[long]] = True
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(data), _STEP))))
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    backs = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(data), _BACK))))
    content = (sums[last + LENGTH] - sums[first]) * backs[first]
    content = (content ^ content >> np.uint64(32)) * _ODD + (anchor[first] - first).astype(np.uint64)
    owner = np.searchsorted(begins, first, side="right") - 1
    owner = long[np.searchsorted(begins[long], first, side="right") - 1] if len(long) else owner
    return owner, first - begins[owner], last - begins[owner], x[anchor[first]], content


def repeats(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the runs by anchor, content and position; which of them, in that order, repeat an earlier one."""
    anchor, content, doc, uid, start, _ = columns
    order = np.lexsort((start, uid, doc, content, anchor))
    a, c = anchor[order], content[order]
    new = np.concatenate(([True], (a[1:] != a[:-1]) | (c[1:] != c[:-1])))[: len(order)]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    same = (doc[order] == doc[head]) & (uid[order] == uid[head]) & (start[order] == start[head])
    return order, ~same


def _table(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _settle(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Mark runs that repeat another of the same task by content 0, join neighbours among them, and spread them."""
    order, again = repeats(columns)
    rest, known = [c[order[~again]] for c in columns], [c[order[again]] for c in columns]
    order = np.lexsort((known[4], known[3]))
    _, _, doc, uid, start, stop = (c[order] for c in known)
    first = np.ones(len(uid), dtype=bool)
    first[1:] = (uid[1:] != uid[:-1]) | (start[1:] > stop[:-1] + 1)
    last = np.append(first[1:], True)[: len(first)]
    doc, uid, start, stop = doc[first], uid[first], start[first], stop[last]
    known = [uid ^ start * 0x9E3779B1, np.zeros(len(uid), dtype=np.int64), doc, uid, start, stop]
    return [np.concatenate(pair) for pair in zip(rest, known, strict=True)]


def _send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[list[np.ndarray]] = []
    for batch in batches:
        for part in runs(batch, "text"):
            texts = [(t or "").encode("utf-8", "replace") for t in part.column(2).to_pylist()]
            owner, start, stop, anchor, content = find_runs(texts)
            doc, uid = part.column(0).to_numpy()[owner], part.column(1).to_numpy()[owner]
            held.append([anchor.view(np.int64), content.view(np.int64) | 1, doc, uid, start, stop])
            if sum(len(h[0]) for h in held) >= HELD_RUNS:
                yield _table(_settle([np.concatenate(c) for c in zip(*held, strict=True)]), _COLUMNS)
                held = []
    if held:
        yield _table(_settle([np.concatenate(c) for c in zip(*held, strict=True)]), _COLUMNS)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables with whole groups of equal values in the first column, by which the partition is sorted."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        first = table.column(0).to_numpy()
        cut = int(np.searchsorted(first, first[-1])) if len(first) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs with ``open`` false; with true, the earliest run of each content whose anchor has several contents."""
    for table in whole_groups(batches):
        columns = [table.column(n).to_numpy() for n in _COLUMNS]
        known = columns[1] == 0
        found = [c[known] for c in columns]
        yield _table([*found[2:], found[0], np.zeros(len(found[0]), bool)], ["doc", "uid", "start", "stop", "anchor", "open"])
        order, again = repeats([c[~known] for c in columns])
        columns = [c[~known][order] for c in columns]
        if not len(order):
            continue
        begins = np.flatnonzero(np.concatenate(([True], columns[0][1:] != columns[0][:-1])))
        several = np.maximum.reduceat(columns[1], begins) != np.minimum.reduceat(columns[1], begins)
        several = np.repeat(several, np.diff(np.append(begins, len(order))))
        sent = again | several
        found = [c[sent] for c in columns]
        yield _table([*found[2:], found[0], ~again[sent]], ["doc", "uid", "start", "stop", "anchor", "open"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the asked runs: anchor, doc, uid, start and bytes."""
    for batch in batches:
        for part in runs(batch, "text"):
            for doc, uid, text, asked in zip(*(c.to_pylist() for c in part.columns), strict=True):
                data = text.encode("utf-8", "replace")
                found = [(r["anchor"], doc, uid, r["start"], data[r["start"] : r["stop"] + LENGTH]) for r in asked]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["anchor", "doc", "uid", "start", "bytes"])


def _match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of runs with equal anchors that an earlier run has, too, found by a run-length index of these runs."""
    for table in whole_groups(batches):
        anchor, doc, uid, start = (c.to_numpy() for c in table.columns[:4])
        # equal places get one number: a repeated row does not repeat itself
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in (anchor, doc, uid, start)], axis=0)
        which, offset = find_repeats(table.column(4).to_pylist(), np.cumsum(new), LENGTH)
        first = np.ones(len(which), dtype=bool)
        first[1:] = (which[1:] != which[:-1]) | (offset[1:] != offset[:-1] + 1)
        last = np.append(first[1:], True)[: len(first)]
        found = which[first]
        spans = [doc[found], uid[found], start[found] + offset[first], start[found] + offset[last]]
        yield _table(spans, ["doc", "uid", "start", "stop"])


def cut_spans(data: bytes, starts: list[int], stops: list[int]) -> tuple[bytes, int]:
    """What is left without the strings that start from each of ``starts`` to each of ``stops``; number of cuts."""
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.array(stops) + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``df``, with ``kept`` (remaining bytes), ``n_bytes`` and ``n_spans`` added."""
    ids = {"_doc": F.coalesce(F.col(key).cast("long"), F.lit(_LAST_KEY)), "_uid": F.xxhash64(key, text)}
    rows = df.withColumns(ids)
    texts = rows.select(F.col("_doc").alias("doc"), F.col("_uid").alias("uid"), F.col(text).alias("text"))
    schema = "anchor long, content long, doc long, uid long, start long, stop long"
    sent = map_batches(texts, _send_runs, schema).repartition("anchor").sortWithinPartitions("anchor")
    schema = "doc long, uid long, start long, stop long, anchor long, open boolean"
    compared = stored(map_batches(sent, _compare_runs, schema), "runs")
    asked = compared.filter("open").groupBy("uid").agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("asked"))
    single = texts.filter(F.octet_length("text") >= LENGTH).join(asked, "uid").select("doc", "uid", "text", "asked")
    fetched = map_batches(single, _fetch, "anchor long, doc long, uid long, start long, bytes binary")
    fetched = fetched.repartition("anchor").sortWithinPartitions("anchor", "doc", "uid", "start")
    spans = map_batches(fetched, _match_runs, "doc long, uid long, start long, stop long")
    spans = spans.unionByName(compared.filter("not open").select("doc", "uid", "start", "stop"))
    spans = spans.groupBy(F.col("uid").alias("_uid")).agg(F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops"))
    new = ["kept", "n_bytes", "n_spans"]
    kept = [f for f in df.schema.fields if f.name not in new]
    joined = rows.select(*[f.name for f in kept], F.col(text).alias("_text"), "_uid").join(spans, "_uid", "left").drop("_uid")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, "_text"):
                out: tuple[list, list, list] = [], [], []
                for value, starts, stops in zip(*(c.to_pylist() for c in part.columns[len(kept) :]), strict=True):
                    data = (value or "").encode("utf-8", "replace")
                    left, count = cut_spans(data, starts, stops) if starts else (data, 0)
                    for column, x in zip(out, (left, len(data), count), strict=True):
                        column.append(x)
                arrays = [pa.array(c, k) for c, k in zip(out, (pa.binary(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *arrays], names=[*(f.name for f in kept), *new])

    fields = [StructField("kept", BinaryType()), StructField("n_bytes", LongType()), StructField("n_spans", LongType())]
    return map_batches(joined, cut, StructType([*kept, *fields]))
