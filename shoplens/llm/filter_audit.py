"""What each filter of a corpus removes, in every order in which the filters can be applied.

Each filter is a relation of its own: the table of rows that fail it. The survivors of a set of
filters are what a left-anti join with the next filter's table leaves, what that filter removes
is found by a left-semi join, and what it would have removed but for earlier filters by another
left-anti join. Orders that begin with the same filters share those joins, so 120 orders of five
filters take five steps. Rows are counted before they leave a step; the table of all orders is
made from those counts.

Defined results: a null text counts as empty, a null part as the empty string. Repeated rows are
rows of their own. Of rows with equal text, those with the smallest id pass the copy filter; rows
without an id pass it too and have no labels. An id that has several labels counts as good, or as
toxic, if one of them says so. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from shoplens.llm.texts import map_batches, stored

UPPER, MARKS = bytes(range(65, 91)), b"#$%&*|"
#: Bytes that continue a character of several bytes.
CONTINUE = bytes(range(0x80, 0xC0))
#: Texts are split into words in steps of about so many bytes.
STEP_BYTES, SPACE = 1 << 20, re.compile(rb"[\x09-\x0D ]")


def word_counts(text: bytes) -> tuple[int, int]:
    """Number of words and of different words; white space is that of ASCII."""
    count, seen, start = 0, set(), 0
    while start < len(text):
        gap = SPACE.search(text, start + STEP_BYTES)
        end = gap.start() if gap else len(text)
        words = text[start:end].split()
        count += len(words)
        seen.update(words)
        start = end
    return count, len(seen)


def text_failures(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, is written in capitals, or holds markup characters."""
    words, different = word_counts(text)
    capitals = len(text) - len(text.translate(None, UPPER))
    points = len(text.translate(None, CONTINUE))
    return words < 200, 100 * different < 50 * words, 100 * capitals > 3 * points, any(m in text for m in MARKS)


def judge_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``A`` to ``D`` (see ``text_failures``) and the ``digest`` of the text, in place of the text."""
    kept = [f for f in documents.schema.fields if f.name != text]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, digests = [], []
            for value in batch.column(batch.schema.get_field_index(text)):
                data = b"" if value.as_buffer() is None else value.as_buffer().to_pybytes()
                found.append(text_failures(data))
                digests.append(hashlib.blake2b(data, digest_size=16).digest())
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            flags = [pa.array([f[i] for f in found], pa.bool_()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*columns, *flags, pa.array(digests, pa.binary())], names=names)

    new = [StructField(f, BooleanType()) for f in "ABCD"] + [StructField("digest", BinaryType())]
    names = [f.name for f in kept + new]
    return map_batches(documents, work, StructType(kept + new))


def document_filters(documents: DataFrame, labels: DataFrame, part: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The rows to audit (``row``, ``part``, ``good_lost``, ``toxic_lost``) and one table of failing rows per filter."""
    source = documents.select(F.col("doc_id").alias("id"), F.coalesce(part, F.lit("")).alias("part"), "text")
    judged = stored(judge_texts(source).withColumn("row", F.monotonically_increasing_id()), "judged-texts")
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good_lost"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic_lost"),
    )
    rows = judged.select("id", "row", "part").join(marks, "id", "left").drop("id").fillna(False)
    first = judged.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    first = stored(first, "first-copies")  # so that Spark can split the join at a text with very many copies
    copies = judged.select("digest", "id", "row", "part").join(first.drop("last"), "digest").filter("id > first")
    failing = {name: judged.filter(name).select("row", "part") for name in "ABCD"}
    failing["E"] = copies.select("row", "part")
    return stored(rows, "audited-rows"), {name: stored(df, f"failing-{name}") for name, df in failing.items()}


def _sets(choices: list[list[int]], at: str) -> F.Column:
    """The list of numbers that stands at place ``at`` of ``choices``, one row for each."""
    return F.explode(F.element_at(F.array(*[F.lit(c).cast("array<int>") if c else F.array().cast("array<int>") for c in choices]), F.col(at) + 1))


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame], losses: list[str]) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``rows`` has a unique ``row``, its ``part`` and the boolean columns ``losses``; ``failing`` has
    for each filter's one-letter name the ``row`` and ``part`` of those that fail it. The number of orders
    grows with the factorial of the number of filters. For each step: ``kept`` (rows left after it),
    ``removed``, ``redundant`` (rows that fail the filter but were gone before), ``unique_fails`` (rows that
    fail no other filter), each column of ``losses`` counted over the removed rows, and ``shapley`` (what the
    filter removes, added up over all orders).
    """
    names = sorted(failing)
    every = range(1 << len(names))
    bit = F.element_at(F.lit([1 << i for i in range(len(names))]), F.col("filter") + 1)
    fails = [df.select("row", "part", F.lit(i).alias("filter")) for i, df in enumerate(failing[n] for n in names)]
    failed = fails[0]
    for df in fails[1:]:
        failed = failed.unionByName(df)
    counts = [F.count("*").cast("long").alias("removed"), *(F.count_if(c).alias(c) for c in losses)]
    survivors = rows.select("row", "part", *losses, F.lit(0).alias("gone"))
    kept, removed, redundant = [survivors.groupBy("gone", "part").agg(F.count("*").alias("kept"))], [], []
    for size in range(len(names)):
        # ``gone``: the filters applied before, as a set of bits
        following = [[f for f in range(len(names)) if not s >> f & 1] if s.bit_count() == size else [] for s in every]
        before = [[s for s in every if s.bit_count() == size and not s >> f & 1] for f in range(len(names))]
        steps = survivors.withColumn("filter", _sets(following, "gone"))
        taken = steps.join(failed.select("row", "filter"), ["row", "filter"], "left_semi")
        removed.append(stored(taken.groupBy("gone", "filter", "part").agg(*counts), "removed-rows"))
        if size:
            asked = failed.withColumn("gone", _sets(before, "filter"))
            late = asked.join(survivors.select("row", "gone"), ["row", "gone"], "left_anti")
            redundant.append(stored(late.groupBy("gone", "filter", "part").agg(F.count("*").alias("redundant")), "redundant-rows"))
        # each set of filters is reached once, with its last filter as the step
        new = steps.filter(F.col("gone") < bit)
        left = new.join(failed.select("row", "filter"), ["row", "filter"], "left_anti")
        survivors = stored(left.select("row", "part", *losses, (F.col("gone") + bit).alias("gone")), "surviving-rows")
        kept.append(survivors.groupBy("gone", "part").agg(F.count("*").alias("kept")))

    def all_of(tables: list[DataFrame]) -> DataFrame:
        out = tables[0]
        for df in tables[1:]:
            out = out.unionByName(df)
        return out

    orders = []
    for order in permutations(range(len(names))):
        gone = 0
        for step, f in enumerate(order, 1):
            orders.append((len(orders), "".join(names[i] for i in order), step, f, gone, gone | 1 << f))
            gone |= 1 << f
    schema = "place int, filter_order string, step int, filter int, gone int, after int"
    orders_table = F.broadcast(rows.sparkSession.createDataFrame(orders, schema))
    parts = rows.select("part").distinct().withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))))
    removals = all_of(removed)
    alone = removals.filter(F.col("gone") + bit == len(every) - 1).select("part", "filter", F.col("removed").alias("unique_fails"))
    table = (
        parts.join(orders_table, "place")
        .join(all_of(kept).withColumnRenamed("gone", "after"), ["part", "after"], "left")
        .join(removals, ["part", "gone", "filter"], "left")
        .join(all_of(redundant), ["part", "gone", "filter"], "left")
        .join(alone, ["part", "filter"], "left")
        .fillna(0)
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    figures = ["kept", "removed", "redundant", "unique_fails", *losses]
    return table.select("part", "filter_order", "step", *figures, shapley)
