"""Language identification with one interpolated Kneser-Ney character model per language.

Counts of character 4-grams come from every learning row through a Spark aggregation, and Spark
joins turn all of them into log probabilities. These go, sorted by n-gram, into one file that Spark
copies to each executor. Tasks map it into memory, so that the model may be larger than the memory
of a task, and search it once for each different n-gram of a run of texts. The language with the
lowest cross-entropy per character wins. A text whose cross-entropy lies far above what its language shows on the learning rows is
marked as not accepted.

Defined results: a null text or a text without a letter has language ``und``, score 0 and is not
accepted. Without any learning row every text is ``und``. Equal cross-entropies go to the
language that sorts first.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from shoplens.llm.texts import code_points, map_batches, runs, stored, with_text_columns

ORDER = 4
UNKNOWN = "und"
#: A text is accepted up to so many nats per character above its language's own mean ...
SLACK = 1.0
#: ... plus so many standard errors, which matter for short texts only.
SPREAD = 4.0
#: Characters that count for the score at most: longer texts are no surer than this.
SURE_CHARS = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = [np.uint64((1 << 16 * n) - 1) for n in range(ORDER + 1)]
_SPACE = 32
#: An entry of the model file: an n-gram or context, the language's position, and a logarithm.
_ENTRY = np.dtype([("key", np.int64), ("language", np.int32), ("value", np.float32)])


@cache
def _letters() -> np.ndarray:
    """For each code below 65536: its lower-case letter, or a space for all that is no letter."""
    table = np.full(1 << 16, _SPACE, dtype=np.uint16)
    for code in range(1 << 16):
        if chr(code).isalpha():
            table[code] = min(ord(chr(code).lower()[0]), 0xFFFF)
    table[0] = 0
    return table


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as 16-bit symbols with single spaces, three zeros before each; how many each text has."""
    codes = code_points("\0\0\0" + "\0\0\0".join(t.replace("\0", " ") for t in texts))
    table = _letters()
    if codes.max(initial=0) > 0xFFFF:
        far = np.flatnonzero(codes > 0xFFFF)
        kinds, where = np.unique(codes[far], return_inverse=True)
        mapped = np.array([0xE000 + k % 0x1900 if chr(k).isalpha() else _SPACE for k in kinds.tolist()], dtype=np.uint16)
        symbols = table[np.minimum(codes, 0xFFFF)]
        symbols[far] = mapped[where]
    else:
        symbols = table[codes]
    space = symbols == _SPACE
    space[1:] &= space[:-1] | (symbols[:-1] == 0)
    space[0] = False
    kept = np.concatenate(([0], np.cumsum(~space)))
    ends = np.cumsum([len(t) + 3 for t in texts])
    starts = np.concatenate(([0], ends[:-1])) + 3
    return symbols[~space], kept[ends] - kept[starts]


def _grams(symbols: np.ndarray) -> np.ndarray:
    """The 4-gram that ends at each symbol other than a separator, packed into 64 bits."""
    wide = symbols.astype(np.uint64)
    grams = wide[3:] | wide[2:-1] << np.uint64(16) | wide[1:-2] << np.uint64(32) | wide[:-3] << np.uint64(48)
    return grams[symbols[3:] != 0]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(where, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def count_grams(df: DataFrame, text: str, language: str) -> DataFrame:
    """How often each character 4-gram occurs per language, over all rows with text and language."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[list, list]] = {}
        for batch in batches:
            for part in runs(batch, "text"):
                by: dict[str, list[str]] = {}
                for name, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    by.setdefault(name, []).append(value)
                for name, texts in by.items():
                    keys, counts = np.unique(_grams(_symbols(texts)[0]), return_counts=True)
                    mine = found.setdefault(name, ([], []))
                    mine[0].append(keys)
                    mine[1].append(counts)
                    if len(mine[0]) > 1 and sum(map(len, mine[0])) > 2_000_000:
                        merged = _merged(*mine)
                        found[name] = ([merged[0]], [merged[1]])
        for name, mine in found.items():
            keys, counts = _merged(*mine)
            for i in range(0, len(keys), 100_000):
                part_keys = keys[i : i + 100_000].view(np.int64)
                names = pa.DictionaryArray.from_arrays(np.zeros(len(part_keys), np.int32), [name]).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(part_keys), pa.array(counts[i : i + 100_000])], names=["language", "gram", "n"]
                )

    rows = df.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    partial = map_batches(rows, work, "language string, gram long, n long")
    return partial.groupBy("language", "gram").agg(F.sum("n").alias("n"))


@cache
def _entries(file: str) -> np.ndarray:
    return np.asarray(np.memmap(SparkFiles.get(file), _ENTRY, "r"))


@dataclass
class LanguageModel:
    """Log probabilities of all languages in a file that Spark has copied to every machine.

    The file holds two tables per order n, from 1 on: the n-grams with their log probabilities, and the
    contexts with the log weights of the shorter model. ``starts`` says where each table starts.
    """

    languages: list[str]
    file: str
    starts: np.ndarray
    unseen: float
    mean: np.ndarray
    deviation: np.ndarray

    def _find(self, table: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries of the keys: position of the key, language and value."""
        entries = _entries(self.file)[self.starts[table] : self.starts[table + 1]]
        first = np.searchsorted(entries["key"], keys.view(np.int64))
        count = np.searchsorted(entries["key"], keys.view(np.int64), side="right") - first
        found = entries[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
        return np.repeat(np.arange(len(keys)), count), found["language"], found["value"]

    def log_probabilities(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        if n == 0:
            return np.full((len(grams), len(self.languages)), self.unseen, np.float32)
        distinct, where = np.unique(grams, return_inverse=True)
        out = self.log_probabilities(distinct & _LAST[n - 1], n - 1)
        row, language, weight = self._find(2 * n - 1, distinct >> np.uint64(16))
        out[row, language] += weight
        row, language, log = self._find(2 * n - 2, distinct)
        out[row, language] = log
        return out[where]

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per symbol for each text and language; symbols per text."""
        symbols, lengths = _symbols(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(lengths > 0)
        if len(full):
            starts = np.concatenate(([0], np.cumsum(lengths[full])[:-1]))
            sums[full] = np.add.reduceat(self.log_probabilities(_grams(symbols)), starts, axis=0, dtype=np.float64)
        return -sums / np.maximum(lengths, 1)[:, None], lengths


def _last(n: int):
    return F.col("gram").bitwiseAND(F.lit(int(_LAST[n])))


def _smooth(grams: DataFrame, shorter: DataFrame | None, symbols: int, n: int) -> tuple[DataFrame, DataFrame]:
    """Kneser-Ney probabilities ``p`` of counted n-grams, and the weight of the shorter model after each context."""
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discount = F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5)
    discounts = grams.groupBy("language").agg(discount.alias("discount"))
    rows = grams.withColumn("context", F.shiftrightunsigned("gram", 16))
    contexts = rows.groupBy("language", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    contexts = contexts.join(F.broadcast(discounts), "language")
    contexts = stored(contexts.withColumn("weight", F.col("discount") * F.col("kinds") / F.col("total")), f"contexts-{n}")
    rows = rows.join(contexts, ["language", "context"])
    if shorter is None:
        rows = rows.withColumn("rest", F.lit(1 / symbols))
    else:
        rest = shorter.select("language", F.col("gram").alias("end"), F.col("p").alias("rest"))
        rows = rows.withColumn("end", _last(n - 1)).join(rest, ["language", "end"])
    p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("weight") * F.col("rest")
    return stored(rows.select("language", "gram", "n", p.alias("p")), f"probabilities-{n}"), contexts


def build_model(counts: DataFrame) -> LanguageModel | None:
    """Models from a table of 4-gram counts (language, gram, n): full counts for 4-grams, continuation counts below."""
    grams = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        shorter = grams[n + 1].groupBy("language", _last(n).alias("gram")).agg(F.count("*").alias("n"))
        grams[n] = stored(shorter, f"character-grams-{n}")
    symbols = grams[1].select("gram").distinct().count() + 1
    known, tables = None, []
    for n in range(1, ORDER + 1):
        known, contexts = _smooth(grams[n], known, symbols, n)
        for frame, key, value in ((known, "gram", "p"), (contexts, "context", "weight")):
            tables.append(frame.select(F.lit(len(tables)).alias("table"), F.col(key).alias("key"), "language", F.log(value).alias("value")))
    surprise, total = -F.log("p"), F.sum("n")
    mean, square = F.sum(F.col("n") * surprise) / total, F.sum(F.col("n") * surprise * surprise) / total
    known = sorted(known.groupBy("language").agg(mean.alias("mean"), square.alias("square")).collect())
    if not known:
        return None
    languages = [r["language"] for r in known]
    mean, square = np.array([r["mean"] for r in known]), np.array([r["square"] for r in known])
    file, starts = _write_entries(reduce(DataFrame.unionAll, tables), languages)
    return LanguageModel(languages, file, starts, -np.log(symbols), mean, np.sqrt(np.maximum(square - mean**2, 0)))


def _write_entries(tables: DataFrame, languages: list[str]) -> tuple[str, np.ndarray]:
    """Write the sorted entries to a file that Spark copies to all executors: its name, and where each table starts.

    Only one partition at a time is in the driver's memory.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(languages, pa.string())
        for batch in batches:
            entries = np.empty(batch.num_rows, _ENTRY)
            entries["key"], entries["value"] = batch.column(1).to_numpy(), batch.column(3).to_numpy()
            entries["language"] = pc.index_in(batch.column(2), names).to_numpy()
            sizes = np.bincount(batch.column(0).to_numpy(), minlength=2 * ORDER)
            yield pa.RecordBatch.from_pydict({"sizes": pa.array([sizes.tolist()], pa.list_(pa.int64())), "entries": [entries.tobytes()]})

    spark, sizes = tables.sparkSession, np.zeros(2 * ORDER, dtype=np.int64)
    path = Path(tempfile.mkdtemp(prefix="shoplens-")) / f"language-model-{uuid.uuid4().hex}"
    with path.open("wb") as out:
        for row in map_batches(tables.orderBy("table", "key"), pack, "sizes array<long>, entries binary").toLocalIterator():
            out.write(row["entries"])
            sizes += row["sizes"]
    spark.sparkContext.addFile(str(path))
    return path.name, np.concatenate(([0], np.cumsum(sizes)))


def train_language_model(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Count over all rows with text and language, then build the models; None if there is no such row."""
    return build_model(stored(count_grams(df, text, language), f"character-grams-{ORDER}"))


def identify_languages(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        models = shared.value

        def compute(texts: list) -> dict[str, pa.Array]:
            if models is None:
                none = np.zeros(len(texts))
                return {
                    "lang_pred": pa.array([UNKNOWN] * len(texts)),
                    "score": pa.array(none),
                    "accepted": pa.array(none > 0),
                }
            entropy, lengths = models.cross_entropies([t or "" for t in texts])
            best, rows = entropy.argmin(axis=1), np.arange(len(texts))
            lead = np.exp((entropy[rows, best][:, None] - entropy) * np.minimum(lengths, SURE_CHARS)[:, None])
            limit = models.mean[best] + SLACK + SPREAD * models.deviation[best] / np.sqrt(np.maximum(lengths, 1))
            some = lengths > 0
            names = np.array([*models.languages, UNKNOWN], dtype=object)[np.where(some, best, len(models.languages))]
            return {
                "lang_pred": pa.array(names, pa.string()),
                "score": pa.array(np.where(some, 1 / lead.sum(axis=1), 0.0)),
                "accepted": pa.array(some & (entropy[rows, best] <= limit)),
            }

        return compute

    fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("accepted", BooleanType()),
    ]
    return with_text_columns(df, text, make, fields)
