"""Toxicity from a support vector machine with a gapped string kernel.

The kernel counts subsequences of three and four letters that lie close together in a word, with
less weight the wider they are spread, so that an insult with inserted, dropped or separated
letters keeps most of its subsequences. Nyström landmarks (insults and harmless words) give the
machine a small feature space. Its decision is a weighted sum over subsequences, so it folds
into two lookup tables and a text is scored by table lookups alone, whatever the number of
landmarks. The strongest words of a text and its length decide how toxic it is.

It learns from labelled texts: of a toxic text, the words with the strongest evidence over the
whole sample are positive; all words of harmless texts are negative, and those nearest to an
insult are added after a first fit.

Letters are folded to lower case and digits to the letters they resemble. A word's start counts as
a letter of its own. Marks inside a word are skipped, and single letters with spaces between them are read as one word.

Defined results: a null text counts as empty; a text without a word of three letters gets the
score of the least toxic text. Without labelled rows of both kinds every text scores 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from shoplens.llm.texts import code_points, labelled_sample, map_batches, runs, stored, with_text_columns

#: Labelled texts that the machine is fitted on at most (about).
SAMPLE_ROWS = 12_000
#: Landmark words, and training words of each kind, at most.
LANDMARKS, TRAINING_WORDS = 384, 20_000
#: Training words handled at a time.
FIT_WORDS = 2_000
#: Weight of each position that a subsequence spans; its widest span for four and for three letters.
DECAY, SPAN = 0.7, {4: 6, 3: 5}
#: Misclassification cost of the support vector machine.
COST = 10.0

#: Strongest words of a text that decide, and the decision value that a missing one counts as.
TOP, FLOOR = 5, -1.5

#: Symbols: 0 white space, 1 to 26 Latin letters, 27 the start of a word, from 28 all other letters.
_SYMBOLS, _START = 48, 27
_DIGITS = dict(zip("0123456789", "oizeasgtbg", strict=True))
_SKIP = 255
#: Offsets of the second and later letters, by the last offset and the number of letters.
_PATTERNS = {
    d: [(n, (*inner, d)) for n in SPAN if d < SPAN[n] for inner in combinations(range(1, d), n - 2)]
    for d in range(2, max(SPAN.values()))
}


@cache
def _letters() -> np.ndarray:
    """Symbol of each code below 65536; 255 for what is skipped."""
    table = np.full(1 << 16, _SKIP, dtype=np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        if c.isspace() or code == 0:
            table[code] = 0
        elif c.isalnum():
            c = _DIGITS.get(c) or c.lower()[0]
            table[code] = ord(c) - 96 if "a" <= c <= "z" else _START + 1 + ord(c) % (_SYMBOLS - _START - 1)
    return table


@dataclass
class Words:
    """Words of several texts as one row of symbols, each begun by the start symbol."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray

    def of(self, i: int) -> bytes:
        return self.symbols[self.starts[i] : self.starts[i] + self.lengths[i]].tobytes()


def split_words(texts: list[str]) -> Words:
    codes = code_points(" ".join(["", *texts, ""]))
    symbols = _letters()[np.where(codes > 0xFFFF, 0x2E, codes)]
    owner = np.repeat(np.arange(-1, len(texts)), [1, *(len(t) + 1 for t in texts)])
    kept = symbols != _SKIP
    symbols, owner = symbols[kept], owner[kept]
    gap = symbols == 0
    if len(symbols) > 4:  # a space between two single letters
        lone = gap[2:-2] & gap[:-4] & gap[4:] & ~gap[1:-3] & ~gap[3:-1] & (owner[:-4] == owner[4:])
        kept = np.ones(len(symbols), dtype=bool)
        kept[2:-2] = ~lone
        symbols, owner, gap = symbols[kept], owner[kept], gap[kept]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    ends = np.flatnonzero(gap & np.concatenate(([False], ~gap[:-1])))
    symbols[starts - 1] = _START
    return Words(symbols, starts - 1, ends - starts + 1, owner[starts])


def from_words(words: list[bytes]) -> Words:
    symbols = np.frombuffer(b"".join(words), dtype=np.uint8)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    return Words(symbols, np.cumsum(lengths) - lengths, lengths, np.arange(len(words)))


def _left(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions inside words, and how many symbols of the word there are from each on."""
    left = np.zeros(len(words.symbols), dtype=np.int32)
    inside = np.flatnonzero(words.symbols)
    left[inside] = np.repeat(words.starts + words.lengths, words.lengths) - inside
    return inside, left


def _subsequences(words: Words) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """Number of letters, weight, first positions and packed letters of all subsequences, pattern by pattern."""
    symbols = words.symbols.astype(np.int32)
    at, left = _left(words)
    for d, patterns in _PATTERNS.items():
        at = at[left[at] > d]
        near = [symbols[at + o] for o in range(d + 1)]
        for n, offsets in patterns:
            packed = near[0]
            for o in offsets:
                packed = packed * _SYMBOLS + near[o]
            yield n, DECAY ** (d + 1), at, packed


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector if no subsequence repeats."""
    total = sum(len(p) * DECAY ** (2 * d + 2) * np.maximum(lengths - d, 0) for d, p in _PATTERNS.items())
    return np.sqrt(np.maximum(total, 1e-9))


@dataclass
class WordScorer:
    """Weights of all subsequences of three and of four letters."""

    tables: dict[int, np.ndarray]
    bias: float

    def __call__(self, words: Words) -> np.ndarray:
        sums = np.zeros(len(words.symbols), dtype=np.float32)
        for n, weight, at, packed in _subsequences(words):
            sums[at] += np.float32(weight) * self.tables[n][packed]
        return np.add.reduceat(sums, words.starts) / _norms(words.lengths) + self.bias if len(words.starts) else sums[:0]


#: Lengths of the runs of letters that evidence is counted for, and the slots that their hashes fall into.
RUNS, SLOTS = (5, 7), 1 << 21


def letter_runs(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First positions and slots of all runs of neighbouring symbols."""
    symbols = words.symbols.astype(np.int64)
    at, left = _left(words)
    for n in RUNS:
        at = at[left[at] >= n]
        packed = np.zeros(len(at), dtype=np.int64)
        for o in range(n):
            packed = packed * _SYMBOLS + symbols[at + o]
        yield at, packed * 0x9E3779B1 % 0x1FFFFFFFFFFFFF >> 20 & SLOTS - 1


@dataclass
class RunEvidence:
    """A word counts as much as the strongest of its runs of letters."""

    table: np.ndarray

    def __call__(self, words: Words) -> np.ndarray:
        strength = np.full(len(words.symbols), -1e3, dtype=np.float32)
        for at, slots in letter_runs(words):
            strength[at] = np.maximum(strength[at], self.table[slots])
        return np.maximum.reduceat(strength, words.starts) if len(words.starts) else strength[:0]


def _run_evidence(sample: DataFrame, rows: np.ndarray) -> RunEvidence:
    """How much more often toxic texts have each run of letters than harmless ones, in standard errors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS), dtype=np.int32)
        for batch in batches:
            for part in runs(batch, "text"):
                for y, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    counts[y, np.unique(np.concatenate([s for _, s in letter_runs(split_words([text]))]))] += 1
        found = np.flatnonzero(counts.any(axis=0))
        for i in range(0, len(found), 100_000):
            at = found[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, counts[:, at])], names=["run", "n0", "n1"])

    table = map_batches(sample.select("y", "text"), work, "run long, n0 int, n1 int").groupBy("run")
    table = table.agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).filter("n1 > 0").toArrow()
    n0, n1 = table.column("n0").to_numpy(), table.column("n1").to_numpy()
    both = (n0 + n1) / rows.sum()
    evidence = np.full(SLOTS, -1e3, dtype=np.float32)
    spread = np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / rows).sum())
    evidence[table.column("run").to_numpy()] = (n1 / rows[1] - n0 / rows[0]) / spread
    return RunEvidence(evidence)


def top_values(words: Words, values: np.ndarray, texts: int) -> np.ndarray:
    """For each text the ``TOP`` highest values of its words, then the logarithm of its number of words."""
    out = np.full((texts, TOP + 1), FLOOR)
    out[:, TOP] = np.log1p(np.bincount(words.text, minlength=texts))
    high = np.flatnonzero(values > FLOOR)
    high = high[np.lexsort((-values[high], words.text[high]))]
    owner = words.text[high]
    rank = np.arange(len(high)) - np.searchsorted(owner, owner)
    out[owner[rank < TOP], rank[rank < TOP]] = values[high[rank < TOP]]
    return out


def _strongest(sample: DataFrame, scorer: Callable[[Words], np.ndarray], count: int) -> tuple[list, list, list, list]:
    """For each text its label, its ``count`` distinct words that score highest, their scores, and ``top_values``."""
    shared = sample.sparkSession.sparkContext.broadcast(scorer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, "text"):
                labels, found, scores, tops = part.column(0).to_pylist(), [], [], []
                for text in part.column(1).to_pylist():
                    words = split_words([text])
                    values, best = shared.value(words), {}
                    for i in np.argsort(-values, kind="stable"):
                        best.setdefault(words.of(i), float(values[i]))
                        if len(best) == count:
                            break
                    tops.append(top_values(words, values, 1)[0])
                    found.append(list(best))
                    scores.append(list(best.values()))
                kinds = [pa.int32(), pa.list_(pa.binary()), pa.list_(pa.float64()), pa.list_(pa.float64())]
                arrays = [pa.array(a, k) for a, k in zip((labels, found, scores, tops), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["y", "words", "scores", "tops"])

    schema = "y int, words array<binary>, scores array<double>, tops array<double>"
    table = map_batches(sample.select("y", "text"), work, schema).toArrow()
    return tuple(table.column(name).to_pylist() for name in ("y", "words", "scores", "tops"))


def _kernel(words: Words, column: dict[int, np.ndarray], marks: np.ndarray) -> np.ndarray:
    """String kernel of each word with each landmark."""
    kernel, norms = np.zeros((len(words.starts), marks.shape[1]), dtype=np.float32), _norms(words.lengths)
    owner = np.repeat(np.arange(len(words.starts)), words.lengths)
    for n, weight, at, packed in _subsequences(words):
        known = np.flatnonzero(column[n][packed] >= 0)
        if len(known):
            rows, first = np.unique(owner[at[known]], return_index=True)
            sums = np.add.reduceat(marks[column[n][packed[known]]], first, axis=0)
            kernel[rows] += sums * (weight / norms[rows]).astype(np.float32)[:, None]
    return kernel


def fit_words(bad: list[bytes], harmless: list[bytes]) -> WordScorer:
    """Support vector machine on Nyström features of the two lists of words.

    Words are handled ``FIT_WORDS`` at a time, so that besides the features only small arrays are held.
    """
    words = bad + harmless
    y = np.concatenate((np.ones(len(bad)), -np.ones(len(harmless))))
    half = LANDMARKS // 2
    landmarks = from_words(bad[:half] + harmless[:half])
    owner, norms = np.repeat(np.arange(len(landmarks.starts)), landmarks.lengths), _norms(landmarks.lengths)
    entries = [(n, w, owner[at], packed) for n, w, at, packed in _subsequences(landmarks)]
    column, used = {n: np.full(_SYMBOLS**n, -1, dtype=np.int32) for n in SPAN}, 0
    for n in SPAN:
        kinds = np.unique(np.concatenate([p for m, _, _, p in entries if m == n]))
        column[n][kinds] = np.arange(used, used + len(kinds))
        used += len(kinds)
    marks = np.zeros((used, len(landmarks.starts)), dtype=np.float32)
    for n, weight, o, packed in entries:
        np.add.at(marks, (column[n][packed], o), weight / norms[o])
    values, vectors = np.linalg.eigh(_kernel(landmarks, column, marks).astype(float))
    strong = values > 1e-4 * values[-1]
    project = vectors[:, strong] / np.sqrt(values[strong])
    slices = [slice(i, i + FIT_WORDS) for i in range(0, len(words), FIT_WORDS)]
    features = np.ones((len(words), project.shape[1] + 1), dtype=np.float32)
    for part in slices:
        features[part, :-1] = _kernel(from_words(words[part]), column, marks) @ project
    costs = COST * np.where(y > 0, 0.5 * len(y) / max(1, len(bad)), 0.5 * len(y) / max(1, len(harmless)))
    ridge = np.append(np.ones(features.shape[1] - 1), 1e-3)
    w = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps for the squared hinge loss
        left, right = np.diag(ridge), np.zeros(len(w))
        for part in slices:
            x = features[part].astype(float)
            c = costs[part] * (y[part] * (x @ w) < 1)
            left += (x * c[:, None]).T @ x
            right += x.T @ (c * y[part])
        new = np.linalg.solve(left, right)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    folded = (marks @ (project @ w[:-1])).astype(np.float32)
    tables = {n: np.where(column[n] >= 0, folded[column[n]], np.float32(0)) for n in SPAN}
    return WordScorer(tables, float(w[-1]))


@dataclass
class ToxicityModel:
    words: WordScorer
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        words = split_words(texts)
        tops = top_values(words, self.words(words), len(texts))
        return 1 / (1 + np.exp(-np.clip(_summary(tops) @ self.weights, -50, 50)))


def _summary(tops: np.ndarray) -> np.ndarray:
    return np.column_stack((tops[:, 0], tops[:, :3].mean(axis=1), tops[:, :TOP].mean(axis=1), tops[:, TOP], np.ones(len(tops))))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression; only the constant in the last column is free."""
    w, ridge = np.zeros(x.shape[1]), np.diag([*[0.05] * (x.shape[1] - 1), 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -2, 2)
    return w


def train_toxicity_model(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel | None:
    """Fit on a labelled sample of at most about ``SAMPLE_ROWS`` texts; None without texts of both kinds."""
    sample = stored(labelled_sample(documents, labels, label, SAMPLE_ROWS), "labelled-texts")
    kinds = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    if len(kinds) < 2:
        return None
    rows = np.array([kinds[0], kinds[1]])
    bad: dict[bytes, int] = {}
    near: dict[bytes, int] = {}
    for y, words, scores, _ in zip(*_strongest(sample, _run_evidence(sample, rows), 8), strict=True):
        for word, score in zip(words, scores, strict=True):
            if not y:
                near[word] = near.get(word, 0) + 1
            elif score >= 0.6 * scores[0]:
                bad[word] = bad.get(word, 0) + 1
    seen = dict(near)
    for _ in range(2):
        sure = {word: n for word, n in bad.items() if n / rows[1] > 5 * seen.get(word, 0) / rows[0]}
        harmless = {word: n for word, n in near.items() if word not in sure}
        ranked = [sorted(w, key=lambda x: (-w[x], x))[:TRAINING_WORDS] for w in (sure, harmless)]
        if not all(ranked):
            return None
        scorer = fit_words(*ranked)
        labelled, found, _, tops = _strongest(sample, scorer, 4)
        for y, words in zip(labelled, found, strict=True):
            for word in words if not y else ():
                near[word] = near.get(word, 0) + 100  # first among the landmarks
    return ToxicityModel(scorer, _logistic(_summary(np.array(tops)), np.array(labelled, dtype=float)))


def score_toxicity(df: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``toxicity``: how likely the text is toxic, from 0 to 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts: list) -> dict[str, pa.Array]:
            known = shared.value
            return {"toxicity": pa.array(known.scores([t or "" for t in texts]) if known else np.zeros(len(texts)))}

        return compute

    return with_text_columns(df, text, make, [StructField("toxicity", DoubleType())])
