"""Run-length index of passages: a run-compressed Burrows-Wheeler transform with a sample for each run.

The rows of the transform are the suffixes of all passages in order. Rows that start with the same
``length`` bytes form a block. Runs of equal letters are cut where a block begins, and each keeps the
number of the earliest passage in its block. A passage streams past the index from its end to its
start; each step leads from a row to that of the suffix one byte longer, and the sample at that row
tells whether the match with an earlier passage reaches ``length`` bytes there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Letters of 9 bits that one sort key of 63 bits holds.
PACKED = 7
#: Runs that a step tries one after another before it searches among all.
NEAR_RUNS = 4


@dataclass
class RunIndex:
    """Per run: first row, the row to which a step leads from it and that row's run, and the earliest passage of its block."""

    heads: np.ndarray
    steps: np.ndarray
    targets: np.ndarray
    earliest: np.ndarray

    def run_of(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.heads, rows, side="right") - 1

    def step(self, rows: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and runs of the suffixes that are one byte longer; most lie in the run where the old run's first row leads, or next to it."""
        rows = self.steps[run] + rows - self.heads[run]
        run = self.targets[run]
        beyond = np.arange(len(rows))
        for _ in range(NEAR_RUNS):
            beyond = beyond[self.heads[np.minimum(run[beyond] + 1, len(self.heads) - 1)] <= rows[beyond]]
            beyond = beyond[run[beyond] + 1 < len(self.heads)]
            run[beyond] += 1
        run[beyond] = self.run_of(rows[beyond])
        return rows, run


def _packed(letters: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next letters of each place as one number, zero from the end of the passage on."""
    padded = np.concatenate((letters, np.zeros(PACKED, dtype=np.int64)))
    two = padded[:-1] << 9 | padded[1:]
    four = two[:-2] << 18 | two[2:]
    key = four[: len(letters)] << 27 | two[4 : 4 + len(letters)] << 9 | padded[6 : 6 + len(letters)]
    unused = 9 * (PACKED - np.minimum(left, PACKED))
    return key >> unused << unused


def order_suffixes(letters: np.ndarray, passage: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and at which of them the first ``length`` letters change.

    Equal suffixes of several passages keep the order of the passages. Ranks by some letters give those
    by up to twice as many, so each pass sorts only what is still tied. ``length`` exceeds ``PACKED``.
    """
    count = len(letters)
    key = _packed(letters, left)
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    rank = np.empty(count, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    known, ahead, blocks = PACKED, min(PACKED, length - PACKED), None
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if len(tied):
            places = order[tied]
            further = np.where(left[places] >= ahead, rank[np.minimum(places + ahead, count - 1)], passage[places])
            key = rank[places] * count + further
            by_key = np.argsort(key)
            places, key = places[by_key], key[by_key]
            order[tied] = places
            new[tied[1:]] |= key[1:] != key[:-1]
            rank[places] = tied[np.maximum.accumulate(np.where(new[tied], np.arange(len(tied)), 0))]
        known += ahead
        if known == length:
            blocks = new.copy()
        if blocks is not None and new.all():
            return order, blocks
        ahead = min(known, length - known) if known < length else known


def build_index(letters: np.ndarray, sizes: np.ndarray, number: np.ndarray, length: int) -> RunIndex:
    """Index of passages that follow each other in ``letters``, each closed by a 0 that counts in its size."""
    passage = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters)) - 1
    order, blocks = order_suffixes(letters, passage, left, length)
    before = letters[order - 1]
    heads = np.flatnonzero(blocks | np.concatenate(([True], before[1:] != before[:-1])))
    runs = np.diff(np.append(heads, len(order)))
    by_letter = np.argsort(before[heads], kind="stable")
    steps = np.empty(len(heads), dtype=np.int64)
    steps[by_letter] = np.cumsum(runs[by_letter]) - runs[by_letter]
    earliest = np.minimum.reduceat(number[passage[order]], np.flatnonzero(blocks))
    targets = np.empty(len(heads), dtype=np.int64)
    targets[by_letter] = np.searchsorted(heads, steps[by_letter], side="right") - 1
    return RunIndex(heads, steps, targets, earliest[np.cumsum(blocks)[heads] - 1])


def find_repeats(passages: list[bytes], number: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage and start of each string of ``length`` bytes that a passage with a smaller number has, too."""
    if not passages:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sizes = np.array([len(p) for p in passages], dtype=np.int64)
    letters = np.frombuffer(b"\0".join([*passages, b""]), dtype=np.uint8).astype(np.int64) + 1
    letters[np.cumsum(sizes + 1) - 1] = 0
    index = build_index(letters, sizes + 1, number, length)
    # the suffixes without a letter are the first rows, in the order of the passages
    rows = np.argsort(-sizes, kind="stable")
    streamed, active = rows.copy(), np.searchsorted(-sizes[rows], -np.arange(sizes.max() + 1), side="right")
    found, run = [], index.run_of(rows)
    for matched, count in enumerate(active):
        rows, run = rows[:count], run[:count]
        if matched >= length:
            again = streamed[:count][index.earliest[run] < number[streamed[:count]]]
            found.append((again, sizes[again] - matched))
        rows, run = index.step(rows, run)
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    which, start = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((start, which))
    return which[order], start[order]
