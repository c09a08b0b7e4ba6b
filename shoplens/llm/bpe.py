"""Exact byte-pair encoding in linear time, and decoding by an offset table.

A word is encoded by backtracking: an Aho-Corasick automaton finds the longest vocabulary entry
at every position, entries are taken from left to right, and a neighbour is accepted only if the
two entries survive merging side by side. That property of pairs is enough for the whole sequence
to be what merging by rank would give. Merges are never replayed.

The encoder reads tokenizer files with byte-level entries and a word-end suffix. White space only
separates words, so a text is cut at white space and each distinct piece is encoded once per task
process while its entry is in a bounded cache.

Defined results: a null text counts as empty, and an empty text has no ids and decodes to an
empty text.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField

from shoplens.llm.texts import with_text_columns

#: Pieces, and pairs of entries, that a task process remembers.
CACHE_ENTRIES = 800_000
_WHITE = regex.compile(r"\p{White_Space}+")
#: Separators that Python splits at although they are no Unicode white space.
_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
_WORD_END = 0x100


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, and the byte it stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeEncoder:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        suffix = model["end_of_word_suffix"]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        def symbols(entry: str) -> str:
            """One character per byte; the last one of a word is marked."""
            if entry.endswith(suffix):
                inner = [letters[c] for c in entry.removesuffix(suffix)]
                return "".join(map(chr, inner[:-1])) + chr(inner[-1] + _WORD_END)
            return "".join(chr(letters[c]) for c in entry)

        self.ids = {symbols(entry): i for entry, i in model["vocab"].items()}
        self.size = {i: len(s) for s, i in self.ids.items()}
        self.text = {i: s for s, i in self.ids.items()}
        self.merges, self.parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = model["vocab"][left], model["vocab"][right]
            self.merges[pair] = rank
            self.parts.setdefault(model["vocab"][left + right], (*pair, rank))
        self.matches = ahocorasick.Automaton()
        for entry, i in self.ids.items():
            self.matches.add_word(entry, i)
        self.matches.make_automaton()
        names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        written = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        #: All entries as decoded, one after the other, and where each begins.
        self.blob = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(w) for w in written])))
        self.packed = [i.to_bytes(4, "little") for i in range(len(written))]
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.shorter_ids: dict[int, int] = {}

    def _edge(self, entry: int, side: int) -> list[tuple[int, float]]:
        """The entries that stand at one side while ``entry`` is built, each with the rank of the merge that ends it."""
        found, ended = [(entry, float("inf"))], entry
        while ended in self.parts:
            left, right, rank = self.parts[ended]
            ended = right if side else left
            found.append((ended, rank))
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether two neighbours stay apart: no merge across their border comes before those that built them."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHE_ENTRIES:
                self.pairs.clear()
            rights = self._edge(right, 0)
            known = not any(
                (rank := self.merges.get((x, y))) is not None and rank < x_ends and rank <= y_ends
                for x, x_ends in self._edge(left, 1)
                for y, y_ends in rights
            )
            self.pairs[left, right] = known
        return known

    def _shorter(self, entry: int) -> int:
        """The longest other entry that ``entry`` begins with, or -1."""
        known = self.shorter_ids.get(entry)
        if known is None:
            text = self.text[entry]
            known = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
            self.shorter_ids[entry] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        symbols = word[:-1].decode("latin-1") + chr(word[-1] + _WORD_END)
        longest = [-1] * (len(symbols) + 1)
        for end, entry in self.matches.iter(symbols):
            longest[end + 1 - self.size[entry]] = entry
        if self.size.get(longest[0]) == len(symbols):
            return [longest[0]]
        out: list[int] = []
        dead = bytearray(len(symbols) + 1)
        at, entry = 0, longest[0]
        while at < len(symbols):
            while entry >= 0 and (dead[at + self.size[entry]] or out and not self.compatible(out[-1], entry)):
                entry = self._shorter(entry)
            if entry >= 0:
                out.append(entry)
                at += self.size[entry]
                entry = longest[at]
            else:
                dead[at] = 1
                last = out.pop()
                at -= self.size[last]
                entry = self._shorter(last)
        return out

    def _piece(self, piece: str) -> bytes:
        """Ids of a text without white space, as little-endian 32-bit integers."""
        ids: list[int] = []
        if piece.isascii() and piece.isalpha():
            ids = self.encode_word(piece.lower().encode())
            piece_parts = []
        else:
            piece_parts = self.cut.split(piece) if self.cut else [piece]
        for part in piece_parts:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # capital sigma is lowered without regard to its place in the word
            normal = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(normal):
                ids += self.encode_word(word.encode("utf-8", "replace"))
        out = b"".join([self.packed[i] for i in ids])
        if len(self.pieces) >= CACHE_ENTRIES:
            self.pieces.clear()
        self.pieces[piece] = out
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        pieces = _WHITE.split(text) if any(c in text for c in _CONTROLS) else text.split()
        known = self.pieces.get
        return b"".join([known(p) or self._piece(p) for p in pieces])

    def decode(self, ids: np.ndarray) -> bytes:
        """The entries' texts with a space between them, in UTF-8."""
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        return self.blob[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])][:-1].tobytes()


@cache
def load_encoder(path: str) -> BpeEncoder:
    return BpeEncoder(path)


def encode_and_decode(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text the ids stand for."""

    def make():
        encoder = load_encoder(path)

        def compute(texts: list) -> dict[str, pa.Array]:
            ids = [encoder.encode(t) if t else b"" for t in texts]
            decoded = [encoder.decode(np.frombuffer(i, dtype="<u4").astype(np.int64)) for i in ids]
            return {"ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary()).cast(pa.string())}

        return compute

    return with_text_columns(df, text, make, [StructField("ids", BinaryType()), StructField("decoded", StringType())])
