import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm.packing import DocumentEncoder, pack_documents, plan_sequences

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
TEXTS = [
    None, "", " ", "a", "two  spaces and \n lines\n\nhere ", "don't  stop", " lead", "x<|endoftext|>y z", "nul\0 a\0 b", "é ñ 漢字 🙂 end",
    "word " * 5000, *("some words of a text " * n for n in range(1, 120)),
]


def test_words_encode_as_whole_texts_do():
    ours, library = DocumentEncoder(PATH), Tokenizer.from_file(PATH)
    for text in filter(None, TEXTS):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_place(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "b", 1), (3, "a", 1)]
    out = [tuple(r) for r in pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), PATH).collect()]
    library, places, tokens = Tokenizer.from_file(PATH), {}, 0
    for doc, start, length, crc, total, sequence, offset in out:
        ids = [*library.encode((TEXTS[doc] if doc is not None else "b") or "", add_special_tokens=False).ids, 0]
        assert len(ids) == total and zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()) == crc
        places.setdefault(sequence, []).append((offset, length))
        tokens += length
    assert tokens == sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 1024
    assert len(places) <= tokens / 1024 * 1.02 + 2
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_plan_places_all_pieces_of_a_histogram():
    histogram = {1024: 50, 992: 31, 512: 77, 352: 40, 96: 200, 31: 90, 17: 33, 1: 64}
    plan = plan_sequences(histogram)
    assert {n: sum(p[2] - p[1] for p in plan if p[0] == n) for n in histogram} == histogram
