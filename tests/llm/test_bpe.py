import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.bpe import BpeEncoder, encode_and_decode

PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
ODD = [
    "", " ", "a", "Hello, WORLD's  end\n\tof 1234 days!!", "ΟΔΟΣ Σ ΑΣ", "İstanbul ǅ ß ẞ", "é å 가",
    "x<|endoftext|>y <|startoftext|>", "<|endoftext", "\x1c\x1d a\x1fb \x85  c d", "日本語のテキスト 한국어 𝔘𝔫𝔦",
    "🙂🙂 👩‍👩‍👧", "a" * 3000, "ab" * 1500 + "!" * 999, "don't we'll I'M x'sy", "½ ² Ⅷ ٣", "\x00 nul ﻿ bom", "_under_score__",
]


@pytest.fixture(scope="module")
def both():
    return BpeEncoder(PATH), Tokenizer.from_file(PATH)


def check(both, text):
    encoder, library = both
    wanted = library.encode(text, add_special_tokens=False).ids
    ids = np.frombuffer(encoder.encode(text), dtype="<u4").astype(np.int64)
    assert ids.tolist() == wanted, text[:80]
    assert encoder.decode(ids).decode() == library.decode(wanted, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_the_tokenizers_library_does(both, text):
    check(both, text)


def test_random_words_encode_as_the_tokenizers_library_does(both):
    pick = random.Random(3)
    parts = ["th", "e", "ing", "an", "re", "é", "ß", "qu", "a", "aa", "s", "'", "1", "-", "st", "O", "ñ", " "]
    for _ in range(3000):
        check(both, "".join(pick.choices(parts, k=pick.randint(1, 14))))


def test_rows_keep_their_columns_and_null_counts_as_empty(spark):
    rows = [(1, "The cat", "x"), (1, "The cat", "x"), (2, None, "y"), (None, "", None)]
    out = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), PATH).collect()
    assert [(r.doc_id, r.decoded) for r in out] == [(1, "the</w> cat</w>"), (1, "the</w> cat</w>"), (2, ""), (None, "")]
    assert len(out[0].ids) == 8
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(empty, PATH).count() == 0
