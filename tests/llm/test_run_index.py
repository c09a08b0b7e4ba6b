import random

import numpy as np

from shoplens.llm.run_index import find_repeats


def test_finds_every_string_that_an_earlier_passage_has():
    pick = random.Random(4)
    for length in (8, 20, 100):
        for _ in range(30):
            parts = [bytes(pick.choices(b"ab\0\xff", k=pick.randint(1, 2 * length))) for _ in range(4)]
            passages = [b"".join(pick.choices(parts, k=pick.randint(0, 4))) for _ in range(pick.randint(0, 12))]
            number = np.array([i // 2 for i in range(len(passages))], dtype=np.int64)
            first, wanted = {}, []
            for i, data in enumerate(passages):
                for start in range(len(data) - length + 1):
                    if first.setdefault(data[start : start + length], number[i]) < number[i]:
                        wanted.append((i, start))
            which, start = find_repeats(passages, number, length)
            assert list(zip(which.tolist(), start.tolist(), strict=True)) == wanted
