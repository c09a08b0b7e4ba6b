import random

from shoplens.llm.passages import remove_repeats


def by_brute_force(rows):
    seen, out = set(), {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        spans = [s for s in bytes(gone).split(b"\0") if s]
        out[key] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), len(spans))
    return out


def test_exactly_the_repeated_strings_go(spark):
    pick = random.Random(8)

    def word():
        return "".join(pick.choices("abcdeéñß", k=pick.randint(1, 9)))

    parts = [" ".join(word() for _ in range(pick.randint(10, 60))) for _ in range(12)]
    rows = [(i, " ".join(pick.choice([*parts, word(), word()]) for _ in range(pick.randint(0, 7)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "a" * 5000), (73, "ab" * 900 + "a" * 300), (74, "x" * 99), (75, "x" * 99), (76, rows[5][1])]
    rows += [(77, parts[0][:100] + "é"), (78, "?" + parts[0][1:160]), (None, parts[1]), (72, "a" * 5000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int").repartition(7)
    out = remove_repeats(df).collect()
    wanted = by_brute_force(rows)
    assert len(out) == len(rows)
    for r in out:
        assert (bytes(r.kept), r.n_bytes, r.n_spans) == wanted[r.doc_id], r.doc_id
    assert remove_repeats(df.limit(0)).count() == 0
