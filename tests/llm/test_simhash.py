import random

import numpy as np
import xxhash

from shoplens.llm.components import connected_components
from shoplens.llm.simhash import close_pairs, fingerprint, group_near_duplicates, link_fingerprints


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(nodes: dict[int, int], radius: int) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if (nodes[a] ^ nodes[b]).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_follow_the_definition():
    for text in ["", " ", "One", "one two", "A b C", "a b c d a b c d", "É x ñ \x1cy\tZ\n" * 9]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_bit_planes_find_the_pairs_that_single_comparisons_find():
    pick = random.Random(5)
    for count, radius in ((1, 3), (70, 3), (200, 5), (130, 0)):
        base = pick.getrandbits(64)
        prints = [base ^ sum(1 << pick.randrange(64) for _ in range(pick.randint(0, 4))) & (1 << 64) - 1 for _ in range(count)]
        left = np.arange(count)[::-1]
        found = {(a, b) for x, y in close_pairs(np.array(prints, np.uint64), left, radius) for a, b in zip(x, y, strict=True)}
        wanted = {(a, b) for a in range(count) for b in range(a + 1, count) if (prints[a] ^ prints[b]).bit_count() <= radius}
        assert found == wanted


def test_large_buckets_lose_no_link(spark):
    pick, base = random.Random(1), 0x0123456789ABCDEF
    near = {base ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for _ in range(2500)}
    far = {pick.getrandbits(64) for _ in range(500)}
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate([base, *sorted(near - {base}), *sorted(far)])]
    roots = connected_components(link_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"))).collect()
    assert {r.root for r in roots} == {0} and len(roots) == len(near - {base})


def test_groups_of_odd_rows(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abcdefgh", k=40)) for _ in range(12)]
    rows = [(i + 1, t, 0) for i, t in enumerate(texts * 2)] + [(50, None, 1), (51, "", 1), (51, "", 1), (None, texts[0], 1)]
    rows += [(60 + i, texts[i] + " z", 0) for i in range(8)]
    out = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert len(out) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1] or "") for r in rows if r[0]}
    wanted = groups_by_brute_force(prints, 3)
    for r in out:
        assert r.component_id == (wanted[r.doc_id] if r.doc_id else 1)
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (200, None)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {101: 100, 102: 100}
