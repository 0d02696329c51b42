"""Fingerprints and their components against plain Python and a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from shoplens.llm import fingerprints

VOCABULARY = [a + b for a in "ba ce di fo gu ha".split() for b in "n r s t l".split()]


def plain_fingerprint(text: str | None) -> int:
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in small.translate({k: " " for k in range(9, 14)}).split(" ") if w]
    joined = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in joined]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes: list[int], ids: list) -> list:
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 2 and label[i] != label[j]:
                one, other = label[i], label[j]
                label = [other if x == one else x for x in label]
    return [min((ids[k] for k in range(len(ids)) if label[k] == x and ids[k] is not None), default=None)
            for x in label]


def near_codes(seed: int, groups: int, size: int, open_bits: int) -> list[int]:
    """Codes around some centres, with few bits changed among the open ones."""
    rng = random.Random(seed)
    out = []
    for _ in range(groups):
        centre, bits = rng.getrandbits(64), rng.sample(range(64), open_bits)
        for _ in range(size):
            out.append(centre ^ sum(1 << b for b in rng.sample(bits, rng.randrange(5))))
    return sorted(set(out))


def test_pairs_in_nodes_equal_all_pairs():
    codes = np.array(near_codes(1, 12, 60, 20), np.uint64)
    node = np.arange(len(codes)) // 150
    order = np.lexsort((fingerprints.gray_rank(codes), node))
    codes, node = codes[order], node[order]
    a, b = fingerprints.linked_pairs(node, codes)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    x, y = np.nonzero(np.triu(near & (node[:, None] == node[None, :]), 1))
    assert sorted(zip(a.tolist(), b.tolist())) == list(zip(x.tolist(), y.tolist()))


def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NODE_SIZE", 40)  # nodes are cut again, down to the last bits
    codes = near_codes(2, 6, 90, 16)
    rows = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = fingerprints.fingerprint_links(spark.createDataFrame(rows, "code long"))
    label = {r["node"] & (1 << 64) - 1: r["label"] for r in fingerprints.connected(links).collect()}
    expected = plain_components(codes, list(range(len(codes))))
    found = {}
    for code, component in zip(codes, expected):
        assert found.setdefault(label.get(code, code), component) == component
    assert len(found) == len(set(expected))


@pytest.mark.parametrize("texts", [True, False])
def test_whole_texts_are_linked(spark, texts):
    rng = random.Random(3)
    rows = []
    for group in range(12 if texts else 0):
        words = rng.choices(VOCABULARY, k=400)
        for _ in range(5):
            words[rng.randrange(400)] = "New"
            rows.append((len(rows) * 7 % 60, " ".join(words).title()))
    if texts:
        rows += [(-1, None), (70, ""), (None, "\t \n"), (71, "One"), (72, "oNE"), (73, "two words"),
                 (74, "É é"), (75, "é É"), (None, "x " * 50_000), (76, "x " * 50_000), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, text, "a", 5) for i, text in rows],
                                 "doc_id long, text string, fingerprint string, node int")
    found = fingerprints.fingerprint_components(docs)
    assert found.columns == ["doc_id", "node", "fingerprint", "component_id"]
    codes = [plain_fingerprint(text) for _, text in rows]
    expected = plain_components(codes, [i for i, _ in rows])
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found.collect()), key=key) == sorted(
        ((i, f"{c:016x}", e) for (i, _), c, e in zip(rows, codes, expected)), key=key)
