"""Fingerprints and their groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash

from quarry.llm.simhash import near_duplicates
from quarry.llm.vantage_trees import forest, linked
from tests.llm.helpers import ODD_TEXTS, documents, prose
from tests.llm.test_similar_groups import roots


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    ones = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> bit & 1)
    return sum(1 << bit for bit, count in ones.items() if 2 * count > len(shingles))


def near_prints(seed: int, families: int, size: int) -> np.ndarray:
    """Distinct fingerprints: chains of flipped bits, dense balls and loose ones."""
    rng = random.Random(seed)
    found = set()
    for family in range(families):
        at = centre = rng.getrandbits(64)
        for _ in range(size):
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                at ^= 1 << bit
            found.add(at)
            at = centre if family % 2 else at
    found |= {rng.getrandbits(64) for _ in range(size)}
    return np.array(rng.sample(sorted(found), len(found)), np.uint64)


def all_pairs(prints: np.ndarray, radius: int) -> set[tuple[int, int]]:
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius, 1))
    return {tuple(sorted(p)) for p in zip(prints[a].tolist(), prints[b].tolist())}


def test_every_near_pair_meets_in_a_leaf():
    prints = near_prints(3, 20, 60)
    for radius in (0, 1, 3, 4):
        met, homes = set(), Counter()
        for tree in forest(prints[::3], 16, radius):
            assert tree.leaves > 4
            for _, home, guests in tree.places(prints, prints[:0]):
                homes.update(home.tolist())
                everyone = np.concatenate([home, guests])
                near = np.bitwise_count(home[:, None] ^ everyone[None, :]) <= radius
                met |= {tuple(sorted((int(home[i]), int(everyone[j])))) for i, j in zip(*np.nonzero(near))}
        assert set(homes.values()) == {2}
        assert {p for p in met if p[0] != p[1]} == all_pairs(prints, radius)


def test_links_connect_what_all_pairs_connect():
    prints = near_prints(5, 12, 90)
    a, b = linked(prints, prints[:0], 3, leaf_size=32, block=7)
    assert len(set(a.tolist())) == len(a)
    assert roots(list(zip(a.tolist(), b.tolist())), prints.tolist()) == roots(list(all_pairs(prints, 3)), prints.tolist())


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "Same Words HERE", "same words here", *(prose(i, 5 + i) for i in range(40))]
    for family in range(5):  # made-up chains of edits
        words = prose(50 + family, 300).split()
        for step in range(60):
            words[rng.randrange(len(words))] = f"edit{family}x{step}"
            texts.append(" ".join(words))
    docs = documents(spark, texts)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    want = roots([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3], prints)
    rows = near_duplicates(docs.union(docs.limit(3))).collect()
    assert len(rows) == len(texts) + 3
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
