"""Similar documents against a comparison of all pairs, and connected components."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm import jaccard
from quarry.llm.components import components
from quarry.llm.jaccard import similar_groups
from tests.llm.helpers import ODD_TEXTS, documents, prose


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def roots(links: list[tuple[int, int]], nodes) -> dict:
    up = {i: i for i in nodes}

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {i: find(i) for i in nodes}


@pytest.mark.parametrize("n,percent,leaders,few", [(3, 90, 3, 32), (5, 80, 1, 1)])
def test_groups_match_all_pairs(spark, monkeypatch, n, percent, leaders, few):
    monkeypatch.setattr(jaccard, "FEW", few)  # more n-grams are compared in blocks
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    rng = random.Random(9)
    texts = [*ODD_TEXTS, *(prose(i, 8 + i) for i in range(30)), "Same Words HERE", "same words here", None]
    for family in range(4):  # made-up chains of edits: neighbours are similar, the ends are not
        words = prose(100 + family, 120 + 40 * family).split()
        for step in range(25):
            words[rng.randrange(len(words))] = f"edit{family}x{step}"
            texts.append(" ".join(words))
    passage = prose(77, 40)
    texts += [f"{prose(300 + i, 40)} {passage}" for i in range(20)]
    sets = {i: shingles(t, n) for i, t in enumerate(texts, 1)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = roots(links, sets)
    rows = similar_groups(documents(spark, texts), n, percent, leaders).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), want[i]) for i in sets}


def test_no_rows_and_repeated_rows(spark):
    docs = documents(spark, [prose(1, 40), None])
    assert similar_groups(docs.limit(0)).count() == 0
    assert sorted(r.component_id for r in similar_groups(docs.union(docs)).collect()) == [1, 1, 2, 2]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = ([(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
             + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)])
    rows = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.root for r in rows} == {k: v for k, v in roots(links, range(260)).items() if k in nodes}
    assert len(rows) == len(nodes)


def test_strangers_are_counted_in_one_shuffle(spark):
    rows = [(1, 10, 5, 0, 7), (1, 11, 5, 0, 7), (1, 12, 5, 1, 8), (2, 10, 5, 1, 7), (2, 11, 5, 1, 7), (3, 12, 5, 0, 8),
            (3, 13, 5, 0, 9)]
    placed = spark.createDataFrame(rows, "gram bigint, class bigint, size bigint, pos int, root bigint")
    found = jaccard._with_strangers(placed)
    assert {(r["gram"], r["class"], r["home"], r["members"], r["strangers"]) for r in found.collect()} == {
        (1, 10, 7, 3, 1), (1, 11, 7, 3, 1), (1, 12, 7, 3, 1), (3, 12, 9, 2, 1), (3, 13, 9, 2, 1)}
    plan = jaccard._with_strangers(placed)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
