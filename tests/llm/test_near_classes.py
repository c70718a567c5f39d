"""Near copies against a comparison of all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from vitalgrid.llm import near_dedup


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def edited(text: list[str], places: list[int], draw: random.Random) -> str:
    out = list(text)
    for i in places:
        out[i] = "edit" + str(draw.random())
    return " ".join(out)


def similarity(a: str, b: str) -> float:
    """Probability Jaccard similarity by its definition."""
    _, x, p = near_dedup.shingles(pa.array([a]))
    _, y, q = near_dedup.shingles(pa.array([b]))
    p, q = dict(zip(x.tolist(), p / p.sum())), dict(zip(y.tolist(), q / q.sum()))
    every = set(p) | set(q)
    return sum(1 / sum(max(p.get(o, 0) / p[s], q.get(o, 0) / q[s]) for o in every) for s in set(p) & set(q))


def test_classes_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    texts = []
    for group in range(12):
        base = words(draw, 60 + 40 * group)
        for copy in range(6):
            texts.append(edited(base, draw.sample(range(len(base)), copy * (1 + group // 4)), draw))
    texts += [" ".join(words(draw, 80)) for _ in range(20)]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_classes(docs).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert len(set(found.values())) < len(texts) - 20


def test_shingles_that_agree_in_their_lower_half_stay_apart():
    """Long texts hold shingles whose hashes share 32 bits; they must not count as one."""
    own = np.arange(1, 5001, dtype=np.uint64)
    other = own + (np.uint64(1) << np.uint64(40))
    both = np.sort(np.concatenate([own, other]))
    alike = near_dedup.probability_jaccard(own, np.ones(5000), other, np.ones(5000))
    half = near_dedup.probability_jaccard(own, np.ones(5000), both, np.ones(10000))
    assert alike == 0 and abs(half - 0.5) < 1e-9


def test_two_long_texts(spark):
    draw = random.Random(6)
    base = words(draw, 30_000)
    docs = spark.createDataFrame([(1, " ".join(base)), (2, edited(base, [5, 900], draw)), (3, " ".join(words(draw, 30_000)))],
                                 "doc_id long, text string")
    assert sorted((r["doc_id"], r["class_id"], r["kept"]) for r in near_dedup.near_classes(docs).collect()) == [
        (1, 1, True), (2, 1, False), (3, 3, True)]


def test_few_pairs_of_texts_with_own_edits_are_compared(spark, monkeypatch):
    """Texts that each changed other words of one text are too unlike, which shows before they are compared in full."""
    draw = random.Random(7)
    base = words(draw, 120)
    texts = [edited(base, draw.sample(range(len(base)), 2), draw) for _ in range(80)]
    compared = []
    verified = near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = near_dedup.near_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [near_dedup.shingles(pa.array([text]))[1:] for text in texts]
    linked = [(i, j) for i in range(80) for j in range(i) if near_dedup.probability_jaccard(*sets[i], *sets[j]) >= 0.8]
    assert sum(compared) < 400 + len(linked)    # of 3,160 pairs
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert all(classes[i] == classes[j] for i, j in linked)
