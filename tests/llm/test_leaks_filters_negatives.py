"""Benchmark leaks, filter interactions and hard negatives against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalgrid.llm import decontamination, filter_audit, hard_negatives

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(1, 6))) for _ in range(n))


def leaks(docs, items, window=10):
    """The definition, window by window."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    known = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for a in range(len(w) - n + 1 if w else 0):
            known[tuple(w[a:a + n])].add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in known}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in known:
                    found |= known[tuple(w[a:a + n])]
                    hit |= set(range(a, a + n))
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def leak_rows():
    draw = random.Random(1)
    passages = [prose(draw, n) for n in (9, 10, 11, 25, 60)]
    items = [(i, p) for i, p in enumerate(passages)] + [(20, passages[3]), (None, prose(draw, 12)), (21, None), (22, "?!"), (23, "one two"),
                                                        (24, "É x"), (25, "la " * 30), (0, passages[0])]
    docs = [(i, prose(draw, 30) + "\n" + p.upper().replace(" ", ", ") + ". " + prose(draw, 20)) for i, p in enumerate(passages)]
    docs += [(10, " ".join(passages[4].split()[20:29])), (11, " ".join(passages[4].split()[20:30])), (12, None), (13, ""), (14, "One-two, é x"),
             (15, "la " * 200), (16, passages[3] + " " + passages[4] + " " + passages[3]), (16, passages[3]), (17, "É X"), (17, "É X"),
             (None, passages[2]), (18, prose(draw, 5000) + " " + passages[4])]
    return docs, items


def test_leaks(spark):
    docs, items = leak_rows()
    table = spark.createDataFrame([(*d, "x", "y", 1) for d in docs], "doc_id long, text string, id string, words string, start int")
    bench = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, window string")
    found = sorted((tuple(r) for r in decontamination.flag_leaks(table, bench).collect()), key=str)
    assert found == leaks(docs, items)
    assert decontamination.flag_leaks(table.limit(0), bench).count() == 0
    assert decontamination.flag_leaks(table, bench.limit(0)).where("contaminated OR n_items > 0").count() == 0


def effects(docs, labels):
    """All orders, document by document."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    cells = collections.defaultdict(collections.Counter)
    for i, text, part in docs:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        failed = [len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), bool(re.search(r"[#$%&*|]", t)),
                  first[t] < i]
        marks = [(q == 1, x == 1) for d, q, x in labels if d == i]
        cells[part or ""]["".join(f for f, bad in zip("ABCDE", failed) if bad), any(m[0] for m in marks), any(m[1] for m in marks)] += 1
    out = []
    for part, counts in cells.items():
        total, rows = collections.Counter(), []
        for order in itertools.permutations("ABCDE"):
            for k, own in enumerate(order):
                before = set(order[:k])
                here = {c: n for c, n in counts.items() if own in c[0] and not before & set(c[0])}
                total[own] += sum(here.values())
                rows.append(((part, "".join(order), k + 1, sum(n for c, n in counts.items() if not (before | {own}) & set(c[0])), sum(here.values()),
                              sum(n for c, n in counts.items() if own in c[0] and before & set(c[0])), sum(n for c, n in counts.items() if c[0] == own),
                              sum(n for c, n in here.items() if c[1]), sum(n for c, n in here.items() if c[2])), own))
        out += [(*r, total[own]) for r, own in rows]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_filter_interactions(spark, scratch, seed):
    """Copies arrive in several files in any order, so smaller ids often come later; the stream also stops and goes on."""
    draw = random.Random(seed)
    texts = [prose(draw, 60), prose(draw, 60), "AB CD " + prose(draw, 5), "a b " * 40, prose(draw, 55) + " $", "", None]
    docs = [(i, draw.choice(texts), draw.choice(["s", "t", None])) for i in range(80)]
    docs += [docs[0], docs[0], (3, texts[0], "s"), (3, texts[0], "t")]
    draw.shuffle(docs)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 80, 2)] + [(2, 1, 1)]
    table = "doc_id long, text string, source string, part string, n int"
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    def arrive(rows):
        spark.createDataFrame([(*d, "x", 1) for d in rows], table).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def run():
        stream = spark.readStream.schema(table).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        return filter_audit.count_failures(stream, marks, f"{scratch}/out")

    for start in range(0, 40, 20):
        arrive(docs[start:start + 20])
    run()
    for start in range(40, len(docs), 20):
        arrive(docs[start:start + 20])
    assert sorted(tuple(r) for r in filter_audit.all_orders(run()).collect()) == effects(docs, labels)


def test_hard_negatives(spark, monkeypatch):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + draw.normal(size=8) * 0.7).tolist(), i % 4 if i % 9 else (i + 1) % 4) for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3) for i in range(40)]                              # one vector many times
    rows += [(400, None, 1), (401, [1.0] * 8, None), (402, [float("nan")] * 8, 1), (403, [None] + [1.0] * 7, 1), (404, [0.0] * 8, 1), (410, [], 1),
             (420, [1.0], 2), (430, [float("inf")] * 8, 2), (440, [5.0] * 8, 9), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, id string, rank int")
    good = [(i, np.floor(256 * np.array(v)).astype(np.int64), k) for i, v, k in rows
            if i is not None and k is not None and v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels, x = np.array([g[0] for g in good]), np.array([g[2] for g in good]), np.stack([g[1] for g in good])
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            want += [(int(ids[a]), int(ids[p]), n, int(ids[j]), int(scores[p]), int(scores[j])) for n, j in enumerate(fit, start=1)]
    # Small blocks, so that results of several are put together.
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 16)
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and want
    assert hard_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
