"""Corpus operators against brute-force versions on small rows that the tests build.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from vitalgrid.llm import (exact_dedup, language_id, near_dedup, ngram_model, packing, quality, secret_scan, sharding,
                           subwords, toxicity)
from vitalgrid.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, node string, n string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 5000)
    near = prose(2, 120).split(" ")
    near[60] = "changed"
    rows = [(1, prose(2, 120)), (2, " ".join(near)), (3, prose(3, 40)), (4, prose(3, 40)), (5, prose(3, 40)),
            (6, ""), (7, None), (8, " \n\t"), (9, long), (10, "one two"), (10, "one two"), (None, prose(4, 30)),
            (11, "repeat this line of eight words right now\n" * 6), (12, "größe naïve 漢字 <|endoftext|> don't stop")]
    return rows + [(100 + i, prose(50 + i, 30 + i)) for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that operators might use themselves."""
    return spark.createDataFrame([(i, t, "xx" if (i or 0) % 2 else None, None, len(t or ""), "s", "n", "x")
                                  for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(140)] + [(None, 1), (3, None)], "doc_id long, toxic int")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("group_rows", [1000, 1])
def test_exact_copies(docs, texts, group_rows):
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    best = {t: max((i for i in v if i is not None), default=None) for t, v in groups.items()}
    want = collections.Counter((i, best[t], len(v), hashlib.sha256(t.encode()).hexdigest()) for t, v in groups.items() for i in v)
    found = exact_dedup.copy_groups(docs, group_rows=group_rows).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_copies(docs, group_rows=group_rows)
    assert left.columns == docs.columns
    assert collections.Counter(r.text or "" for r in left.collect()) == collections.Counter(groups.keys())


def test_near_copies(docs, texts):
    found = {(r.doc_id, r.text_hash): r for r in near_dedup.near_classes(docs).collect()}
    by_id = {i: r for (i, _), r in found.items()}
    assert by_id[2].class_id == 1 and not by_id[2].kept and by_id[1].kept
    assert {by_id[i].class_id for i in (3, 4, 5)} == {3}
    assert all(by_id[i].class_id == i and by_id[i].kept for i in (6, 7, 8, 9, 100, 120))
    assert by_id[10].class_size == 2
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and {2, 4, 5} & {r.doc_id for r in left.collect()} == set()


def test_rows_that_repeat_a_kept_document_stay(spark):
    data = [(1, prose(1, 30))] * 3 + [(2, prose(1, 30))] * 3 + [(3, prose(2, 30))]
    left = near_dedup.drop_near_copies(spark.createDataFrame(data, "doc_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [1, 1, 1, 3]


def test_texts_like_one_member_of_a_large_group_join_it(spark):
    """Copies with one changed word, and texts that are similar to their own copy only."""
    base, data = prose(1, 200).split(), []
    for i in range(120):
        copy = list(base)
        copy[10 + i] = f"copy{i}"
        data.append((i, " ".join(copy)))
        if i % 3 == 0:
            for k in (140, 155, 170, 185):
                copy[k] = f"other{i}"
            data.append((1000 + i, " ".join(copy)))
    found = near_dedup.near_classes(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(0, 160)} and sum(r.kept for r in found) == 1


def test_probability_jaccard_by_definition():
    draw = np.random.default_rng(3)
    for _ in range(20):
        a, b = (np.unique(draw.integers(0, 30, 15)) for _ in range(2))
        p, q = draw.integers(1, 5, len(a)).astype(float), draw.integers(1, 5, len(b)).astype(float)
        x = dict(zip(a, p / p.sum()))
        y = dict(zip(b, q / q.sum()))
        want = sum(1 / sum(max(x.get(k, 0) / x[d], y.get(k, 0) / y[d]) for k in {*x, *y}) for d in {*x} & {*y})
        assert near_dedup.probability_jaccard(a, p, b, q) == pytest.approx(want)


def test_signatures_estimate_similarity():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    text = np.repeat([0, 1], 900)
    s = near_dedup.signatures(text, np.concatenate([a, b]), np.ones(1800, int), 2, 4096)
    assert (s[0] == s[1]).mean() == pytest.approx(0.8, abs=0.03)


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 90), (90, 95)]
    found = dict(rows(near_dedup.components(spark.createDataFrame(links, "node long, hub long"))))
    assert {found[i] for i in range(1, 31)} == {0} and found[100] == found[95] == 90


def test_text_statistics(docs, texts):
    found = collections.Counter(tuple(r)[:6] for r in quality.flag_outliers(docs).collect())
    want = collections.Counter()
    for i, t in texts:
        w = WORD.findall(t or "")
        places = collections.defaultdict(list)
        for k in range(len(w) - 7):
            places[tuple(w[k:k + 8])].append(k)
        twice = {k + d for v in places.values() if len(v) > 1 for k in v for d in range(8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        want[i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(twice)] += 1
    assert found == want


def test_outliers_are_found(spark):
    draw = random.Random(5)
    plain = [(i, prose(i, draw.randint(60, 200)), "xx", "a") for i in range(400)]
    odd = [(1000 + i, " ".join(w + "$$$%%%" for w in prose(i, 100).split()), "xx", "a") for i in range(10)]
    found = quality.flag_outliers(spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.collect() if not r.kept} == {i for i, *_ in odd}


def test_small_sources_are_judged_with_their_language(spark):
    """A small source of nothing but made-up junk beside a large plain one."""
    plain = [(i, prose(i, 60 + i % 140), "xx", "large") for i in range(400)]
    junk = [(1000 + i, " ".join(w + "$$$%%%" for w in prose(i, 100).split()), "xx", "small") for i in range(50)]
    found = quality.flag_outliers(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.collect() if not r.kept} == {i for i, *_ in junk}


def test_mild_junk_is_found_and_clean_texts_stay(spark):
    """Made-up junk: one or two symbols stuck to every word, and a short line again and again."""
    texts = [prose(i, 60 + i % 140) for i in range(400)]
    junk = [" ".join(w + "$#"[:1 + i % 2] for w in prose(500 + i, 100).split()) for i in range(10)]
    junk += [prose(600 + i, 200) + "\nread more\n" * 30 for i in range(10)]
    clean = [prose(700 + i, 100) + " R&D costs $5 & more" + "\nmore\n" * 3 for i in range(10)]
    data = [(i, t, "xx", "a") for i, t in enumerate(texts + clean + junk)]
    found = quality.flag_outliers(spark.createDataFrame(data, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(410, 430))


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [prose(i // 4, 5) for i in range(800)] + ["popular"] * 200
    found = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).collect()
    slots = collections.defaultdict(list)
    places = collections.defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id]].add(r.shard)
    assert all(sorted(v) == list(range(200)) for v in slots.values()) and len(slots) == 5
    assert sum(len(v) > 1 for v in places.values()) <= 8


def test_propagation_decides_which_copies_share_a_shard(spark):
    """With documents that have no copies to even out the sizes, no group has to be cut."""
    texts = [prose(i // 4, 5) for i in range(400)] + [prose(1000 + i, 5) for i in range(603)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {}
    for propagate in (True, False):
        places, sizes = collections.defaultdict(set), collections.Counter()
        for r in sharding.assign_shards(docs, 5, propagate=propagate).collect():
            places[texts[r.doc_id]].add(r.shard)
            sizes[r.shard] += 1
        assert sorted(sizes.values()) == [200, 200, 201, 201, 201]
        cut[propagate] = sum(len(v) > 1 for v in places.values())
    assert cut[True] <= 2 and cut[False] > 80


def test_language_model_by_brute_force(spark, docs, texts):
    found = ngram_model.score_texts(docs).collect()
    held = {r.doc_id for r in found if r.held_out}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [(i, [*WORD.findall((t or "").translate(lower)), "</s>"]) for i, t in texts]
    count, pairs = collections.Counter(), collections.Counter()
    for i, w in tokens:
        if i not in held:
            count.update(w)
            pairs.update(zip(["<s>", *w], w))
    total, distinct = sum(count.values()), len(count)

    def discounts(values):
        n = collections.Counter(values)
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 1.0, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) for k in (1, 2, 3)]

    before = collections.Counter(w for _, w in pairs)
    d2, d1 = discounts(pairs.values()), discounts(before.values())
    spare = sum(d1[min(v, 3)] for v in before.values())
    context, rest = collections.Counter(), collections.Counter()
    for (a, _), n in pairs.items():
        context[a] += n
        rest[a] += d2[min(n, 3)]

    def log_p(a, w):
        p = (before[w] - d1[min(before[w], 3)] + spare / (distinct + 1)) / len(pairs)
        if context[a]:
            n = pairs[a, w]
            p = (n - d2[min(n, 3)]) / context[a] + rest[a] / context[a] * p
        return math.log10(p)

    want = collections.Counter((i, len(w), sum(count[x] > 0 for x in w),
                                round(sum(log_p(a, x) for a, x in zip(["<s>", *w], w)), 5)) for i, w in tokens)
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, round(r.score, 5)) for r in found) == want
    assert {r.train_tokens for r in found} == {total}


def test_subwords_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], subwords.VOCABULARY))
    want = collections.Counter()
    for i, t in texts:
        ids = reference.encode(t or "", add_special_tokens=False).ids
        want[i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             hashlib.sha256(reference.decode(ids, skip_special_tokens=False).encode()).hexdigest()] += 1
    assert collections.Counter(rows(subwords.encode_decode(docs))) == want


def test_packing(docs, texts):
    pieces = packing.pack_documents(docs, length=64, part_pieces=60).collect()
    assert len({r.doc_id for r in pieces}) == len({i for i, _ in texts})
    used = collections.defaultdict(list)
    for r in pieces:
        used[r.sequence_id].append((r.offset, r.length))
    for spans in used.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    assert len(used) <= 1.02 * -(-sum(r.length for r in pieces) // 64) + 2


def test_lower_bound_is_met_or_below():
    draw = np.random.default_rng(1)
    assert packing.lower_bound(np.array([60, 60, 60, 41]), 100) == 4   # 60 and 41 never share
    for _ in range(50):
        sizes = draw.integers(1, 101, 40)
        assert packing.lower_bound(sizes, 100) <= len(packing.best_fit(sizes, 100)[2])


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    kinds = {"aa": "abcde", "bb": "vwxyz"}
    data = [(i, " ".join("".join(draw.choices(kinds[k], k=5)) for _ in range(9)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    data += [(900, "1234 !", "aa"), (901, None, "bb"), (902, "", None)]
    found = language_id.identify(spark.createDataFrame(data, "doc_id long, text string, lang string")).collect()
    assert all(r.lang_pred == data[r.doc_id][2] for r in found if r.doc_id < 900)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id >= 900)


def test_toxicity_ignores_group_names():
    """Labels where one group is named mostly in toxic texts; the insults are the real signal."""
    draw = random.Random(2)
    texts, label = [], []
    for i in range(600):
        bad = i % 2
        words = prose(i, 12).split() + (["zzinsult"] if bad else [])
        if draw.random() < 0.6:
            words.append("women" if bad else "men")
        texts.append(" ".join(words))
        label.append(bad)
    both = [toxicity._present(pa.array([t]), swap) for t in texts for swap in (False, True)]
    data = [(y, both[2 * i][1], both[2 * i + 1][1] if both[2 * i][2][0] else np.empty(0, int)) for i, y in enumerate(label)]
    w, _ = toxicity.fit(data)
    weight = {t: w[toxicity._present(pa.array([t]))[1]].sum() for t in ("women", "men", "zzinsult")}
    assert weight["zzinsult"] > 3 * abs(weight["women"] - weight["men"])


def test_secrets(spark, docs):
    # Made-up credentials.
    key = "AKIA" + "ABCD" * 4
    text = f'say é password = "abc12345xyz" and {key} or {"0123456789abcdef" * 2} token: short'
    data = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.find_secrets(data).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    at = text.index("password")
    assert found[1].spans.startswith(f"assign:{at}:{text.index('xyz') + 3},access:{text.index(key)}:")
    assert found[2].base_sha256 == found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(data).collect()}
    assert clean[1] == 'say é password = "[SECRET]" and [SECRET] or [SECRET] token: short' and clean[2] is None
    assert secret_scan.redact_secrets(docs).columns == docs.columns


def test_secret_network_learns():
    """Random made-up keys against long plain words with a number."""
    draw = random.Random(4)
    good = ["".join(draw.choices("abcdef0123456789", k=40)) for _ in range(200)]
    other = [f"{prose(i, 1)}-{prose(i + 1, 1)}.example{i % 10}.com/page" for i in range(200)]
    windows = secret_scan._array([secret_scan._windows(f"see {t} here", 4, 4 + len(t))[0] for t in good + other])
    labels = np.array([1] * 200 + [0] * 200)
    net = secret_scan.fit(windows, labels)
    assert ((net.probability(windows) >= net.threshold) == labels).mean() > 0.95


def test_secret_network_learns_from_few_secrets(spark):
    """Three made-up keys and hosts among many plain texts."""
    data = [(i, prose(i, 10)) for i in range(300)]
    data += [(400 + i, f"see {'0123456789abcdef' * 2}{i} and www.{prose(i, 1)}-example{i}.com/page") for i in range(3)]
    assert secret_scan.train(spark.createDataFrame(data, "doc_id long, text string")) is not None


def test_threshold_finds_secrets_with_low_scores():
    net = secret_scan.Network(np.zeros((secret_scan.WIDTH, secret_scan.CODES, 2)), np.zeros(2), np.zeros(2), -1.0)
    windows = np.zeros((20, secret_scan.INSIDE + 2 * secret_scan.AROUND), np.uint8)
    secret_scan._calibrate(net, windows, np.array([1] + [0] * 19))
    assert net.probability(windows)[0] < 0.5 and net.probability(windows)[0] >= net.threshold


def test_keys_without_a_pattern_are_not_learned_as_harmless():
    # A made-up access token and host.
    assert secret_scan.findings("use xyz_a8Kd03LmQz7Rt5Wv2Yb9 now") == []
    assert [label for _, label in secret_scan.findings("see www.some-example12.com/page now")] == [0]


def test_split_words():
    words = split_words(pa.array(["a b", None, "", " A\tb ", "b"]), lower=True)
    assert [words.distinct[i].as_py() for i in words.ids] == [b"a", b"b", b"a", b"b", b"b"]
    assert words.counts.tolist() == [2, 0, 0, 2, 1]


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    for result in (exact_dedup.copy_groups(none), exact_dedup.drop_copies(none), near_dedup.near_classes(none),
                   near_dedup.drop_near_copies(none), quality.flag_outliers(none), sharding.assign_shards(none),
                   ngram_model.score_texts(none), subwords.encode_decode(none), packing.pack_documents(none),
                   language_id.identify(none), toxicity.score_toxicity(none, labels.limit(0)),
                   toxicity.drop_toxic(none, labels), secret_scan.find_secrets(none), secret_scan.redact_secrets(none)):
        assert result.count() == 0


def test_odd_rows_and_clashing_names(docs, labels, texts):
    for result in (sharding.assign_shards(docs), language_id.identify(docs), toxicity.score_toxicity(docs, labels),
                   secret_scan.find_secrets(docs)):
        assert result.count() == len(texts)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
