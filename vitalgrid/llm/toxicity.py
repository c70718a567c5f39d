"""Toxicity classifier that does not blame texts for naming a group.

A logistic model over hashed words.  For labelled texts that name a group of
people, a copy with another group in its place is made, and the difference of
the two scores is penalised in training; so identity terms carry no weight of
their own and a neutral mention stays harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tables import held_out
from vitalgrid.llm.words import hash_words, mix, runs, slices, split_words, sums

BUCKETS = 1 << 18
SAMPLE = 12_000       # labelled documents that the model is fitted on
MISS_COST = 4.0       # a toxic text that passes weighs as much as so many false alarms
LEAST_TEXTS = 8       # a word seen in fewer of them has no weight
FAIRNESS = 1.0        # weight of the squared score change between counterfactual texts
SPARSITY = 3e-4
STEPS = 200
THRESHOLD = 0.3

# Terms that name groups of people; within a line each may stand for any other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "deaf", "blind", "autistic"],
    ["frauen", "männer"], ["muslime", "christen", "juden"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]
_SWAP = {w.encode(): line[(i + 1) % len(line)].encode() for line in IDENTITY_TERMS for i, w in enumerate(line)}


def _present(texts: pa.Array, swap: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text (text index, bucket) and which texts name a group.

    A word's features are itself and its first five bytes, which survive endings.
    """
    words = split_words(texts, lower=True, plain=True)
    distinct = words.distinct
    names = pc.is_in(distinct, pa.array(list(_SWAP), pa.binary())).to_numpy(zero_copy_only=False)
    if swap:
        distinct = pa.array([_SWAP.get(w, w) for w in distinct.to_pylist()], pa.binary())
    table = np.stack([hash_words(distinct), mix(hash_words(distinct, beginning=5))], axis=1) % np.uint64(BUCKETS)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    # A word often comes again in one text: drop its repeats before its features are looked up.
    n = max(len(distinct), 1)
    seen, _ = runs(text * n + words.ids)
    seen, _ = runs(((seen // n * BUCKETS)[:, None] + table.astype(np.int64)[seen % n]).ravel())
    return seen // BUCKETS, seen % BUCKETS, sums(names[words.ids], words.counts) > 0


def _sampled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> list:
    """Features, counterfactual features and label of at most about SAMPLE documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n = part.num_rows
            text, bucket, names = _present(part.column("text"))
            other, changed, _ = _present(part.column("text"), swap=True)
            a, b = np.searchsorted(text, np.arange(n + 1)), np.searchsorted(other, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"),
                 pa.array([bucket[a[i]:a[i + 1]].astype("<i4").tobytes() for i in range(n)], pa.binary()),
                 pa.array([changed[b[i]:b[i + 1]].astype("<i4").tobytes() if names[i] else b"" for i in range(n)],
                          pa.binary())], ["label", "features", "swapped"])

    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    step = max(1, -(-known.count() // SAMPLE))
    some = known.where(F.pmod(F.xxhash64("_id"), F.lit(step)) == 0)
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    return (texts.join(F.broadcast(some), F.col("_doc") == F.col("_id"))   # about SAMPLE rows of two numbers
            .select("label", "text")
            .mapInArrow(run, "label int, features binary, swapped binary").collect())


def _matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate(rows) if rows else np.empty(0, np.int64)), np.array([len(r) for r in rows], np.int64)


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, float]:
    """Weights and bias from (label, features, counterfactual features or none)."""
    label = np.array([r[0] for r in rows], float)
    if not len(label) or label.min() == label.max():
        return np.zeros(BUCKETS), -6.0 if not len(label) or label[0] == 0 else 6.0
    index, size = _matrix([r[1] for r in rows])
    usual = np.bincount(index, minlength=BUCKETS) >= min(LEAST_TEXTS, max(1, len(rows) // 20))
    # Rare words get no weight, so they are left out at once.
    text = np.repeat(np.arange(len(rows)), size)[usual[index]]
    index, size = index[usual[index]], np.bincount(text, minlength=len(rows))
    pairs = [(a[usual[a]], b[usual[b]]) for _, a, b in rows if len(b)]
    # What a swap takes out counts +1, what it brings in -1.
    gone = [np.setdiff1d(a, b) for a, b in pairs]
    come = [np.setdiff1d(b, a) for a, b in pairs]
    swap, swap_size = _matrix([np.concatenate(x) for x in zip(gone, come)])
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in zip(gone, come)] or [np.empty(0)])
    # Both kinds of label weigh the same in total; the bias is set back to the real share below.
    share = label.mean()
    weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / len(label)
    w, bias = np.zeros(BUCKETS), 0.0
    speed, force, speed_b, force_b = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(sums(w[index], size) + bias, -30, 30)))
        error = (p - label) * weight
        grad = np.bincount(index, np.repeat(error, size), BUCKETS)
        if len(swap):
            change = sums(w[swap] * sign, swap_size)
            grad += 2 * FAIRNESS / len(label) * np.bincount(swap, np.repeat(change, swap_size) * sign, BUCKETS)
        speed, force = 0.9 * speed + 0.1 * grad, 0.999 * force + 0.001 * grad**2
        speed_b, force_b = 0.9 * speed_b + 0.1 * error.sum(), 0.999 * force_b + 0.001 * error.sum()**2
        pace = 0.05 / (np.sqrt(force / (1 - 0.999**step)) + 1e-4)
        w = w - pace * speed / (1 - 0.9**step)
        w = np.sign(w) * np.maximum(np.abs(w) - pace * SPARSITY, 0)
        bias -= 0.05 * speed_b / (1 - 0.9**step) / (np.sqrt(force_b / (1 - 0.999**step)) + 1e-4)
    return w, bias + np.log(MISS_COST * share / (1 - share))


def _scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    text, bucket, _ = _present(texts)
    total = np.bincount(text, weights[bucket], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shared(docs: DataFrame, model: tuple[np.ndarray, float]) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), float(model[1])))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """Fit the classifier on labelled documents."""
    rows = _sampled(docs, labels, id_col, text_col, label_col)
    return fit([(r["label"], np.frombuffer(r["features"], "<i4"), np.frombuffer(r["swapped"], "<i4")) for r in rows])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every whole text between 0 and 1; learns from labels outside the held-out fold.

    Returns ``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from
    THRESHOLD on).  A null text is scored as an empty one.  A document with
    several labels counts as toxic if one says so; without labels of both
    kinds all texts get one score.  Repeated rows each get theirs, and an
    empty table gives no rows.
    """
    model = train(docs, labels.where(~held_out(id_col, folds, fold)), id_col, text_col, label_col)
    shared = _shared(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"),
                                              pa.array(_scores(part.column("text"), *shared.value))], ["id", "held_out", "score"])

    rows = docs.select(F.col(id_col).alias("id"), held_out(id_col, folds, fold).alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, held_out boolean, score double").select(
        F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "toxic", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns, whatever those are called.

    A null text is scored as an empty one; rows that repeat each other stay or
    go together.  An empty table stays empty.
    """
    shared = _shared(docs, train(docs, labels, id_col, text_col, label_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield part.filter(pa.array(_scores(part.column(text_col), *shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)
