"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counts are gathered from all labelled documents.  The matrix of log
probabilities (BUCKETS by languages) is broadcast; documents are scored in
batches, each distinct word once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tables import held_out
from vitalgrid.llm.words import mix, slices, split_words, sums

BUCKETS = 1 << 14
NGRAM = 3    # longest n-gram
SMOOTHING = 0.5
UNKNOWN = "und"


@functools.lru_cache(1)
def _letters() -> np.ndarray:
    """For every character, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def word_ngrams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character n-grams of every word with its borders: word index and bucket; also the words with a letter."""
    n_words = len(distinct)
    try:
        lowered = pc.utf8_lower(distinct.cast(pa.string()))
    except pa.ArrowInvalid:   # bytes that are no text
        lowered = pa.array([w.decode("utf-8", "replace").lower() for w in distinct.to_pylist()], pa.string())
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, n_words], pa.int32()), lowered), " ")[0].as_py() or ""
    chars = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    border = chars == 32
    word = np.cumsum(border) - 1
    lettered = np.bincount(word[_letters()[chars]], minlength=n_words)[:n_words] > 0
    owners, buckets = [], []
    key = np.zeros(len(chars), np.uint64)
    inner = np.ones(len(chars), bool)
    for n in range(1, NGRAM + 1):
        # n-grams that begin at each place, grown by one character; a border only begins or ends one.
        size = len(chars) - n + 1
        key = key[:size] * np.uint64(0x100000001B3) + (chars[n - 1:] + np.uint32(1))
        if n > 2:
            inner = inner[:size] & ~border[n - 2:n - 2 + size]
        at = np.flatnonzero(inner[:size] & ~border[:size] if n == 1 else inner[:size])
        owners.append(word[at])
        buckets.append((mix(key[at]) >> np.uint64(50)).astype(np.int64))
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    real = owner < n_words
    return owner[real], bucket[real], lettered


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log priors, and log probabilities of every bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for part in slices(batches):
            words = split_words(part.column("text"))
            owner, bucket, _ = word_ngrams(words.distinct)
            langs = np.array(part.column("lang").to_pylist(), object)
            of_word = np.repeat(langs, words.counts)
            for lang in set(langs.tolist()):
                often = np.bincount(words.ids[of_word == lang], minlength=len(words.distinct))
                total[lang] = total.get(lang, 0) + np.bincount(bucket, often[owner], BUCKETS)
                texts[lang] = texts.get(lang, 0) + int((langs == lang).sum())
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1), pa.string()), pa.array(np.append(used, -1), pa.int32()),
                 pa.array(np.append(counts[used], texts[lang]).astype(np.int64))], ["lang", "bucket", "n"])

    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = (known.mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())   # BUCKETS + 1 rows a language at most
    langs = sorted({r["lang"] for r in rows})
    counts = np.zeros((len(langs), BUCKETS + 1))
    for r in rows:
        counts[langs.index(r["lang"]), r["bucket"]] = r["n"]
    texts, grams = counts[:, -1], counts[:, :-1] + SMOOTHING
    return langs, np.log(texts / max(texts.sum(), 1)), np.log(grams / grams.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, folds: int = 5, fold: int = 0, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> DataFrame:
    """Predict each document's language from its whole text.

    Learns from documents outside the held-out fold whose language is known.
    Returns ``id_col``, ``held_out``, ``lang_pred`` and ``score``, the
    posterior probability.  A text that is null or has no letter is ``und``
    with score 0, and so is every text when nothing could be learned.
    """
    test = held_out(id_col, folds, fold)
    langs, prior, logs = train(docs.where(~test), text_col, lang_col)
    shared = docs.sparkSession.sparkContext.broadcast(logs.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for part in slices(batches):
            words = split_words(part.column("text"))
            owner, bucket, lettered = word_ngrams(words.distinct)
            readable = sums(lettered[words.ids], words.counts) > 0
            if langs:
                each = np.stack([np.bincount(owner, row[bucket], len(words.distinct)) for row in table], axis=1)
                fit = sums(each[words.ids], words.counts) + prior
                best = fit.argmax(axis=1)
                sure = 1 / np.exp(fit - fit.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                best, sure = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
            readable &= bool(langs)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("held_out"),
                 pa.array([langs[k] if ok else UNKNOWN for k, ok in zip(best, readable)], pa.string()),
                 pa.array(np.where(readable, sure, 0.0))], ["id", "held_out", "lang_pred", "score"])

    rows = docs.select(docs[id_col].alias("id"), test.alias("held_out"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, held_out boolean, lang_pred string, score double"
                           ).withColumnRenamed("id", id_col)
