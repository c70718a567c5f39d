"""Interpolated modified Kneser-Ney bigram model, memory-mapped from sorted hash arrays.

Two passes over the training texts count words and word pairs.  Tasks send
pairs already counted, as byte blocks per shard; a shard's task merges them
and writes arrays sorted by hash to the shared folder.  A context's pairs lie
in one shard, except for very frequent contexts, which are spread.  Workers
map the files and look up whole batches with binary searches, so the model
may be far larger than a worker's memory.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tables import held_out, new_folder, stored
from vitalgrid.llm.words import hash_words, mix, runs, slices, split_words, sums

LEAST_SHARDS = 64
SHARD_TOKENS = 4_000_000
START, END = np.uint64(1), np.uint64(2)    # hashes that stand for a text's borders
_ID_BYTES = 6                              # words are told apart by 48 bits


@dataclass
class Model:
    """What a worker needs to score: totals, discounts, frequent contexts and file names."""
    tokens: int = 0
    words: int = 0
    pairs: int = 0
    bits: int = 6
    spare: float = 0.0      # what discounts leave for words regardless of their contexts
    pair_discounts: tuple[float, float, float] = (0.5, 1.0, 1.5)
    word_discounts: tuple[float, float, float] = (0.5, 1.0, 1.5)
    frequent: dict[int, tuple[int, int, int, int]] = field(default_factory=dict)   # total, followers seen 1, 2, 3+ times
    files: dict[tuple[str, int], str] = field(default_factory=dict)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with each text's end token, the hash before each, and tokens per text."""
    words = split_words(texts, lower=True)
    hashes = (hash_words(words.distinct) >> np.uint64(64 - 8 * _ID_BYTES))[words.ids]
    ends = np.cumsum(words.counts)
    current = np.insert(hashes, ends, END)
    counts = words.counts + 1
    before = np.concatenate([[START], current[:-1]]).astype(np.uint64)
    before[np.cumsum(counts) - counts] = START
    return current, before, counts


def _pair(before: np.ndarray, current: np.ndarray) -> np.ndarray:
    return mix(mix(before) ^ current)


def _shard(before: np.ndarray, pair: np.ndarray, frequent: np.ndarray, bits: int) -> np.ndarray:
    """A pair's shard: its context's, or its own where the context is frequent."""
    return (np.where(np.isin(before, frequent), pair, mix(before)) >> np.uint64(64 - bits)).astype(np.int64)


def _count_words(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            word, n = runs(_sequence(part.column("text"))[0])
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _short(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def _count_pairs(docs: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """Blocks of counted pairs per shard: contexts, how many words follow each, those words, and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            current, before, _ = _sequence(part.column("text"))
            pair = _pair(before, current)
            order = np.argsort(pair)
            first = np.flatnonzero(np.append(True, pair[order][1:] != pair[order][:-1]))
            n = np.diff(np.append(first, len(order)))
            at = order[first]
            shard = _shard(before[at], pair[at], frequent, bits)
            order = np.lexsort((before[at], shard))
            at, n, shard = at[order], n[order], shard[order]
            cuts = np.searchsorted(shard, np.arange((1 << bits) + 1))
            blocks = []
            for a, b in zip(cuts, cuts[1:]):
                context, followers = runs(before[at[a:b]])
                ids = current[at[a:b]].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_ID_BYTES]
                blocks.append([context.tobytes(), *(v.dtype.char.encode() + v.tobytes() for v in (_short(followers), _short(n[a:b]))),
                               ids.tobytes()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(1 << bits), pa.int32()), *[pa.array([b[k] for b in blocks], pa.binary()) for k in range(4)]],
                ["shard", "contexts", "followers", "n", "words"])

    return docs.mapInArrow(run, "shard int, contexts binary, followers binary, n binary, words binary")


def _unpacked(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts, words and counts of one block after another."""
    out = []
    for contexts, followers, n, words in zip(*[rows.column(c).to_pylist() for c in ("contexts", "followers", "n", "words")]):
        ids = np.zeros((len(words) // _ID_BYTES, 8), np.uint8)
        ids[:, :_ID_BYTES] = np.frombuffer(words, np.uint8).reshape(-1, _ID_BYTES)
        out.append((np.repeat(np.frombuffer(contexts, np.uint64), np.frombuffer(followers[1:], followers[:1].decode())),
                    ids.view("<u8").ravel(), np.frombuffer(n[1:], n[:1].decode()).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _write(folder: str, columns: dict[str, np.ndarray]) -> str:
    """Write arrays as an uncompressed Arrow file under a name of its own, so a repeated task harms nothing."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.arrow"
    batch = pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))
    with system.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return f"{folder}/{name}"


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows sorted by ``shard``, one shard at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        cuts = np.flatnonzero(np.diff(shard)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(shard)]):
            if b > a:
                if waiting and waiting[0].column("shard")[0].as_py() != shard[a]:
                    yield waiting[0].column("shard")[0].as_py(), pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    waiting = []
                waiting.append(batch.slice(a, b - a))
    if waiting:
        yield waiting[0].column("shard")[0].as_py(), pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


_FACTS = "kind string, shard int, file string, facts array<long>, word long, preceded long"


def _facts(kind: str, shard: int, file: str, facts: np.ndarray, word: np.ndarray, preceded: np.ndarray) -> pa.RecordBatch:
    """One row about a file, then one row per word with the number of contexts it follows."""
    n = len(word)
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] + [None] * n, pa.string()), pa.array(np.full(n + 1, shard), pa.int32()),
         pa.array([file] + [None] * n, pa.string()), pa.array([facts.tolist()] + [None] * n, pa.list_(pa.int64())),
         pa.array(np.append(np.uint64(0), word).view(np.int64)), pa.array(np.append(0, preceded), pa.int64())],
        [c.split()[0] for c in _FACTS.split(", ")])


def _merge_pairs(blocks: DataFrame, frequent: np.ndarray, bits: int, folder: str) -> DataFrame:
    """Write each shard's pair counts and context totals; return facts and preceded words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            before, word, n = _unpacked(rows)
            pair = _pair(before, word)
            order = np.argsort(pair)
            first = np.flatnonzero(np.append(True, pair[order][1:] != pair[order][:-1])) if len(order) else order
            n = np.add.reduceat(n[order], first) if len(order) else n
            before, word, pair = before[order][first], word[order][first], pair[order][first]
            pairs = _write(folder, {"pair": pair, "n": _short(n)})

            order = np.argsort(before, kind="stable")
            context, followers = runs(before)
            starts = np.cumsum(followers) - followers
            table = np.stack([np.add.reduceat(x[order].astype(np.int64), starts) if len(starts) else np.empty(0, np.int64)
                              for x in (n, n == 1, n == 2, n > 2)], axis=1)
            spread = np.isin(context, frequent)
            names = ("total", "once", "twice", "more")
            contexts = _write(folder, {"context": context[~spread]}
                              | {c: _short(table[~spread, k]) for k, c in enumerate(names)})
            yield _facts("pair", shard, pairs, np.array([len(n), *((n == k).sum() for k in (1, 2, 3, 4))]), *runs(word))
            yield _facts("context", shard, contexts, np.column_stack([context[spread].view(np.int64), table[spread]]).ravel(),
                         word[:0], n[:0])

    return blocks.repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(run, _FACTS)


def _merge_words(counts: DataFrame, bits: int, folder: str) -> DataFrame:
    """Write each shard's words with their counts and the number of contexts they follow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            n, preceded = rows.column("n").to_numpy(), rows.column("preceded").to_numpy()
            file = _write(folder, {"word": rows.column("word").to_numpy().view(np.uint64), "n": _short(n),
                                   "preceded": _short(preceded)})
            facts = np.array([len(n), *((preceded == k).sum() for k in (1, 2, 3, 4))])
            yield _facts("word", shard, file, facts, np.empty(0, np.uint64), n[:0])

    return (counts.withColumn("shard", F.col("word").bitwiseAND((1 << bits) - 1).cast("int"))
            .repartition(1 << bits, "shard").groupBy("shard", "word")
            .agg(F.sum("n").alias("n"), F.sum("preceded").alias("preceded"))
            .sortWithinPartitions("shard", "word").mapInArrow(run, _FACTS))


def _discounts(seen: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many entries were seen 1, 2, 3 and 4 times."""
    if not seen.all():
        return 0.5, 1.0, 1.5
    y = seen[0] / (seen[0] + 2 * seen[1])
    return tuple(float(np.clip(k - (k + 1) * y * seen[k] / seen[k - 1], 0.0, k)) for k in (1, 2, 3))


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all texts and write the model's arrays to the shared folder."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = stored(_count_words(texts), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    bits = max(LEAST_SHARDS, tokens // SHARD_TOKENS).bit_length() - 1
    # At most 4 * 2**bits words can be this frequent.
    often = words.where(F.col("n") > max(tokens >> (bits + 2), 1000)).select("word").collect()
    frequent = np.array([START, *(r["word"] for r in often)], np.uint64)
    folder = new_folder(docs.sparkSession, "ngram-model")
    facts = stored(_merge_pairs(_count_pairs(texts, frequent, bits), frequent, bits, folder), "words")
    counts = (words.withColumn("preceded", F.lit(0).cast("long"))
              .unionByName(facts.where("file IS NULL").select("word", F.lit(0).cast("long").alias("n"), "preceded")))
    about = facts.where("file IS NOT NULL").collect() + _merge_words(counts, bits, folder).collect()
    model = Model(tokens=tokens, words=distinct, bits=bits, files={(r["kind"], r["shard"]): r["file"] for r in about})
    total = {k: np.sum([r["facts"] for r in about if r["kind"] == k] or [[0] * 5], axis=0) for k in ("pair", "word")}
    model.pairs = int(total["pair"][0])
    model.pair_discounts, model.word_discounts = (_discounts(total[k][1:].astype(float)) for k in ("pair", "word"))
    seen = total["word"]
    d1, d2, d3 = model.word_discounts
    model.spare = float(d1 * seen[1] + d2 * seen[2] + d3 * (seen[0] - seen[1] - seen[2]))
    for r in about:
        if r["kind"] == "context":
            for context, *row in np.array(r["facts"], np.int64).reshape(-1, 5).tolist():
                model.frequent[context] = tuple(map(sum, zip(model.frequent.get(context, (0, 0, 0, 0)), row)))
    return model


@functools.lru_cache(4096)
def _mapped(file: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory; from a remote store through an unlinked local copy."""
    system, path = fs.FileSystem.from_uri(file)
    if isinstance(system, fs.LocalFileSystem):
        source = pa.memory_map(path)
    else:
        with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(path) as stream:
            while block := stream.read(1 << 24):
                copy.write(block)
            copy.flush()
            source = pa.memory_map(copy.name)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: column.to_numpy() for name, column in zip(batch.schema.names, batch.columns)}


def _found(model: Model, kind: str, keys: np.ndarray, shard: np.ndarray, names: list[str]) -> np.ndarray:
    """Values of ``names`` for every key; 0 where the model has none."""
    out = np.zeros((len(names), len(keys)))
    order = np.lexsort((keys, shard))
    cuts = np.searchsorted(shard[order], np.arange((1 << model.bits) + 1))
    for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
        file = model.files.get((kind, s))
        if b > a and file:
            arrays, own = _mapped(file), order[a:b]
            known = arrays[kind]
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                hit = known[at] == keys[own]
                for k, name in enumerate(names):
                    out[k, own[hit]] = arrays[name][at[hit]]
    return out


def _less(n: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return n - np.array([0.0, *discounts])[np.minimum(n, 3).astype(int)]


def token_scores(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token its log10 probability and its count in training; also tokens per text."""
    current, before, counts = _sequence(texts)
    word, of_word = np.unique(current, return_inverse=True)
    n, preceded = _found(model, "word", word, (word & np.uint64((1 << model.bits) - 1)).astype(np.int64), ["n", "preceded"])
    # Below everything lies an even share for each known word and one for all unknown ones.
    p_word = (_less(preceded, model.word_discounts) + model.spare / (model.words + 1)) / model.pairs if model.pairs \
        else np.full(len(word), 1 / (model.words + 1))

    frequent = np.array(list(model.frequent), np.int64).view(np.uint64)
    context, of_context = np.unique(before, return_inverse=True)
    table = _found(model, "context", context, _shard(context, context, frequent[:0], model.bits),
                   ["total", "once", "twice", "more"])
    for k in np.flatnonzero(np.isin(context, frequent)):
        table[:, k] = model.frequent[int(context[k].view(np.int64))]
    total = np.maximum(table[0], 1)
    back = np.where(table[0] > 0, np.tensordot(model.pair_discounts, table[1:], 1) / total, 1.0)

    pair, at, of_pair = np.unique(_pair(before, current), return_index=True, return_inverse=True)
    together = _found(model, "pair", pair, _shard(before[at], pair, frequent, model.bits), ["n"])[0]
    p = (_less(together, model.pair_discounts) / total[of_context[at]] + back[of_context[at]] * p_word[of_word[at]])
    return np.log10(p)[of_pair], n[of_word], counts


def score_texts(docs: DataFrame, folds: int = 10, fold: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the documents outside the held-out fold.

    Tokens are words with A-Z in lower case, and one end per text.  Returns
    ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed single-word model),
    ``score`` (the model's log10 probability) and ``perplexity``.  A null text
    counts as empty and has its end only; a null id is never held out.
    """
    test = held_out(id_col, folds, fold)
    model = train(docs.where(~test), text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            score, n, counts = token_scores(model, part.column("text"))
            base = np.log10((n + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            score = sums(score, counts)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("held_out"), pa.array(counts, pa.int64()),
                 pa.array(sums(n > 0, counts).astype(np.int64)), pa.array(np.full(len(counts), model.tokens, np.int64)),
                 pa.array(sums(base, counts)), pa.array(score), pa.array(10 ** np.minimum(-score / counts, 300))],
                ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    rows = docs.select(docs[id_col].alias("id"), test.alias("held_out"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double, perplexity double").withColumnRenamed("id", id_col)
