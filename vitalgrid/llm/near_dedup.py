"""Near-duplicate documents by probability Jaccard similarity of word shingles.

A text is the weighted set of its runs of five words; the weight is how often
a run occurs.  ProbMinHash signatures are made from Poisson processes: every
shingle sends arrivals at a rate equal to its weight, each arrival hits a
random register, and the earliest one keeps it.  Shingles whose next arrival
is later than all registers stop early.  Two signatures agree in a register
with exactly the probability Jaccard similarity of their texts.

Bands of registers give buckets.  In each bucket, members are first compared
with its hub, the text that meets most others, by their whole shingle sets.  A
look at a few bands finds the large groups; then each group sends one member,
another one each time, to the hubs of all its buckets.  So most copies are
linked at the price of one pair a member.

What is still apart is then compared in full: every text with every text of
another class in its buckets, first for a few texts, at last for all.  Classes
that grow together on the way need no more pairs.  One bit of every register
tells how alike two texts are about; pairs that it shows to be too unlike are
never formed.  Nor are pairs where maps of the shingles' places show too many
that only one text has.  Nothing else is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tables import stored
from vitalgrid.llm.words import hash_words, mix, runs, slices, split_words
from vitalgrid.operators.components import components
from vitalgrid.operators.keys import BROADCAST_MAX_BYTES, plan_size_bytes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 48, 8    # misses a pair of similarity 0.8 once in 7,000 times, one of 0.85 once in millions
BIT_WORDS = BANDS * ROWS // 64
FIRST_BANDS = 6        # enough to find most members of a large group
SURE = 4.5             # standard deviations by which register bits may differ more than expected
SHARES = [64, 8, 1]    # one text in so many meets all texts of other classes; at last every text does
AT_ONCE = 1 << 17      # arrivals that are drawn together
SIDE_BY_SIDE = 1_000   # texts of a bucket that one task compares with the others
PLACES = 1024          # bits of the map that shows where a text has shingles
TEXT_AT_ONCE = 2 << 20  # bytes of text whose shingles and registers a task holds together


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index, 50-bit hash and count, in that order.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = split_words(texts)
    h = hash_words(words.distinct)[words.ids]
    counts = words.counts
    n_runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), n_runs)
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(n_runs) - n_runs), n_runs) + np.arange(n_runs.sum())
    ends = np.cumsum(counts)[text]
    key = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        at = first + k
        key = mix(key) ^ np.where(at < ends, h[np.minimum(at, max(len(h) - 1, 0))], np.uint64(0))
    # A slice has fewer than 2**14 texts, so text and hash fit one integer.
    both, weight = runs((text.astype(np.uint64) << np.uint64(50)) | (mix(key) >> np.uint64(14)))
    return (both >> np.uint64(50)).astype(np.int64), both & np.uint64((1 << 50) - 1), weight


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """ProbMinHash registers of ``n`` texts; registers of texts without shingles stay 0."""
    earliest = np.full(n * size, np.inf)
    holder = np.zeros(n * size, np.uint64)
    seed = mix(shingle)
    time = np.zeros(len(text))
    rate = -1 / weight
    done = 0
    while len(text):
        # Short texts need many arrivals of each shingle; the fewer are left, the more are drawn together.
        more = max(1, min(AT_ONCE // len(text), size))
        draw = mix(seed[:, None] + np.arange(done, done + more, dtype=np.uint64))
        times = np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) * rate[:, None]
        times[:, 0] += time
        times = np.cumsum(times, axis=1)
        time = times[:, -1]
        register = ((mix(draw) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) + (text * size)[:, None]
        sooner = np.flatnonzero(times < earliest[register])
        place, arrival = register.ravel()[sooner], times.ravel()[sooner]
        np.minimum.at(earliest, place, arrival)
        won = earliest[place] == arrival
        holder[place[won]] = shingle[sooner[won] // more] + np.uint64(1)
        going = np.flatnonzero(time < earliest.reshape(n, size).max(axis=1)[text])
        text, shingle, rate, seed, time = text[going], shingle[going], rate[going], seed[going], time[going]
        done += more
    return holder.reshape(n, size)


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, a hash of the text, ``digest`` of its shingle set (null without words) and bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=TEXT_AT_ONCE):
            n = part.num_rows
            text, shingle, weight = shingles(part.column("text"))
            registers = signatures(text, shingle, weight, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            bands = np.full((n, BANDS), 7, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                bands = mix(bands) ^ registers[:, :, r]
            flat = registers.reshape(n, BANDS * ROWS)
            bits = np.packbits((mix(flat ^ (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(51))) >> np.uint64(63))
                               .astype(bool), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_hash"), pa.array(_digests(text, shingle, weight, n), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()),
                                          pa.array(mix(bands).view(np.int64).ravel())),
                 pa.array(np.bincount(text, minlength=n), pa.int32()),
                 pa.array(_peaks(text, weight, n)),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BIT_WORDS, pa.int32()), pa.array(bits.ravel()))],
                ["id", "text_hash", "digest", "bands", "n", "peak", "bits"])

    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                       docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text_hash long, digest binary, bands array<long>, n int, peak double, bits array<long>")


def _peaks(text: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Largest share of one shingle in each text."""
    largest = np.zeros(n)
    np.maximum.at(largest, text, weight)
    return largest / np.maximum(np.bincount(text, weight, n), 1)


def _digests(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> list[bytes | None]:
    ends = np.searchsorted(text, np.arange(n + 1))
    return [xxhash.xxh3_128_digest(shingle[a:b].tobytes() + weight[a:b].tobytes()) if b > a else None
            for a, b in zip(ends, ends[1:])]


def _only(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without those that a later join with ``wanted`` (one column) drops, so that they are not shuffled.

    Where ``wanted`` is too large to broadcast, all rows are left to that join.
    """
    if plan_size_bytes(wanted) > BROADCAST_MAX_BYTES:
        return rows
    return rows.join(F.broadcast(wanted.toDF("_wanted")), F.col(column).eqNullSafe(F.col("_wanted")), "left_semi")


def _shingle_sets(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole weighted shingle sets of ``nodes``, read from one document of each, with their ``total`` weight and ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=TEXT_AT_ONCE):
            n = part.num_rows
            text, shingle, weight = shingles(part.column("text"))
            same = [a == b for a, b in zip(_digests(text, shingle, weight, n), part.column("digest").to_pylist())]
            ends = np.searchsorted(text, np.arange(n + 1))
            spans = [(a, b) for a, b, ok in zip(ends, ends[1:], same) if ok]   # another text may repeat the id
            held = np.zeros((n, PLACES), bool)
            held[text, shingle % np.uint64(PLACES)] = True
            places = np.packbits(held[same], axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("node").filter(pa.array(same)), pa.array([int(b - a) for a, b in spans], pa.int32()),
                 pa.array([shingle[a:b].astype("<u8").tobytes() for a, b in spans], pa.binary()),
                 pa.array([b"" if (weight[a:b] == 1).all() else weight[a:b].astype("<u4").tobytes()
                           for a, b in spans], pa.binary()),
                 pa.array([int(weight[a:b].sum()) for a, b in spans], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(spans) + 1) * (PLACES // 64), pa.int32()), pa.array(places.ravel()))],
                ["node", "n", "shingles", "weights", "total", "places"])

    texts = docs.select(docs[id_col].alias("doc"), docs[text_col].alias("text"))
    return (_only(texts, "doc", nodes.select("id")).join(nodes, F.col("doc").eqNullSafe(F.col("id"))).select("node", "digest", "text")
            .mapInArrow(run, "node long, n int, shingles binary, weights binary, total long, places array<long>").dropDuplicates(["node"]))


def probability_jaccard(a: np.ndarray, p: np.ndarray, b: np.ndarray, q: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets (sorted members, weights)."""
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    # For a member x: 1 / sum over y of max(p_y / p_x, q_y / q_x).  Only the ratio q_y / p_y decides
    # which side is larger, so running sums over members ordered by it give all sums at once.
    x = np.union1d(a, b)
    pa_, qb = np.zeros(len(x)), np.zeros(len(x))
    pa_[np.searchsorted(x, a)] = p
    qb[np.searchsorted(x, b)] = q
    ratio = np.divide(qb, pa_, out=np.full(len(x), np.inf), where=pa_ > 0)
    order = np.argsort(ratio, kind="stable")
    ps = np.concatenate([[0], np.cumsum(pa_[order])])
    qs = np.concatenate([[0], np.cumsum(qb[order])])
    own = q[j] / p[i]
    k = np.searchsorted(ratio[order], own, "right")   # members up to here count by p, the rest by q
    return float((1 / (ps[k] / p[i] + (qs[-1] - qs[k]) / q[j])).sum())


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Add ``linked``: whether the whole shingle sets of ``node`` and ``hub`` are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                x, y = (np.frombuffer(s["shingles"], "<u8") for s in (a, b))
                p, q = (np.frombuffer(s["weights"], "<u4").astype(float) if s["weights"] else np.ones(s["n"])
                        for s in (a, b))
                linked.append(probability_jaccard(x, p, y, q) >= similarity - 1e-12)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("hub"), pa.array(linked, pa.bool_())],
                                             ["node", "hub", "linked"])

    whole = F.struct("n", "shingles", "weights")
    a, b = (_only(sets, "node", pairs.select(side).distinct()) for side in ("node", "hub"))
    return (pairs.join(a.select("node", whole.alias("a")), "node")
            .join(b.select(F.col("node").alias("hub"), whole.alias("b")), "hub")
            .select("node", "hub", "a", "b").mapInArrow(run, "node long, hub long, linked boolean"))


def _alike(a: str, b: str, similarity: float) -> Column:
    """False where two texts (structs ``a`` and ``b`` of n, peak, bits, total and places) can't be similar enough.

    They overlap by n_a * peak_b at most, and their register bits differ about as often as their registers.
    Every place that only one text has is a shingle that the other one lacks.  If such shingles make up the
    shares x and y of two texts, their similarity s is (1 - x) * (1 - y) / (1 - x * y) at most, which
    means that (1 - (1 + s) * x) * (1 - (1 + s) * y) is s * s or more.
    """
    size, odds = BANDS * ROWS, (1 - similarity) / 2   # of two differing registers, half have the same bit
    most = size * odds + SURE * (size * odds * (1 - odds)) ** 0.5
    differ = sum(F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(BIT_WORDS))
    least = similarity - 1e-9
    x, y = (F.aggregate(F.zip_with(f"{one}.places", f"{two}.places", lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))),
                        F.lit(0), lambda total, count: total + count) / F.col(f"{one}.total") for one, two in ((a, b), (b, a)))
    return ((F.col(f"{a}.n") * F.col(f"{b}.peak") >= least) & (F.col(f"{b}.n") * F.col(f"{a}.peak") >= least)
            & (differ <= most) & ((1 - (1 + least) * x) * (1 - (1 + least) * y) >= least**2))


def _meet(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (node, hub) of the members (bucket, meets, text) of each bucket with the one that meets most others."""
    chosen = members.groupBy(F.col("bucket").alias("_bucket")).agg(F.max(F.struct("meets", "text")).alias("best"))
    chosen = chosen.select("_bucket", F.col("best.text").alias("other"))
    met = members.join(chosen, (F.col("bucket") == F.col("_bucket")) & _alike("text", "other", similarity))
    return _pairs(met)


def _pairs(met: DataFrame) -> DataFrame:
    """Each pair of different nodes among the structs ``text`` and ``other`` once."""
    a, b = F.col("text.node"), F.col("other.node")
    return stored(met.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("hub")).distinct(), "near")


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """The buckets that several texts share: ``bucket``, its number ``band`` and ``node``, one row per text."""
    spread = texts.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    return stored(spread.join(shared, "bucket"), "near")


def _apart(buckets: DataFrame, texts: DataFrame, roots: DataFrame, share: int, similarity: float) -> DataFrame:
    """Pairs of texts of different classes (``roots``) that share a bucket and may be similar.

    One side of the pairs is one text in ``share``.  In each bucket, texts
    outside its largest class meet all others, so a class is never paired with itself there.
    """
    spread = buckets.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = (spread.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("bucket").agg(F.count(F.lit(1)).alias("classes"), F.sum("n").alias("size"),
                                    F.max(F.struct("n", "root"))["root"].alias("largest"))
             .where("classes > 1").select("bucket", "largest", F.ceil(F.col("size") / SIDE_BY_SIDE).alias("parts")))
    members = stored(spread.join(mixed, "bucket").join(texts, "node"), "near")
    few = members.where("root != largest").select(
        "bucket", "root", "text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    node = F.col("text.node")
    many = members.where(F.pmod(F.xxhash64(node), F.lit(share)) == 0).select(
        "bucket", F.pmod(F.xxhash64(node, F.lit(1)), "parts").alias("part"),
        F.col("root").alias("_root"), F.col("text").alias("other"))
    return _pairs(few.join(many, ["bucket", "part"]).where((F.col("root") != F.col("_root")) & _alike("text", "other", similarity)))


def _members(buckets: DataFrame, texts: DataFrame, bands: int, roots: DataFrame | None = None) -> DataFrame:
    """One member of each group (``roots``) in every bucket of the first ``bands`` that several groups share."""
    spread = buckets.where(F.col("band") < bands)
    spread = spread.withColumn("root", F.col("node")) if roots is None else spread.join(roots, "node", "left")
    spread = spread.select("node", F.coalesce("root", "node").alias("root"), "bucket")
    # The smallest node after flipping the bucket's bits is another one in each bucket; flipping again gives it back.
    one = spread.groupBy("bucket", "root").agg(F.min(F.col("node").bitwiseXOR(F.col("bucket"))).alias("drawn"))
    shared = one.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(one.join(shared, "bucket")
                     .select("bucket", F.col("drawn").bitwiseXOR(F.col("bucket")).alias("node"), "size"), "near")
    meets = members.groupBy("node").agg(F.sum("size").alias("meets")).join(texts, "node")
    return members.drop("size").join(meets, "node")


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its class of near copies and whether it is the one that stays.

    Returns ``id_col``, ``class_id`` (smallest id of the class), ``class_size``,
    ``kept`` and ``text_hash``.  Texts are linked when the probability Jaccard
    similarity of their five-word shingles is ``similarity`` or more; classes
    follow links.  The smallest id stays, the first in input order where rows
    repeat it.  Texts without a word, null ones included, are classes of their
    own; a null id comes after all others.  An empty table gives no rows.
    """
    docs_rows = stored(_sketches(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "near")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    texts = stored(docs_rows.where("digest IS NOT NULL").groupBy("digest")
                   .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"), F.min("bands").alias("bands"),
                        F.min("n").alias("n"), F.min("peak").alias("peak"), F.min("bits").alias("bits"))
                   .withColumn("node", F.monotonically_increasing_id()), "near")
    buckets = _shared_buckets(texts)
    meeting = stored(texts.drop("bands").join(buckets.select("node").distinct(), "node", "left_semi"), "near")
    # Only these texts can have partners; their shingle sets are made once.
    sets = stored(_shingle_sets(docs, stored(meeting.select("node", "digest", "first.id"), "near"), id_col, text_col), "near")
    facts = stored(meeting.drop("n").join(sets.drop("shingles", "weights"), "node")
                   .select("node", F.struct("node", "n", "peak", "bits", "total", "places").alias("text")), "near")
    roots = None
    for step in [lambda: _meet(_members(buckets, facts, FIRST_BANDS), similarity),
                 lambda: _meet(_members(buckets, facts, BANDS, roots), similarity),
                 *[lambda share=share: _apart(buckets, facts, roots, share, similarity) for share in SHARES]]:
        pairs = step()
        links = stored(_verified(pairs, sets, similarity).where("linked").select("node", "hub"), "near")
        if roots is None or not links.isEmpty():
            roots = components(links if roots is None else links.unionByName(roots.withColumnRenamed("root", "hub")),
                               lambda df: stored(df, "near"))
    rooted = texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = stored(rooted.select("digest", "root", "first", "copies"), "near")
    classes = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("copies").alias("class_size"))
    found = docs_rows.select("id", "row", "digest", "text_hash").join(rooted.join(classes.withColumnRenamed("first", "stays"), "root")
                                         .select("digest", "stays", "class_size"), "digest", "left")
    return found.select(
        F.col("id").alias(id_col), F.when(F.col("stays").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("stays.row") == F.col("row"), F.lit(True)).alias("kept"), "text_hash")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """The documents without all but one of each class of near copies, columns unchanged.

    Rows that repeat both id and text of a document that stays are kept with
    it; drop exact copies first to avoid them.
    """
    classes = stored(near_classes(docs, id_col, text_col, similarity), "near")
    key = [classes[id_col], classes["text_hash"]]
    gone = classes.where("NOT kept").select(*key).subtract(classes.where("kept").select(*key)).toDF("gone_id", "gone_hash")
    return docs.join(gone, docs[id_col].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs[text_col]) == gone["gone_hash"]),
                     "left_anti")
