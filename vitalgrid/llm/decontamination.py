"""Benchmark passages in training documents, found by winnowing.

Texts are compared by windows of ten words.  The smallest hash of the
five-word grams in a window is its fingerprint: equal windows have equal
fingerprints, wherever they stand, so every shared span of ten words or more
is found.  Neighbouring windows mostly share their fingerprint, and a document
sends one row for each such run.

Only runs whose fingerprint occurs in a benchmark item are extended: the
windows of the run are compared with the item's windows, word by word.  An
item of fewer words than a window is one window of its own length, with grams
half as long as itself.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tables import stored
from vitalgrid.operators.keys import broadcast_if_small

WINDOW = 10
# Between words: everything in ASCII but letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of ``text``, A-Z as a-z; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAPS), "")


def _grams(length: int) -> tuple[int, int]:
    """Words of a gram and grams of a window."""
    gram = (length + 1) // 2
    return gram, length - gram + 1


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows that share a fingerprint, and where each begins: ``fingerprint``, ``start``.

    ``text`` becomes ``n_words``; other columns stay.  A run has as many
    windows as a window has grams, at most.  Every text also gives one row
    without a fingerprint, at -1.
    """
    keep = [c for c in texts.columns if c != "text"]
    gram, grams = _grams(length)
    words = texts.select(*keep, F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("_words"))
    hashed = words.select(*keep, F.size("_words").alias("n_words"), F.transform(
        "_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, gram)])).alias("_hashes"))
    # Nothing but the explode may look at the hashes: a filter would be moved down and compute them anew for each word.
    placed = hashed.select("*", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("_hashes") - length, F.lit(-1)))).alias("start"))
    at = [F.get("_hashes", F.col("start") + k) for k in range(-1, grams)]
    least = F.least(*at[1:]) if grams > 1 else at[1]
    marked = placed.select(*keep, "n_words", "start", F.when(F.col("start") >= 0, least).alias("fingerprint"),
                           at[0].alias("_left"), at[-1].alias("_entered"))
    # A run ends when a gram as small as the fingerprint leaves the window or enters it.
    begins = (F.col("start") <= 0) | (F.col("_left") <= F.col("fingerprint")) | (F.col("_entered") == F.col("fingerprint"))
    return marked.where(begins).drop("_left", "_entered")


def _windows(texts: DataFrame, length: int, starts: Column) -> DataFrame:
    """The windows of ``length`` words at ``starts`` of ``words``, joined by blanks; other columns stay."""
    keep = [c for c in texts.columns if c != "words"]
    placed = texts.select("*", F.explode(starts).alias("start")).where(F.col("start") + length <= F.size("words"))
    return placed.select(*keep, "start", F.lit(length).alias("length"),
                         F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("window"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _item_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> tuple[DataFrame, list[int]]:
    """Every window of every item (``item``, ``length``, ``window``) and the lengths that occur."""
    items = stored(benchmark.select(F.col(item_col).alias("item"), _words(F.col(text_col)).alias("words")), "leaks")
    items = items.where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    lengths = sorted(r[0] for r in items.select(size).distinct().collect()) or [window]   # at most ``window`` numbers
    windows = [_windows(items.where(size == n), n, F.sequence(F.lit(0), F.size("words") - n)) for n in lengths]
    return stored(_union(windows).select("item", "length", "window").distinct(), "leaks"), lengths


def shared_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    window: int = WINDOW) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where documents repeat benchmark items: texts, passages and the items of each window.

    * ``id``, ``text_hash``, ``n_words``, ``rows``: every text and how many rows repeat it with its id;
    * ``id``, ``text_hash``, ``start``, ``length`` (in words), ``window``: every shared window, in lower case;
    * ``window``, ``item``: the items that hold it.

    Null texts count as empty; items without words match nothing.
    """
    of_items, lengths = _item_windows(benchmark, item_col, item_text_col, window)
    known = stored(of_items.select("length", "window").distinct(), "leaks")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
                        F.col(text_col).alias("text"))
    runs = []
    for n in lengths:
        prints = stored(_runs(known.where(F.col("length") == n).select(F.col("window").alias("text")), n)
                        .where("start >= 0").select("fingerprint").distinct(), "leaks")
        known_run = broadcast_if_small(prints.withColumn("found", F.lit(True)))
        runs.append(_runs(texts, n).join(known_run, "fingerprint", "left").where("found OR start < 0").select(
            "id", "text_hash", "n_words", F.struct(F.lit(n).alias("length"), "start").alias("run")))
    started = F.col("run.start") >= 0
    found = stored(_union(runs).groupBy("id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count(F.when(~started, 1)).alias("rows"),
        F.collect_set(F.when(started, F.col("run"))).alias("runs")), "leaks")

    hit = found.where(F.size("runs") > 0).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "runs")
    again = stored(texts.join(hit, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
                   .select("id", "text_hash", "runs", _words(F.col("text")).alias("words")), "leaks")
    extended = []
    for n in lengths:
        starts = F.flatten(F.transform(F.filter("runs", lambda r: r["length"] == n),
                                       lambda r: F.sequence(r["start"], r["start"] + (_grams(n)[1] - 1))))
        extended.append(_windows(again, n, F.array_distinct(starts)).drop("runs"))
    passages = stored(_union(extended).join(broadcast_if_small(known), ["length", "window"], "left_semi").distinct(), "leaks")
    return found.select("id", "text_hash", "n_words", F.expr(f"rows div {len(lengths)}").alias("rows")), passages, \
        of_items.select("window", "item")


def flag_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: how much of it stands in benchmark items, and in which.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside a shared window),
    ``n_items``, ``items_sha256`` (digest of the item ids, sorted as text and
    joined by commas) and ``contaminated``.  A null text has no words, items
    without words match nothing, and an item without an id counts as one named
    ''.  Repeated rows each get their result.  An empty table gives no rows,
    an empty benchmark leaves every document clean.
    """
    texts, passages, of_items = shared_passages(docs, benchmark, id_col, text_col, item_col, item_text_col, window)
    place = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    # Going from left to right, every window adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(place)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct((a["n"] + F.greatest(x["end"] - F.greatest(a["end"], x["start"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], x["end"]).alias("end")))
    key = [F.col("id").alias("_id"), F.col("text_hash").alias("_hash")]
    words = passages.groupBy(*key).agg(covered["n"].alias("n_hit"))
    items = (passages.select(*key, "window").distinct().join(of_items, "window")
             .groupBy("_id", "_hash").agg(F.array_sort(F.collect_set(F.coalesce(F.col("item").cast("string"), F.lit("")))).alias("items")))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (texts.join(words, same, "left").drop("_id", "_hash").join(items, same, "left")
            .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated")))
