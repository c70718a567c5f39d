"""Balanced label propagation: linked documents share a shard, shards stay even.

Documents with equal texts are linked.  Each starts in a shard drawn from its
own hash, which is balanced.  The few groups that fill a good part of a shard
get their places first.  Every round, each other group prefers the shard with
room where most of its members are, and the rest move there as far as quotas
allow: as many copies may enter a shard as leave it, plus its free room.
Quotas are applied by a hash of the group, so its copies move together.
Rounds end when they no longer bring copies together.

Then only what makes the sizes even is moved: the documents that a shard has
too many of go to the free places of others.  Documents without copies go
first, as no link is cut by that, then members of the largest groups.

A link is never written out as a pair, and rounds don't touch documents: a
group has one row for each shard that its members started in, with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.llm.tables import stored

LEAST_GAIN = 0.01    # rounds go on while they bring at least this share of the stray copies home
SLACK = 0.1          # how far copies may outgrow an even share of a shard before sizes are made even
LARGE = 0.1          # groups above this part of an even share get their places first; there are at most shards / LARGE
BUCKET_ROWS = 2_000  # about so many documents of a shard are numbered together


def _quotas(wanted: dict[tuple[int, int], int], sizes: list[int], capacity: int) -> dict[tuple[int, int], float]:
    """Share of each flow between two shards that may move (at most shards² numbers).

    Entering documents are cut back, shard by shard, until no shard exceeds
    its capacity; cutting one flow leaves more behind elsewhere, hence the passes.
    """
    share = dict.fromkeys(wanted, 1.0)
    for _ in range(50):
        tight = False
        for shard, size in enumerate(sizes):
            enters = sum(n * share[k] for k, n in wanted.items() if k[1] == shard)
            leaves = sum(n * share[k] for k, n in wanted.items() if k[0] == shard)
            room = max(0.0, capacity - size + leaves)
            if enters > room * 1.0001:
                tight = True
                for k in wanted:
                    if k[1] == shard:
                        share[k] *= room / enters
        if not tight:
            break
    return share


def _place_large(members: list[tuple[bytes, int, int]], shards: int, even: float) -> tuple[list[tuple[bytes, int, int]], list[int]]:
    """Put large groups, given by (text_group, start, n), into the emptiest shards, whole where they fit.

    Returns (text_group, start, shard) and the number of documents in each shard.
    """
    copies: dict[bytes, int] = {}
    for group, _, n in members:
        copies[group] = copies.get(group, 0) + n
    load = [0] * shards
    placed = []
    last = at = None
    for group, start, n in sorted(members, key=lambda m: (-copies[m[0]], m)):
        if group != last or load[at] + n > even + 1:
            at = load.index(min(load))
        last = group
        load[at] += n
        placed.append((group, start, at))
    return placed, load


def _propagate(groups: DataFrame, room_in: list[int], sizes: list[int], capacity: int) -> DataFrame:
    """Bring the members of each group together as far as quotas allow.

    ``groups`` has ``text_group``, ``start`` (shard), ``n`` (members that started there) and ``copies`` (all of them); adds ``shard``.
    Groups gather in the shards ``room_in``, unless they have no member there.
    """
    spark = groups.sparkSession
    now = groups.withColumn("shard", F.col("start"))
    before = None
    step = 0
    while True:
        votes = now.groupBy("text_group", "shard").agg(F.sum("n").alias("n"))
        choice = F.struct(F.col("shard").isin(room_in), "n", F.xxhash64("text_group", "shard"))
        target = votes.groupBy("text_group").agg(F.max_by("shard", choice).alias("target"))
        plan = stored(now.join(target, "text_group"), "sharding")
        flows = {(r["shard"], r["target"]): r["n"] for r in
                 plan.where("shard != target").groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()}
        stray = sum(flows.values())
        if not stray or (before is not None and stray > before * (1 - LEAST_GAIN)):
            return plan.drop("target")
        before = stray
        share = _quotas(flows, sizes, capacity)
        quota = F.broadcast(spark.createDataFrame(
            [(a, b, float(share[a, b])) for a, b in flows], "shard int, target int, share double"))
        draw = F.pmod(F.xxhash64("text_group", F.lit(step)), F.lit(1_000_000)) / 1_000_000
        moves = F.coalesce(draw < F.col("share"), F.lit(False))
        now = stored(plan.join(quota, ["shard", "target"], "left")
                     .select("text_group", "start", "n", "copies", F.when(moves, F.col("target")).otherwise(F.col("shard")).alias("shard")), "sharding")
        moved = now.groupBy("shard").agg(F.sum("n").alias("n")).collect()
        was = {r["shard"]: r["n"] for r in plan.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        moved = {r["shard"]: r["n"] for r in moved}
        sizes = [s + moved.get(i, 0) - was.get(i, 0) for i, s in enumerate(sizes)]
        step += 1


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                  propagate: bool = True) -> DataFrame:
    """Put every document into a shard; shard sizes differ by one document at most.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... inside the shard).  A
    null text counts as empty; null and repeated ids are rows like any other.
    An empty table gives no rows.  Without ``propagate``, documents stay where
    their hash puts them, whatever they are linked to.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col], (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_group"),
        F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.withColumn("start", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")), "sharding")
    parts = stored(rows.groupBy("text_group", "start").agg(F.count(F.lit(1)).alias("n")), "sharding")
    sizes = {r["start"]: r["n"] for r in parts.groupBy("start").agg(F.sum("n").alias("n")).collect()}
    total = sum(sizes.values())
    copies = parts.groupBy("text_group").agg(F.sum("n").alias("copies")).where("copies > 1")
    groups = stored(parts.join(copies, "text_group"), "sharding")
    found = groups.withColumn("shard", F.col("start"))
    if propagate:
        even = total / shards
        is_large = F.col("copies") > LARGE * even
        # At most shards / LARGE groups, with one row for each shard.
        first, load = _place_large([(bytes(r["text_group"]), r["start"], r["n"]) for r in groups.where(is_large).collect()], shards, even)
        others = groups.where(~is_large)
        linked = {r["start"]: r["n"] for r in others.groupBy("start").agg(F.sum("n").alias("n")).collect()}
        found = _propagate(others, [i for i in range(shards) if load[i] <= (1 - SLACK) * even],
                           [load[i] + linked.get(i, 0) for i in range(shards)], int((1 + SLACK) * even) + 1)
        large = docs.sparkSession.createDataFrame(first, "text_group binary, start int, shard int")
        found = found.unionByName(groups.join(F.broadcast(large), ["text_group", "start"]))
    found = found.drop("n")
    # A text's copies meet in as many tasks as there are shards where they started.
    placed = (rows.join(found, ["text_group", "start"], "left")
              .withColumn("shard", F.coalesce("shard", "start")).drop("start"))
    return _even_out(placed, shards, total).select(id_col, "size", "text_crc32", "shard", "slot")


def _even_out(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Number the documents of each shard and move those beyond an even share to free places.

    Documents are numbered inside buckets; the counts of the buckets before it
    shift each one.  Copies come before single documents, large groups after small ones.
    """
    buckets = F.lit(max(1, total // (shards * BUCKET_ROWS)))
    large = F.col("copies") > BUCKET_ROWS
    rank = F.when(F.col("copies").isNull(), 2).when(large, 1).otherwise(0)
    group = F.xxhash64("text_group")
    # Only a large group is spread over buckets.
    bucket = F.struct("shard", rank.alias("rank"), F.when(large, group).otherwise(F.pmod(group, buckets)).alias("part"),
                      F.when(large, F.pmod(F.xxhash64("row"), F.ceil(F.col("copies") / BUCKET_ROWS))).otherwise(0).cast("long").alias("piece"))
    keyed = stored(placed.withColumn("bucket", bucket), "sharding")
    counts = stored(keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "sharding")
    before = counts.withColumn(
        "before", F.sum("n").over(Window.partitionBy("bucket.shard").orderBy("bucket")) - F.col("n")).drop("n")
    sizes = {r["shard"]: r["n"] for r in counts.groupBy("bucket.shard").agg(F.sum("n").alias("n")).collect()}

    small, extra = divmod(total, shards)   # the fullest shards hold one more
    fullest = sorted(range(shards), key=lambda i: -sizes.get(i, 0))
    share = {i: small + (k < extra) for k, i in enumerate(fullest)}
    surplus, free, given, taken = {}, [], 0, 0
    for i in range(shards):
        over = sizes.get(i, 0) - share[i]
        if over > 0:
            surplus[i] = given
            given += over
        elif over < 0:
            free.append((taken, taken - over, i, sizes.get(i, 0)))
            taken -= over

    place = (F.row_number().over(Window.partitionBy("bucket").orderBy("text_group", "row")) - 1 + F.col("before")).cast("long")
    home = F.struct(F.col("shard"), F.col("place").alias("slot"))
    numbered = keyed.join(before, "bucket").withColumn("place", place)
    if not surplus:
        return numbered.withColumn("slot", F.col("place"))
    of_shard = lambda values: F.coalesce(*[F.when(F.col("shard") == i, F.lit(v).cast("long")) for i, v in values.items()])
    order: Column = F.col("place") - of_shard(share) + of_shard(surplus)
    away = F.coalesce(*[F.when((F.col("order") >= a) & (F.col("order") < b),
                               F.struct(F.lit(i).alias("shard"), (F.col("order") - a + size).alias("slot"))) for a, b, i, size in free])
    seat = F.when(F.col("place") < of_shard(share), home).otherwise(away)
    return numbered.withColumn("order", order).withColumn("seat", seat).drop("shard").select("*", "seat.shard", "seat.slot")
