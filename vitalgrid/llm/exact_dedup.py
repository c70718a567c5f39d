"""Exact deduplication that no single popular text can slow down.

Texts are grouped by digest and full content.  Spark combines copies inside
each map task first, so a partition sends one row per distinct text.  A digest
with very many copies is salted, which bounds the members that one group
gathers; its salt winners are then combined globally, again by full content.
Two different texts with one digest are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tables import stored

GROUP_ROWS = 1_000      # copies of one text that are gathered in one group
MAX_SALTED = 100_000    # digests in the broadcast list of salted ones, at most


def _keyed(docs: DataFrame, id_col: str, text_col: str, group_rows: int) -> DataFrame:
    """Add ``_text``, ``_digest``, ``_order`` (id, then place in the input) and ``_salt``."""
    rows = docs.select(
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("_order"),
        # The text itself is a grouping key, so the carried columns only note whether it was null.
        F.struct(F.col(text_col).isNull().alias("no_text"),
                 F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest")).alias("_doc"),
    ).withColumn("_digest", F.unhex(F.sha2("_text", 256)))
    sizes = stored(rows.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > group_rows), "copies")
    # Fewer than n / limit digests can have more than limit copies, so the list stays below MAX_SALTED rows.
    limit = max(group_rows, (sizes.agg(F.sum("_n")).first()[0] or 0) // MAX_SALTED)
    hot = F.broadcast(sizes.where(F.col("_n") > limit)
                      .withColumn("_salts", F.ceil(F.col("_n") / limit).cast("int")).drop("_n"))
    return (rows.join(hot, "_digest", "left")
            .withColumn("_salt", F.when(F.col("_salts").isNotNull(),
                                        F.pmod(F.xxhash64("_order"), F.col("_salts"))).cast("int"))
            .drop("_salts"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per document: which of its equals stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  The row with the largest id stays; of rows that repeat
    that id, the last one in input order.  A null text counts as empty, a null
    id is smaller than any other.  An empty table gives no rows.
    """
    rows = _keyed(docs, id_col, text_col, group_rows).drop("_doc")
    groups = stored(
        rows.groupBy("_digest", "_salt", "_text")
        .agg(F.collect_list("_order").alias("_members"))
        .select("_digest", "_salt", "_members", F.array_max("_members").alias("_best"),
                F.size("_members").cast("long").alias("_n"),
                F.when(F.col("_salt").isNotNull(), F.col("_text")).alias("_text")), "copies")
    whole = groups.where(F.col("_salt").isNull()).select("_digest", "_members", "_best", "_n")
    salted = groups.where(F.col("_salt").isNotNull())
    winners = salted.groupBy("_digest", "_text").agg(F.max("_best").alias("_best"), F.sum("_n").alias("_n"))
    joined = (salted.select("_digest", "_text", "_members").join(winners, ["_digest", "_text"])
              .select("_digest", "_members", "_best", "_n"))
    member = F.col("_member")
    return (whole.unionByName(joined)
            .select("_digest", "_best", "_n", F.explode("_members").alias("_member"))
            .select(member["id"].alias(id_col), F.col("_best")["id"].alias("keep_id"),
                    F.col("_n").alias("group_size"), (member == F.col("_best")).alias("kept"),
                    F.lower(F.hex("_digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """The documents that stay, with their own columns; rules as in ``copy_groups``."""
    rows = _keyed(docs, id_col, text_col, group_rows)
    last = [F.max("_order").alias("_order"), F.max_by("_doc", "_order").alias("_doc")]
    groups = rows.groupBy("_digest", "_salt", "_text").agg(*last)
    # Without a salt a group is already whole; salt winners meet once more.
    whole = groups.where(F.col("_salt").isNull()).drop("_salt")
    winners = groups.where(F.col("_salt").isNotNull()).groupBy("_digest", "_text").agg(*last)
    text = F.when(~F.col("_doc.no_text"), F.col("_text")).alias(text_col)
    return whole.unionByName(winners).select(
        *[text if c == text_col else F.col("_doc.rest")[c].alias(c) for c in docs.columns])
