"""Insert-only dimensions with surrogate keys.

Natural keys match the way the warehouse database compares text: case and
trailing spaces are ignored (``lower(rtrim(name))``) and a name of only
spaces counts as empty.  When one key arrives with several spellings or
several attribute tuples, the member keeps the smallest spelling and the
smallest attribute tuple (NULL first); the other tuples are reported by
``dimension_conflicts``.  New members are numbered after the current maximum
id, so ids that exist never change.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_present, name_key, tuple_text
from .keys import broadcast_if_small, max_id, sequential_ids

NK = "_nk"


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is stored: id column, name column, attribute columns."""

    name: str
    id_col: str
    name_col: str
    attrs: tuple[str, ...]
    extra_nulls: tuple[str, ...] = ()  # declared columns that are never loaded


TOPICS = DimensionSpec("topic", "TopicID", "TopicName", ("TopicCode",))
LOCATIONS = DimensionSpec("location", "LocationID", "LocationAbbr", ("LocationDesc", "Geolocation"),
                          extra_nulls=("LocationType",))
VALUE_TYPES = DimensionSpec("value_type", "DataValueTypeID", "TypeName", ("UnitOfMeasure",))
QUESTIONS = DimensionSpec("question", "QuestionID", "QuestionText", ("QuestionCode", "TopicID"))
CATEGORIES = DimensionSpec("category", "StratifCategoryID", "CategoryName", (),
                           extra_nulls=("CategoryDescription",))


def members(rows: DataFrame, name_col: str, attrs: list[str]) -> DataFrame:
    """One row per natural key: smallest spelling and smallest attribute tuple.

    ``min`` over text cannot use hash aggregation, so rows are first reduced
    to distinct tuples (a keys-only hash aggregate, combined map-side) and the
    minimums are taken over that small set.
    """
    aggs = [F.min(name_col).alias(name_col)]
    if attrs:
        aggs.append(F.min(F.struct(*attrs)).alias("_attrs"))
    distinct = rows.select(name_key(name_col).alias(NK), name_col, *attrs).distinct()
    out = distinct.groupBy(NK).agg(*aggs)
    return out.select(NK, name_col, *[F.col(f"_attrs.{a}").alias(a) for a in attrs])


def insert_new(existing: DataFrame | None, candidates: DataFrame, spec: DimensionSpec,
               at: Column, order: list[str] | None = None) -> DataFrame:
    """Add the candidate members whose key is not yet in ``existing``.

    ``candidates`` carries ``_nk``, the name and the attributes.  Returns the
    whole dimension (old rows unchanged, new rows numbered after the maximum).
    """
    new = candidates
    if existing is not None:
        known = existing.select(name_key(spec.name_col).alias(NK))
        new = candidates.join(known, NK, "left_anti")
    numbered = sequential_ids(new, order or [NK], spec.id_col, offset=max_id(existing, spec.id_col),
                              bounded=True)
    cols = [spec.id_col, spec.name_col, *spec.attrs]
    added = numbered.select(*cols, *[F.lit(None).cast("string").alias(c) for c in spec.extra_nulls],
                            at.alias("CreatedAt"))
    if existing is None:
        return added
    return existing.unionByName(added)


def slot_pairs(staging: DataFrame) -> DataFrame:
    """The three (category, value) slots of each row as rows, in one scan."""
    slots = F.array(*[F.struct(F.col(f"StratificationCategory{i}").alias("cat"),
                               F.col(f"Stratification{i}").alias("val")) for i in (1, 2, 3)])
    return staging.select(F.inline(slots))


# Columns that dimension members come from; each group has few distinct tuples.
MEMBER_COLUMNS = [["Topic", "TopicID", "Question", "QuestionID"],
                  ["LocationAbbr", "LocationDesc", "Geolocation"],
                  ["DataValueType", "DataValueUnit"],
                  [f"{c}{i}" for i in (1, 2, 3) for c in ("StratificationCategory", "Stratification")]]


def candidate_rows(staging: DataFrame) -> DataFrame:
    """Every dimension's candidate tuples, reduced per key.

    The extract is first reduced to the distinct values of each group of
    ``MEMBER_COLUMNS``, so that keys are made for a few thousand tuples and not
    for every row.  Each of them emits one (dim, k1, k2, name, a1, a2) tuple per
    dimension it touches (three for the stratum slots); one grouped aggregate
    keeps the smallest spelling and the smallest attribute pair per key.
    """
    s = lambda c: F.col(c)
    none = F.lit(None).cast("string")

    def t(cond, dim, k1, k2, name, a1=none, a2=none):
        return F.when(cond, F.struct(F.lit(dim).alias("dim"), k1.alias("k1"), k2.alias("k2"),
                                     name.alias("name"), a1.alias("a1"), a2.alias("a2")))

    tuples = [
        t(is_present("Topic"), "topic", name_key("Topic"), none, s("Topic"), s("TopicID")),
        t(is_present("LocationAbbr") & is_present("LocationDesc"), "location",
          name_key("LocationAbbr"), none, s("LocationAbbr"), s("LocationDesc"), s("Geolocation")),
        t(is_present("DataValueType"), "value_type", name_key("DataValueType"), none,
          s("DataValueType"), s("DataValueUnit")),
        t(is_present("Question") & is_present("Topic"), "question", name_key("Question"),
          name_key("Topic"), s("Question"), s("QuestionID")),
    ]
    for i in (1, 2, 3):
        cat, val = f"StratificationCategory{i}", f"Stratification{i}"
        tuples.append(t(is_present(cat), "category", name_key(cat), none, s(cat)))
        tuples.append(t(is_present(cat) & is_present(val), "stratum", name_key(cat), name_key(val),
                        s(val)))
    distinct = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [staging.select(*cols).distinct() for cols in MEMBER_COLUMNS])
    exploded = distinct.select(F.inline(F.array_compact(F.array(*tuples))))
    return (exploded.groupBy("dim", "k1", "k2")
            .agg(F.min("name").alias("name"), F.min(F.struct("a1", "a2")).alias("_a"))
            .select("dim", "k1", "k2", "name", F.col("_a.a1").alias("a1"),
                    F.col("_a.a2").alias("a2")))


def members_from(cands: DataFrame, dim: str, name_col: str, attrs: list[str]) -> DataFrame:
    """Members of a single-key dimension from the reduced candidates."""
    picked = cands.where(F.col("dim") == dim)
    return picked.select(F.col("k1").alias(NK), F.col("name").alias(name_col),
                         *[F.col(f"a{i + 1}").alias(a) for i, a in enumerate(attrs)])


def question_members_from(cands: DataFrame, topics: DataFrame) -> DataFrame:
    """Questions whose topic is a member; the smallest (code, topic) pair wins."""
    t = broadcast_if_small(topics.select(name_key("TopicName").alias("k2"), "TopicID",
                                         F.col("TopicName").alias("_tname")))
    rows = cands.where(F.col("dim") == "question").join(t, "k2")
    return (rows.groupBy(F.col("k1").alias(NK))
            .agg(F.min("name").alias("QuestionText"),
                 F.min(F.struct(F.col("a1").alias("QuestionCode"), "_tname", "TopicID")).alias("_a"))
            .select(NK, "QuestionText", F.col("_a.QuestionCode").alias("QuestionCode"),
                    F.col("_a.TopicID").alias("TopicID")))


def stratum_members_from(cands: DataFrame, categories: DataFrame) -> DataFrame:
    """(category, value) pairs whose category is a member."""
    c = broadcast_if_small(categories.select(name_key("CategoryName").alias("k1"),
                                             "StratifCategoryID"))
    rows = cands.where(F.col("dim") == "stratum").join(c, "k1")
    return rows.select(F.col("k1").alias("_cnk"), "StratifCategoryID", F.col("k2").alias(NK),
                       F.col("name").alias("StratificationValue"))


def insert_new_strata(existing: DataFrame | None, candidates: DataFrame, at: Column) -> DataFrame:
    new = candidates
    if existing is not None:
        known = existing.select("StratifCategoryID", name_key("StratificationValue").alias(NK))
        new = candidates.join(known, ["StratifCategoryID", NK], "left_anti")
    numbered = sequential_ids(new, ["_cnk", NK], "StratificationID",
                              offset=max_id(existing, "StratificationID"), bounded=True)
    added = numbered.select("StratificationID", "StratifCategoryID", "StratificationValue",
                            at.alias("CreatedAt"))
    return added if existing is None else existing.unionByName(added)


def conflict_rows(rows: DataFrame, dimension: str, name_col: str, attrs: list[str]) -> DataFrame:
    """Per natural key, each distinct attribute tuple other than the kept one."""
    tuples = rows.select(name_key(name_col).alias(NK), *attrs).distinct()
    kept = members(rows, name_col, attrs).select(
        NK, F.col(name_col).alias("natural_key"), F.struct(*attrs).alias("_kept"))
    joined = tuples.join(kept, NK)
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"_kept.{a}"))
    return joined.where(differs).select(
        F.lit(dimension).alias("dimension"), "natural_key",
        tuple_text([F.col(f"_kept.{a}") for a in attrs]).alias("kept"),
        tuple_text(attrs).alias("rejected"))
