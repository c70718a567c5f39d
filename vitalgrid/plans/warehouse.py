"""Star-schema warehouse: six dimensions and one fact table.

``rebuild_warehouse`` is a full refresh.  Every table of a run goes into a new
version folder, dimensions parents first (each is written and read back, which
also cuts the plan lineage), then the fact partitioned by ``YearStart`` and the
rejects.  The warehouse pointer moves to the new version only when all tables
are written, so a failed run leaves the previous warehouse in place.

``live`` adds further staging batches to a warehouse without a full refresh.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_present, name_key
from ..operators import dimensions as D
from ..operators import facts as FX
from ..session import store_root
from ..sources.store import _read_text_file, _write_text_file, path_exists
from ..sources.tables import POSITION, ensure_position, read_table

DIMENSION_TABLES = ["topics", "locations", "value_types", "questions", "categories", "strata"]


@dataclass
class Warehouse:
    topics: DataFrame
    questions: DataFrame
    locations: DataFrame
    value_types: DataFrame
    categories: DataFrame
    strata: DataFrame
    fact: DataFrame
    rejects: DataFrame | None = None
    path: str | None = None

    def dims(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in DIMENSION_TABLES}


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def at_column(at: dt.datetime) -> Column:
    """A timestamp literal for the whole run (UTC, session time zone UTC)."""
    return F.lit(at).cast("timestamp")


def build_dimensions(staging: DataFrame, at: Column, existing: dict[str, DataFrame] | None = None,
                     save=None) -> dict[str, DataFrame]:
    """Load the six dimensions, parents first.

    The extract is reduced first to per-key candidates (``candidate_rows``);
    ``save(name, df) -> df`` materialises the candidates and each dimension
    before its children read it; without it the result stays a lazy plan.
    """
    existing = existing or {}
    save = save or (lambda name, df: df)
    cands = save("candidates", D.candidate_rows(staging))
    out: dict[str, DataFrame] = {}
    out["topics"] = save("topics", D.insert_new(
        existing.get("topics"), D.members_from(cands, "topic", "TopicName", ["TopicCode"]),
        D.TOPICS, at))
    out["locations"] = save("locations", D.insert_new(
        existing.get("locations"),
        D.members_from(cands, "location", "LocationAbbr", ["LocationDesc", "Geolocation"]),
        D.LOCATIONS, at))
    out["value_types"] = save("value_types", D.insert_new(
        existing.get("value_types"),
        D.members_from(cands, "value_type", "TypeName", ["UnitOfMeasure"]), D.VALUE_TYPES, at))
    out["questions"] = save("questions", D.insert_new(
        existing.get("questions"), D.question_members_from(cands, out["topics"]), D.QUESTIONS, at))
    out["categories"] = save("categories", D.insert_new(
        existing.get("categories"), D.members_from(cands, "category", "CategoryName", []),
        D.CATEGORIES, at))
    out["strata"] = save("strata", D.insert_new_strata(
        existing.get("strata"), D.stratum_members_from(cands, out["categories"]), at))
    return out


def _version_saver(spark: SparkSession, version_dir: str):
    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{version_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    return save


def rebuild_warehouse(spark: SparkSession, staging: DataFrame, root: str,
                      at: dt.datetime | None = None,
                      positioned: DataFrame | None = None) -> Warehouse:
    """Full refresh from the raw extract into a new version under ``root``.

    ``positioned`` is the same extract with its file positions (the fact
    ids); dimensions read ``staging``, which needs no positions.
    """
    at = at or utc_now()
    atc = at_column(at)
    version = f"version-{int(at.timestamp() * 1e6):020d}-{uuid.uuid4().hex[:8]}"
    vdir = f"{root}/{version}"
    # Dimensions read the plain extract; only the fact needs file positions (its ids).
    plain = staging.drop(POSITION) if POSITION in staging.columns else staging
    dims = build_dimensions(plain, atc, save=_version_saver(spark, vdir))
    staged = positioned if positioned is not None else ensure_position(staging)
    # Judging the rows twice costs less than storing all of them with their verdict.
    write_fact(FX.fact_rows(FX.classify(staged, dims), atc, POSITION), f"{vdir}/fact")
    FX.reject_rows(FX.classify(staged, dims, optional=False)).write.mode("errorifexists").parquet(f"{vdir}/rejects")
    _write_text_file(spark, f"{root}/_CURRENT", version)
    return load_warehouse(spark, root)


def write_fact(facts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write facts partitioned by start year, files sorted by location and topic.

    Rows of one year and location come together, so every file has few locations
    to skip by.  Spark splits such a group when it is large and merges small ones,
    and no extra pass over the facts is needed to find ranges of equal size.
    """
    order = ["YearStart", "LocationID", "TopicID", "ObservationID"]
    (facts.hint("rebalance", "YearStart", "LocationID").sortWithinPartitions(*order)
     .write.mode(mode).partitionBy("YearStart").parquet(path))


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Read the current version of a warehouse written by ``rebuild_warehouse``."""
    version = _read_text_file(spark, f"{root}/_CURRENT")
    if version is None:
        raise FileNotFoundError(f"no warehouse under {root}")
    vdir = f"{root}/{version}"
    r = lambda n: spark.read.parquet(f"{vdir}/{n}")
    fact = r("fact").select(*FX.FACT_COLUMNS)
    rejects = r("rejects") if path_exists(spark, f"{vdir}/rejects") else None
    return Warehouse(topics=r("topics"), questions=r("questions"), locations=r("locations"),
                     value_types=r("value_types"), categories=r("categories"), strata=r("strata"),
                     fact=fact, rejects=rejects, path=vdir)


def input_signature(spark: SparkSession, path: str) -> str:
    """Fingerprint of an input table (file names, sizes and modification times).

    Listed through the Hadoop FileSystem API, so it works the same for local
    folders, HDFS and object stores.
    """
    from ..sources.store import _fs
    fs, p = _fs(spark, path)
    h = hashlib.sha256(path.encode())
    if fs.exists(p):
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def warehouse_root_for(spark: SparkSession, tables_dir: str) -> str:
    sig = input_signature(spark, f"{tables_dir.rstrip('/')}/health_indicators.parquet")
    return f"{store_root(spark)}/warehouse/{sig}"


def ensure_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The stored warehouse for this extract, built on first use.

    Reports read the stored star schema, as they would in production; the
    build runs only when no version exists for the current input files.
    """
    root = warehouse_root_for(spark, tables_dir)
    if _read_text_file(spark, f"{root}/_CURRENT") is None:
        return rebuild_warehouse(
            spark, read_table(spark, tables_dir, "health_indicators"), root,
            positioned=read_table(spark, tables_dir, "health_indicators", with_position=True))
    return load_warehouse(spark, root)


def dimension_conflicts(staging: DataFrame) -> DataFrame:
    """Keys that arrive with more than one attribute tuple, per dimension."""
    topics = staging.where(is_present("Topic")).select(
        F.col("Topic").alias("TopicName"), F.col("TopicID").alias("TopicCode"))
    locations = staging.where(is_present("LocationAbbr") & is_present("LocationDesc")).select(
        "LocationAbbr", "LocationDesc", "Geolocation")
    vtypes = staging.where(is_present("DataValueType")).select(
        F.col("DataValueType").alias("TypeName"), F.col("DataValueUnit").alias("UnitOfMeasure"))
    topic_names = D.members(topics, "TopicName", []).select(
        F.col(D.NK).alias("_tnk"), F.col("TopicName").alias("TopicName"))
    questions = (staging.where(is_present("Question"))
                 .select("Question", "QuestionID", name_key("Topic").alias("_tnk"))
                 .join(F.broadcast(topic_names), "_tnk")
                 .select(F.col("Question").alias("QuestionText"),
                         F.col("QuestionID").alias("QuestionCode"), "TopicName"))
    return (D.conflict_rows(topics, "topic", "TopicName", ["TopicCode"])
            .unionByName(D.conflict_rows(questions, "question", "QuestionText",
                                         ["QuestionCode", "TopicName"]))
            .unionByName(D.conflict_rows(locations, "location", "LocationAbbr",
                                         ["LocationDesc", "Geolocation"]))
            .unionByName(D.conflict_rows(vtypes, "value_type", "TypeName", ["UnitOfMeasure"])))


def warehouse_counts(wh: Warehouse, staging: DataFrame) -> DataFrame:
    """Row counts of the seven warehouse tables and of staging, in one row."""
    parts = {
        "dim_topics": wh.topics, "dim_questions": wh.questions, "dim_locations": wh.locations,
        "dim_value_types": wh.value_types, "dim_strat_cats": wh.categories,
        "dim_strats": wh.strata, "fact_rows": wh.fact, "staging_rows": staging,
    }
    out = None
    for name, df in parts.items():
        one = df.agg(F.count(F.lit(1)).cast("long").alias(name))
        out = one if out is None else out.crossJoin(one)
    return out
