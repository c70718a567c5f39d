"""A live warehouse and bridge that grow by loads, each committed in one step.

A manifest names everything that readers see: the dimensions, the fact, reject
and bridge folders, and the loads they came from.  A load writes new folders
next to the old ones and then replaces the manifest, a single file.  Until
then readers keep the state before it, and after a failure nothing of it
shows.  A load that the manifest already names is not added again, so a retry
is always safe.

Members, facts and bridge pairs never change once loaded, and neither do their
ids: new ones are numbered after the highest.  A full rebuild merges the
folders that many loads leave behind.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import name_key
from ..operators import bridge as B
from ..operators import dimensions as D
from ..operators import facts as FX
from ..operators.keys import broadcast_if_small, max_id
from ..sources.store import _read_text_file, _write_text_file
from ..sources.tables import POSITION, ensure_position
from .warehouse import DIMENSION_TABLES, Warehouse, at_column, build_dimensions, utc_now, write_fact

MANIFEST = "_MANIFEST"
DIMENSION_IDS = {"topics": "TopicID", "questions": "QuestionID", "locations": "LocationID",
                 "value_types": "DataValueTypeID", "categories": "StratifCategoryID", "strata": "StratificationID"}


@dataclass
class Load:
    """One committed load: its name, its folder, and whether it brought bridge rows."""

    name: str
    folder: str
    bridge: bool


@dataclass
class Live:
    root: str
    loads: list[Load] = field(default_factory=list)

    def dimensions(self, spark: SparkSession) -> dict[str, DataFrame] | None:
        if not self.loads:
            return None
        return {n: spark.read.parquet(f"{self.root}/{self.loads[-1].folder}/{n}") for n in DIMENSION_TABLES}

    def _union(self, spark: SparkSession, name: str, loads: list[Load]) -> DataFrame | None:
        parts = [spark.read.parquet(f"{self.root}/{load.folder}/{name}").withColumn("load", F.lit(load.name)) for load in loads]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def facts(self, spark: SparkSession) -> DataFrame | None:
        """All facts, with the ``load`` that brought them."""
        return self._union(spark, "fact", self.loads)

    def bridge(self, spark: SparkSession) -> DataFrame | None:
        """All bridge rows, with the ``load`` that brought them."""
        return self._union(spark, "bridge", [x for x in self.loads if x.bridge])

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """The current warehouse, as every report reads it."""
        facts = self.facts(spark).select(*FX.FACT_COLUMNS)
        return Warehouse(fact=facts, rejects=self._union(spark, "rejects", self.loads).drop("load"),
                         path=f"{self.root}/{self.loads[-1].folder}", **self.dimensions(spark))


def open_live(spark: SparkSession, root: str) -> Live:
    """The state that the last committed load left; empty where there is none."""
    text = _read_text_file(spark, f"{root}/{MANIFEST}")
    return Live(root, [Load(**x) for x in json.loads(text)] if text else [])


def add_load(spark: SparkSession, root: str, name: str, staging: DataFrame,
             business: tuple[DataFrame, DataFrame, DataFrame] | None = None, at: dt.datetime | None = None) -> Live:
    """Add indicator rows, and the pairs of new addresses and accounts, as load ``name``.

    ``business`` holds all customer profiles, and the addresses and accounts
    that are new.  New rows are judged against the members that exist and those
    that they bring themselves; rejected rows are kept with their reason and
    never judged again.  One writer at a time is assumed.
    """
    live = open_live(spark, root)
    if any(x.name == name for x in live.loads):
        return live
    atc = at_column(at or utc_now())
    folder = f"load-{len(live.loads) + 1:05d}-{uuid.uuid4().hex[:8]}"

    def save(part: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{folder}/{part}")
        return spark.read.parquet(f"{root}/{folder}/{part}")

    staged = ensure_position(staging)
    dims = build_dimensions(staged.drop(POSITION), atc, existing=live.dimensions(spark), save=save)
    save("carried", carried_members(spark.read.parquet(f"{root}/{folder}/candidates"), dims))
    offset = max_id(live.facts(spark), "ObservationID")
    write_fact(FX.fact_rows(FX.classify(staged, dims), atc, POSITION, id_offset=offset), f"{root}/{folder}/fact")
    save("rejects", FX.reject_rows(FX.classify(staged, dims, optional=False)))
    if business is not None:
        pairs = B.bridge_pairs(*business)
        save("bridge", B.insert_pairs(live.bridge(spark), pairs, atc).select(*B.BRIDGE_COLUMNS))
    live.loads.append(Load(name, folder, bridge=business is not None))
    _write_text_file(spark, f"{root}/{MANIFEST}", json.dumps([asdict(x) for x in live.loads]))
    return live


# Per dimension table: what its members are called, and the column with their name.
KINDS = {"topics": ("topic", "TopicName"), "questions": ("question", "QuestionText"), "locations": ("location", "LocationAbbr"),
         "value_types": ("value_type", "TypeName"), "categories": ("category", "CategoryName"),
         "strata": ("stratum", "StratificationValue")}


def _keyed(rows: DataFrame, table: str, key: Column | str) -> DataFrame:
    """``rows`` with ``dimension`` and ``key``, which tells its members apart (strata within their category)."""
    own = F.concat_ws("|", "StratifCategoryID", key) if table == "strata" else F.col(key) if isinstance(key, str) else key
    return rows.select(F.lit(KINDS[table][0]).alias("dimension"), own.alias("key"), "*")


def carried_members(candidates: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The members that a load's rows could bring by themselves, new or not: ``dimension``, ``key``, ``id``."""
    carried = {t: D.members_from(candidates, kind, name, []) for t, (kind, name) in KINDS.items() if t not in ("questions", "strata")}
    carried["questions"] = D.question_members_from(candidates, dims["topics"])
    carried["strata"] = D.stratum_members_from(candidates, dims["categories"])
    keys = reduce(DataFrame.unionByName, [_keyed(rows, t, D.NK).select("dimension", "key") for t, rows in carried.items()])
    return keys.distinct().join(_members(dims).select("dimension", "key", "id"), ["dimension", "key"])


def _members(dims: dict[str, DataFrame]) -> DataFrame:
    """Every member of every dimension: ``dimension``, ``key``, ``natural_key``, ``category`` (of strata), ``id``."""
    categories = broadcast_if_small(dims["categories"].select("StratifCategoryID", "CategoryName"))
    tables = {**dims, "strata": dims["strata"].join(categories, "StratifCategoryID")}
    return reduce(DataFrame.unionByName, [
        _keyed(tables[t], t, name_key(name)).select(
            "dimension", "key", F.col(name).alias("natural_key"),
            (F.col("CategoryName") if t == "strata" else F.lit(None).cast("string")).alias("category"),
            F.col(DIMENSION_IDS[t]).cast("int").alias("id"))
        for t, (_, name) in KINDS.items()])


def member_history(spark: SparkSession, live: Live) -> DataFrame:
    """Per dimension member: the load that first brought it (from 1), and those that carried it since.

    ``first_id`` is its id as the first load gave it, ``id`` the one it has now.
    """
    seen = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{live.root}/{x.folder}/carried").withColumn("load", F.lit(i)) for i, x in enumerate(live.loads, start=1)])
    history = seen.groupBy("dimension", "key").agg(
        F.min("load").alias("first_batch"), F.max("load").alias("last_batch"),
        F.countDistinct("load").cast("int").alias("batches"), F.min_by("id", "load").alias("first_id"))
    return _members(live.dimensions(spark)).join(history, ["dimension", "key"]).select(
        "dimension", "natural_key", "category", "first_batch", "last_batch", "batches", "first_id", "id")


def location_report(spark: SparkSession, live: Live, topic: str = "Diabetes") -> DataFrame:
    """Per location: its facts and bridge rows, how many of them the last load brought, and a topic's mean."""
    new = F.when(F.col("load") == live.loads[-1].name, 1).otherwise(0)
    dims = live.dimensions(spark)
    wanted = dims["topics"].where(name_key("TopicName") == topic.lower()).select("TopicID", F.lit(True).alias("_wanted"))
    facts = live.facts(spark).select("LocationID", "TopicID", "DataValue", new.alias("new"))
    per_place = (facts.join(broadcast_if_small(wanted), "TopicID", "left").groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("new").alias("new_facts"),
        F.avg(F.when(F.col("_wanted"), F.col("DataValue").cast("double"))).alias("diabetes_mean")))
    kind = {"customers": "Customer", "accounts": "Account"}
    per_state = live.bridge(spark).select(name_key("StateCode").alias("_state"), "RecordType", new.alias("new")).groupBy("_state").agg(
        *[F.count(F.when(F.col("RecordType") == k, 1)).alias(c) for c, k in kind.items()],
        *[F.sum(F.when(F.col("RecordType") == k, F.col("new")).otherwise(0)).alias(f"new_{c}") for c, k in kind.items()])
    counts = ["facts", "new_facts", "customers", "new_customers", "accounts", "new_accounts"]
    return (dims["locations"].join(per_place, "LocationID", "left")
            .join(per_state, name_key("LocationAbbr") == F.col("_state"), "left")
            .select("LocationAbbr", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "diabetes_mean"))
