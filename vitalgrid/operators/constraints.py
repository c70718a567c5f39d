"""Declared-constraint checks for business tables, as jobs that return violations.

Spark's Parquet tables do not enforce keys, NOT NULL or CHECK clauses, so
each constraint is a query: keys and uniqueness are grouped counts (map-side
pre-aggregated, so a hot key costs one row per task), references are
anti-joins against the distinct parent keys, and column rules are single-scan
aggregates over all listed columns at once.

``load_checked_tables`` loads a set of tables parents first, rejecting rows
that break any rule; rejected parents reject their children, and a
self-reference is re-checked until no more rows drop.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import date_text
from ..schemas import ForeignKey, TableSpec

REASONS = ["not_null", "width", "domain", "duplicate_key", "orphan"]


def _text(df: DataFrame, c: str) -> Column:
    t = dict(df.dtypes)[c]
    return date_text(c) if t == "date" else F.col(c).cast("string")


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values that repeat or have a NULL part (NULL equal to NULL when grouping)."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .withColumn("reason", F.when(any_null, "null_part").otherwise("duplicate"))
            .where(any_null | (F.col("n_rows") > 1)))


def check_unique(df: DataFrame, cols: list[str], nulls_distinct: bool = True) -> DataFrame:
    """Alternate-key values held by more than one row.

    With ``nulls_distinct`` (the SQL standard) a value with a NULL part never
    conflicts; otherwise NULLs compare equal.
    """
    rows = df
    if nulls_distinct:
        rows = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return (rows.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .where(F.col("n_rows") > 1))


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose fully non-NULL reference has no parent row."""
    filled = child.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.child_cols]))
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(fk.parent_cols)]).distinct()
    cond = [filled[c] == keys[f"_p{i}"] for i, c in enumerate(fk.child_cols)]
    return filled.join(keys, cond, "left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """One row per orphan reference value: relation, child_key text, rows carrying it."""
    bad = orphans(child.select(*fk.child_cols), parent, fk)
    key = F.concat_ws("|", *[F.coalesce(_text(bad, c), F.lit("")) for c in fk.child_cols])
    return (bad.groupBy(key.alias("child_key")).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .select(F.lit(fk.name).alias("relation"), "child_key", "n_rows"))


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """NULL counts of mandatory columns that have any (empty strings are values)."""
    one = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                               F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("null_rows"))
                      for i, c in enumerate(cols)])
    return one.select(F.inline(stack)).where(F.col("null_rows") > 0)


def domain_violation(c: str, allowed: tuple[str, ...]) -> Column:
    """True for a non-NULL value outside the list (case and trailing spaces ignored)."""
    keys = [a.rstrip(" ").lower() for a in allowed]
    return F.col(c).isNotNull() & ~F.lower(F.rtrim(F.col(c))).isin(keys)


def check_domain(df: DataFrame, col: str, allowed: tuple[str, ...]) -> DataFrame:
    """Distinct violating values as stored, with their row counts."""
    return (df.where(domain_violation(col, allowed)).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


def width_violation(c: str, width: int) -> Column:
    """True when the text is longer than its width once trailing spaces go."""
    return F.length(F.rtrim(F.col(c))) > width


def check_type_fit(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Per listed column: declared width and the number of values longer than it."""
    items = list(widths.items())
    one = df.agg(*[F.sum(F.coalesce(width_violation(c, w), F.lit(False)).cast("long")).alias(f"_v{i}")
                   for i, (c, w) in enumerate(items)])
    stack = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                               F.lit(w).cast("int").alias("width"),
                               F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"))
                      for i, (c, w) in enumerate(items)])
    return one.select(F.inline(stack))


@dataclass
class CheckedTable:
    accepted: DataFrame
    rejected: DataFrame
    report: DataFrame


def row_rule_failures(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows with ``_reasons`` for the rules that need no other table."""
    rows = df.dropDuplicates()
    checks = []
    if spec.not_null:
        checks.append(F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.not_null]),
                             F.lit("not_null")))
    if spec.widths:
        checks.append(F.when(reduce(lambda a, b: a | b, [
            F.coalesce(width_violation(c, w), F.lit(False)) for c, w in spec.widths.items()]),
            F.lit("width")))
    if spec.domains:
        checks.append(F.when(reduce(lambda a, b: a | b, [
            domain_violation(c, a) for c, a in spec.domains.items()]), F.lit("domain")))
    key = list(spec.key)
    dup_keys = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
                .select(*[F.col(c).alias(f"_d_{c}") for c in key], F.lit(True).alias("_dup")))
    cond = [rows[c].eqNullSafe(dup_keys[f"_d_{c}"]) for c in key]
    marked = rows.join(dup_keys, cond, "left").drop(*[f"_d_{c}" for c in key])
    checks.append(F.when(F.col("_dup"), F.lit("duplicate_key")))
    return marked.withColumn("_reasons", F.array_compact(F.array(*checks))).drop("_dup")


def _mark_orphans(flagged: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Set ``_orphan`` on rows whose filled reference has no row in ``parent``.

    The orphan key values are renamed before joining back, so the join never
    compares a column of ``flagged`` with itself.
    """
    refs = flagged.select(*fk.child_cols).distinct()
    bad = orphans(refs, parent, fk).select(
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(fk.child_cols)], F.lit(True).alias("_o"))
    cond = [flagged[c].eqNullSafe(bad[f"_o_{i}"]) for i, c in enumerate(fk.child_cols)]
    return (flagged.join(bad, cond, "left")
            .withColumn("_orphan", F.col("_orphan") | F.coalesce("_o", F.lit(False)))
            .drop("_o", *[f"_o_{i}" for i in range(len(fk.child_cols))]))


def check_table(df: DataFrame, spec: TableSpec, accepted_parents: dict[str, DataFrame],
                save=None) -> CheckedTable:
    return split_checked(df, spec.name, checked_frame(df, spec, accepted_parents, save))


def checked_frame(df: DataFrame, spec: TableSpec, accepted_parents: dict[str, DataFrame],
                  save=None) -> DataFrame:
    """Apply all rules of ``spec``; ``accepted_parents`` holds the parents' accepted rows.

    ``save(df) -> df`` materialises intermediate results (used between
    rounds of a self-reference so plans stay short).
    """
    save = save or (lambda x: x)
    outside = [fk for fk in spec.foreign_keys if fk.parent != spec.name]
    own = [fk for fk in spec.foreign_keys if fk.parent == spec.name]
    flagged = row_rule_failures(df, spec).withColumn("_orphan", F.lit(False))
    for fk in outside:
        flagged = _mark_orphans(flagged, accepted_parents[fk.parent], fk)
    if own:
        # Each round reads the previous round's stored result, so plans stay short.
        flagged = save(flagged)
        # Rejecting a row may orphan those below it, so this runs until no row falls.
        previous = -1
        while True:
            ok = flagged.where((F.size("_reasons") == 0) & ~F.col("_orphan"))
            n = ok.count()
            if n == previous:
                break
            previous = n
            for fk in own:
                flagged = save(_mark_orphans(flagged, ok, fk))
    return checked_rows(flagged)


def checked_rows(flagged: DataFrame) -> DataFrame:
    """Distinct rows with ``_reasons``: every failed rule, orphan last."""
    reasons = F.when(F.col("_orphan"), F.concat("_reasons", F.array(F.lit("orphan")))).otherwise(
        F.col("_reasons"))
    return flagged.withColumn("_reasons", reasons).drop("_orphan")


def split_checked(df: DataFrame, name: str, final: DataFrame) -> CheckedTable:
    """Accepted rows, rejected rows with reasons, and the report of one checked table."""
    accepted = final.where(F.size("_reasons") == 0).drop("_reasons")
    rejected = final.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    counts = final.agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.sum((F.size("_reasons") == 0).cast("long")).alias("accepted"),
        F.sum((F.size("_reasons") > 0).cast("long")).alias("rejected"),
        *[F.sum(F.array_contains("_reasons", r).cast("long")).alias(r) for r in REASONS])
    rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
    report = rows_in.crossJoin(counts).select(
        F.lit(name).alias("table_name"), F.col("rows_in").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["accepted", "rejected", *REASONS]])
    return CheckedTable(accepted=accepted, rejected=rejected, report=report)


def load_checked_tables(frames: dict[str, DataFrame], specs: dict[str, TableSpec],
                        order: list[str], save=None) -> dict[str, CheckedTable]:
    """Check the supplied tables parents first; children see only accepted parents.

    ``save(name, kind, df) -> df`` writes a result and reads it back.  Each
    table's checked rows (with their reasons) are saved once, before its
    children run; accepted rows, rejected rows and the report are read from
    that one stored result.
    """
    save = save or (lambda name, kind, df: df)
    out: dict[str, CheckedTable] = {}
    accepted: dict[str, DataFrame] = {}
    for name in order:
        if name not in frames:
            continue
        spec = specs[name]
        for fk in spec.foreign_keys:
            if fk.parent != name and fk.parent not in accepted and fk.parent in frames:
                raise ValueError(f"{name} is loaded before its parent {fk.parent}")
        final = checked_frame(frames[name], spec, accepted,
                              save=lambda df, n=name: save(n, "work", df))
        result = split_checked(frames[name], name, save(name, "checked", final))
        accepted[name] = result.accepted
        out[name] = result
    return out
