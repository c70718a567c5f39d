"""Outlying documents by robust Mahalanobis distance.

Each text gets a vector of transformed statistics.  Within a language and
source, location and scatter come from the minimum covariance determinant:
starting from medians, the rows nearest to the centre give a new mean and
covariance, again and again (C-steps), so outliers never shape the estimate.
Everything runs as built-in expressions; the covariance is factored by
Cholesky's formulas written as columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.llm.tables import stored

WINDOW = 8            # words of a passage that counts as repeated
KEPT_SHARE = 0.75     # share of a group's rows that shapes the estimate
STEPS = 4             # C-steps; the determinant settles within a few
GROUP_ROWS = 200      # a smaller group is judged with its language, or with all
MEDIAN_DISTANCE = 4.351   # median of chi-square with five degrees of freedom
CUTOFF = 35.9             # its quantile at 1 - 1e-6
FEATURES = ["length", "word_size", "symbols", "lines", "repeats"]
# Least standard deviation of each feature.  Most texts have no symbols or repeated lines at all, so these set
# the scale there: one symbol a word or a dozen repeats of a line stand out, a few of either do not.
LEAST_SPREAD = {"length": 1.0, "word_size": 0.15, "symbols": 0.05, "lines": 0.4, "repeats": 0.12}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a passage of WINDOW words found twice or more in the text."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def found_twice(passages: Column) -> Column:
        same = F.filter(passages, lambda p, i: (p["h"] == F.get(passages, i - 1)["h"])
                        | (p["h"] == F.get(passages, i + 1)["h"]))
        return _let(F.array_sort(F.transform(same, lambda p: p["at"])), covered)

    def by_hash(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(ordered, found_twice)).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, _let(hashes, by_hash)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Counts of words, letters, symbols, repeated lines and repeated words, as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return _let(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def _features(n: dict[str, Column]) -> dict[str, Column]:
    """Transformed statistics whose spread is close to normal for ordinary texts."""
    words, chars = F.greatest(n["n_words"], F.lit(1)), F.greatest(n["word_chars"], F.lit(1))
    return {"length": F.log1p(n["n_words"]), "word_size": F.log1p(n["word_chars"] / words),
            "symbols": F.sqrt(n["n_symbols"] / chars), "lines": F.log1p(n["n_dup_lines"]),
            "repeats": n["n_repeat_words"] / words}


def _groups(rows: DataFrame) -> DataFrame:
    """Add ``fit``, the estimate that judges a row, and ``shapes``, all estimates that the row has a part in.

    A row is judged with its language and source, or only the language, or
    neither where rows are few.  An estimate comes from all rows of its
    language, or of the table, also from those that are judged more closely.
    """
    sizes = rows.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("string")
    key = lambda level, lang, source: F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))
    # One row per language and source.
    lang = Window.partitionBy("_lang")
    sizes = stored(sizes.withColumns({"n_lang": F.sum("n").over(lang), "least": F.min("n").over(lang)}), "quality")
    own, language, top = key(2, F.col("_lang"), F.col("_source")), key(1, F.col("_lang"), none), key(0, none, none)
    few = not sizes.where(F.col("n_lang") < GROUP_ROWS).isEmpty()
    large, spoken = F.col("n") >= GROUP_ROWS, F.col("n_lang") >= GROUP_ROWS
    fits = sizes.select(
        F.struct("_lang", "_source").alias("_key"), F.when(large, own).when(spoken, language).otherwise(top).alias("fit"),
        F.filter(F.array(F.when(large, own), F.when(spoken & (F.col("least") < GROUP_ROWS), language), F.when(F.lit(few), top)),
                 lambda x: x.isNotNull()).alias("shapes"))
    return rows.withColumn("_key", F.struct("_lang", "_source")).join(fits, "_key").drop("_key", "_lang", "_source")


def _factored(moments: DataFrame) -> DataFrame:
    """Turn covariances ``c_ij`` into Cholesky factors ``l_ij``, one column of the matrix at a time."""
    for j in range(len(FEATURES)):
        least = LEAST_SPREAD[FEATURES[j]] ** 2
        rest = {i: F.greatest(F.col(f"c_{i}{j}"), F.lit(least)) if i == j else F.col(f"c_{i}{j}")
                for i in range(j, len(FEATURES))}
        for k in range(j):
            rest = {i: r - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for i, r in rest.items()}
        moments = moments.withColumn(f"l_{j}{j}", F.sqrt(F.greatest(rest.pop(j), F.lit(least * 1e-3))))
        moments = moments.withColumns({f"l_{i}{j}": r / F.col(f"l_{j}{j}") for i, r in rest.items()})
    return moments


def _distance() -> Column:
    """Squared Mahalanobis distance from ``m_i`` and ``l_ij`` by forward substitution."""
    steps: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}")
        for k, step in enumerate(steps):
            rest = rest - F.col(f"l_{i}{k}") * step
        steps.append(rest / F.col(f"l_{i}{i}"))
    return sum((F.pow(s, F.lit(2)) for s in steps), F.lit(0.0))


def _fit(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``fit`` group: means and Cholesky factors."""
    quartiles = rows.groupBy("fit").agg(*[
        F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, c in enumerate(FEATURES)])
    zero = {f"l_{i}{j}": F.lit(0.0) for i in range(len(FEATURES)) for j in range(i)}
    spread = {f"l_{i}{i}": F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[c]))
              for i, c in enumerate(FEATURES)}
    fit = quartiles.select("fit", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(FEATURES))],
                           *[v.alias(k) for k, v in {**zero, **spread}.items()])
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    for _ in range(STEPS):
        near = stored(rows.join(stored(fit, "quality"), "fit").select("fit", *FEATURES, _distance().alias("d")), "quality")
        cut = near.groupBy("fit").agg(F.percentile_approx("d", KEPT_SHARE).alias("cut"))
        fit = _factored(near.join(cut, "fit").where("d <= cut").groupBy("fit").agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(FEATURES)],
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}{j}") for i, j in pairs]))
    return stored(fit, "quality")


def flag_outliers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """One row per document: its statistics and whether to keep it.

    ``base_failed`` marks texts below 20 words or with over 30 % of their words
    in repeated passages; they shape no estimate.  Of the others, ``kept``
    drops those whose squared distance from their group's robust centre is
    above ``cutoff``.  A null text counts as empty; null languages and sources
    form groups of their own.  An empty table gives no rows.
    """
    counted = stored(docs.select(F.col(id_col), F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"),
                                 text_statistics(F.col(text_col)).alias("_n")), "quality")
    counts = {c: F.col(f"_n.{c}") for c in counted.schema["_n"].dataType.names}
    failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
    rows = stored(_groups(counted.select(id_col, "_lang", "_source", *[v.alias(k) for k, v in counts.items()],
                                         failed.alias("base_failed"),
                                         *[v.alias(k) for k, v in _features(counts).items()])), "quality")
    shaping = stored(rows.where("NOT base_failed").select(F.explode("shapes").alias("fit"), *FEATURES), "quality")
    fit = _fit(shaping)
    # The fit comes from central rows only; the median distance puts it back to scale.
    scale = shaping.join(fit, "fit").select("fit", _distance().alias("distance")).groupBy("fit").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5) / MEDIAN_DISTANCE).alias("scale"))
    scored = rows.join(fit, "fit", "left").select(id_col, "fit", *counts, "base_failed", _distance().alias("distance"))
    distance = F.col("distance") / F.col("scale")
    return scored.join(scale, "fit", "left").select(
        id_col, *counts, "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= cutoff, F.lit(True))).alias("kept"),
        distance.alias("outlier_distance"))
