"""Hard negatives for contrastive training, with most rows ruled out by angles.

Every vector is stored with its angle to the nearest of a few reference
directions and sorted by it.  For an anchor at angle b to a reference and a row
at angle a, the triangle inequality puts the angle between the two into
[|a - b|, a + b].  Times the norms, its cosine gives bounds of their score.
So the rows that can reach a wanted range of scores form one window of the
sorted angles per reference, and only rows in such windows are scored, with
integers and therefore exactly.

Rows and anchors are dealt to blocks of bounded size, and every pair of blocks
is worked on by one task.  The first pass finds each anchor's positives, the
second one the negatives whose scores lie in the ranges that these set.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.llm.tables import stored

SCALE = 256             # a component x becomes floor(SCALE * x)
REFERENCES = 32         # reference directions, drawn from the vectors
ROW_BLOCK = 1 << 13     # rows of a block
ANCHOR_BLOCK = 1 << 11  # anchors of a block
TOGETHER = 64           # anchors scored at once
MAX_TASKS = 10_000
SLACK = 1e-6            # radians by which windows are widened, far above rounding errors
FAR = 1 << 62           # beyond every score


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers) of rows that have all three, without bad components."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (F.size(x) > 0) & ~bad)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("double")).alias("vector")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _angles(x: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles of the rows of ``x`` to the references (unit vectors), and their norms."""
    norms = np.sqrt((x * x).sum(axis=1))
    return np.arccos(np.clip(x @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1)), norms


class _Block:
    """Rows of a block, sorted by nearest reference and angle to it."""

    def __init__(self, table: pa.Table, references: np.ndarray):
        vectors = _matrix(table.column("vector"))
        angles, norms = _angles(vectors, references)
        nearest = angles.argmin(axis=1)
        angles = angles.min(axis=1)
        order = np.lexsort((angles, nearest))
        self.ids = table.column("id").to_numpy()[order]
        self.labels = table.column("label").to_numpy()[order]
        self.vectors, self.norms, self.angles = vectors[order], norms[order], angles[order]
        self.cells = np.searchsorted(nearest[order], np.arange(len(references) + 1))

    def windows(self, beta: np.ndarray, norms: np.ndarray, least: np.ndarray, most: np.ndarray):
        """Per reference: the rows that some anchor needs, as a slice, and those anchors.

        An anchor (angles ``beta``, ``norms``) needs a row whose score may lie in [least, most].
        """
        for cell, (a, b) in enumerate(zip(self.cells, self.cells[1:])):
            if a == b:
                continue
            inner, outer = norms * self.norms[a:b].min(), norms * self.norms[a:b].max()
            # The largest score that the angles allow reaches ``least``, the smallest one does not exceed ``most``.
            reach = np.arccos(np.clip(least / np.maximum(np.where(least > 0, outer, inner), 1e-300), -1, 1)) + SLACK
            leave = np.arccos(np.clip(most / np.maximum(np.where(most > 0, inner, outer), 1e-300), -1, 1)) - SLACK
            own = beta[:, cell]
            low = np.searchsorted(self.angles[a:b], np.maximum(own - reach, leave - own), "left") + a
            high = np.searchsorted(self.angles[a:b], own + reach, "right") + a
            needs = np.flatnonzero(low < high)
            if len(needs):
                yield slice(low[needs].min(), high[needs].max()), needs

    def scores(self, anchors: np.ndarray, rows: slice) -> np.ndarray:
        """Integer inner products; doubles hold them exactly below 2**53, 64-bit integers beyond."""
        few = self.vectors[rows]
        if np.abs(anchors).max(initial=0) * np.abs(few).max(initial=0) * few.shape[1] < 2.0**53:
            return (anchors @ few.T).astype(np.int64)
        return anchors.astype(np.int64) @ few.astype(np.int64).T

    def sure(self, beta: np.ndarray, norms: np.ndarray, n: int) -> np.ndarray:
        """A score that ``n`` rows reach for certain, per anchor: the rows nearest to each reference."""
        near = np.concatenate([np.arange(a, min(a + n, b)) for a, b in zip(self.cells, self.cells[1:])])
        if len(near) < n:
            return np.full(len(beta), -np.inf)
        cell = np.searchsorted(self.cells, near, "right") - 1
        furthest = np.minimum(beta[:, cell] + self.angles[near] + SLACK, np.pi)
        return -np.partition(-(np.cos(furthest) * norms[:, None] * self.norms[near]), n - 1, axis=1)[:, n - 1]

    def best(self, x: np.ndarray, beta: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, n: int,
             allowed: Callable[[np.ndarray, slice], np.ndarray]) -> tuple[np.ndarray, ...]:
        """The ``n`` best allowed rows of each anchor in each of its ranges of scores.

        ``low`` and ``high`` have a row per anchor and a column per range.
        Returns anchor, range, row and score; ties go to the smaller id.
        """
        found = []
        for start in range(0, len(x), TOGETHER):
            part = slice(start, start + TOGETHER)
            for rows, needs in self.windows(beta[part], norms[part], low[part].min(axis=1).astype(float),
                                            high[part].max(axis=1).astype(float)):
                who = needs + start
                scores = np.where(allowed(who, rows), self.scores(x[who], rows), -FAR)
                for k in range(low.shape[1]):
                    fit = np.where((scores >= low[who, k, None]) & (scores <= high[who, k, None]), scores, -FAR)
                    last = np.partition(fit, -n, axis=1)[:, -n, None] if fit.shape[1] > n else -FAR
                    a, i = np.nonzero((fit >= last) & (fit > -FAR))
                    found.append((who[a], np.full(len(a), k), i + rows.start, fit[a, i]))
        if not found:
            return (np.empty(0, np.int64),) * 4
        anchor, k, row, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((self.ids[row], -score, k, anchor))
        group = (anchor * low.shape[1] + k)[order]
        order = order[np.arange(len(order)) - np.searchsorted(group, group) < n]
        return anchor[order], k[order], row[order], score[order]


def _in_blocks(rows: DataFrame, anchors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
    """Apply ``work(rows, anchors)`` to every pair of a block of rows and a block of anchors."""
    n_rows = -(-rows.count() // ROW_BLOCK) or 1
    n_anchors = -(-anchors.count() // ANCHOR_BLOCK) or 1
    key = ["row_block", "anchor_block"]

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int):
        blocks = df.select("*", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
        return blocks.repartition(min(n_rows * n_anchors, MAX_TASKS), *key).groupBy(*key)

    return (dealt(rows, "row_block", n_rows, "anchor_block", n_anchors)
            .cogroup(dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows)).applyInArrow(work, result))


def mine_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``anchors`` is the condition that makes a row of ``vectors`` an anchor.
    Its positives are the ``positives`` rows of its label with the highest
    scores.  For each of them, the best ``negatives`` rows of other labels are
    returned whose score is ``lowest`` to ``highest`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.  Ties go to the smaller id.

    A score is the inner product of the vectors after floor(256 * x); it must
    fit 62 bits.  Rows without id, label or vector, with a null or non-finite
    component, or with another number of components than most rows take no
    part.  Of rows that repeat an id, the one with the smallest label and
    vector counts.  Anchors without positives or negatives have no rows.
    """
    flagged = vectors.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"), F.col(vector_col).alias("_vector"),
                             F.coalesce(anchors, F.lit(False)).alias("_anchor"))
    usable = stored(_usable(flagged, "_id", "_vector", "_label").groupBy("id")
                    .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "negatives")
    size = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = usable.where(F.size("vector") == (size["n"] if size else 0))
    marks = flagged.where("_anchor").select(F.col("_id").cast("long").alias("id")).distinct()
    chosen = stored(rows.join(marks, "id", "left_semi"), "negatives")
    # At most REFERENCES rows reach the driver.
    drawn = np.array([r[0] for r in rows.orderBy(F.xxhash64("id")).limit(REFERENCES).select("vector").collect()] or [[1.0]])
    references = drawn / np.maximum(np.sqrt((drawn * drawn).sum(axis=1)), 1e-300)[:, None]

    def positives_of(row_table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        ids, labels = (anchor_table.column(c).to_numpy() for c in ("id", "label"))
        row_labels = row_table.column("label").to_numpy()
        for label in np.intersect1d(labels, row_labels):
            mine = labels == label
            block = _Block(row_table.filter(pa.array(row_labels == label)), references)
            x, own = _matrix(anchor_table.column("vector").filter(pa.array(mine))), ids[mine]
            beta, norms = _angles(x, references)
            least = block.sure(beta, norms, positives + 1)   # one of these rows may be the anchor itself
            low = np.floor(np.maximum(least, -FAR)).astype(np.int64)[:, None]
            anchor, _, row, score = block.best(x, beta, norms, low, np.full_like(low, FAR), positives,
                                               lambda who, rows: own[who][:, None] != block.ids[rows])
            found.append(np.column_stack([own[anchor], block.ids[row], score]))
        return pa.table(list(np.concatenate(found).T), names=["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = (_in_blocks(rows, chosen, positives_of, "anchor_id long, positive_id long, positive_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives))
    # At most ``positives`` entries an anchor.
    pairs = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stored(chosen.join(pairs, "id"), "negatives")

    def negatives_of(row_table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        found = np.empty((0, 5), np.int64)
        if len(row_table) and len(anchor_table):
            block = _Block(row_table, references)
            ids, labels = (anchor_table.column(c).to_numpy() for c in ("id", "label"))
            known = anchor_table.column("positives").combine_chunks()
            place = np.arange(positives) < known.value_lengths().to_numpy()[:, None]
            positive, score = np.zeros((2, *place.shape), np.int64)
            positive[place], score[place] = (known.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
            low = np.where(place, -(-lowest * score // 100), FAR)
            high = np.where(place, highest * score // 100, -FAR)
            x = _matrix(anchor_table.column("vector"))
            anchor, k, row, other = block.best(x, *_angles(x, references), low, high, negatives,
                                               lambda who, rows: labels[who][:, None] != block.labels[rows])
            found = np.column_stack([ids[anchor], positive[anchor, k], score[anchor, k], block.ids[row], other])
        return pa.table(list(found.T), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_in_blocks(rows, with_positives, negatives_of,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
