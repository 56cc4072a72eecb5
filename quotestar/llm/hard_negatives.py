"""Hard negatives for contrastive training: vectors of another label almost as near to an anchor as its own kind.

Anchors are compared with all vectors in blocks.  A block is held by dimension, and every anchor reads
the dimensions in which it is largest first.  What the unread ones can still add, by their least and
largest values in the block, bounds every candidate's score.  Candidates that can no longer be among
those sought are dropped, and the others are read on until their scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.llm.tables import stored

#: Vectors and anchors in one block.
BLOCK = 16_384
ANCHORS = 4_096
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Vectors are compared in whole steps of 1/SCALE.
SCALE = 256
#: The least score of a hard negative, in percent of the positive's.
LEAST = 80

_FOUND = "anchor_row long, sought long, id long, row long, score long"


def _columns(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors by dimension in whole steps; the dimensions that a vector lacks are zero."""
    sizes = vectors.map(len).to_numpy()
    flat = np.concatenate([np.asarray(v, np.float64) for v in vectors]) if sizes.sum() else np.zeros(0)
    out = np.zeros((len(vectors), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = np.floor(flat * SCALE)
    return np.ascontiguousarray(out.T)


def _scan(anchor: np.ndarray, columns: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that stay ``possible(least, most)`` by the bounds of their scores, and these scores."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack((columns.min(1), columns.max(1))) * anchor, 0)[:, order]
    least, most = np.append(np.cumsum(ends[:, ::-1], 1)[:, ::-1], [[0], [0]], 1)
    left, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for begin in range(0, len(order), STEP):
        read = order[begin:begin + STEP]
        score = score + anchor[read] @ (columns[read] if len(left) == columns.shape[1] else columns[np.ix_(read, left)])
        end = min(begin + STEP, len(order))
        stay = possible(score + least[end], score + most[end])
        if not stay.all():
            left, score = left[stay], score[stay]
        if not len(left):
            break
    return left, score


def _kth(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _first(score: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((rows, ids, -score))[:k]


def _by_block(vectors: DataFrame, anchors: DataFrame, find: Callable) -> DataFrame:
    """What ``find`` returns for every anchor in every block of vectors.

    Both sides are dealt out in blocks, and each block of one meets each block of the other once.
    """
    blocks, packs = (max(1, math.ceil(side.count() / size)) for side, size in ((vectors, BLOCK), (anchors, ANCHORS)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def meet(data: pd.DataFrame, seekers: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(seekers):
            size = max(data["vector"].map(len).max(), seekers["vector"].map(len).max())
            columns, wanted = _columns(data["vector"], size), _columns(seekers["vector"], size).T
            ids, rows, labels = (data[c].to_numpy() for c in ("id", "row", "label"))
            seekers = seekers.reset_index(drop=True)
            for label, group in seekers.groupby("label"):
                for anchor_row, sought, at, score in find(group, wanted, columns, ids, rows, labels == label):
                    out.append(pd.DataFrame({"anchor_row": anchor_row, "sought": sought, "id": ids[at], "row": rows[at],
                                             "score": score.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in _FOUND.split(", ")}, dtype=np.int64)

    return (vectors.withColumn("block", dealt(blocks)).withColumn("pack", numbers(packs)).groupBy("block", "pack")
            .cogroup(anchors.withColumn("pack", dealt(packs)).withColumn("block", numbers(blocks)).groupBy("block", "pack"))
            .applyInPandas(meet, _FOUND))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_row", "sought").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  A score is the inner product of two vectors whose parts are
    rounded down to whole steps of 1/256, in squared steps; it is exact below 2**53.  Higher scores come first, ties by
    smaller ``vec_id``.  An anchor's positives are its first others of the same label.  For each of them the negatives
    are the first of another label with at least 80 percent of its score and at most all of it.

    Rows with a null ``vec_id`` or label, or a null, non-finite or missing vector take no part.  A shorter vector counts as
    filled up with zeros.  Rows that share a ``vec_id`` are vectors of their own.
    """
    parts = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(parts, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False)))
    rows = stored(vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), parts.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    anchors, others = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def nearest(group, wanted, columns, ids, numbers, same) -> Iterator[tuple]:
        """The nearest of an anchor's label."""
        own = np.flatnonzero(same)
        if not len(own):
            return
        mine = columns[:, own]
        # One more than sought, as the anchor may be among them.
        possible = lambda least, most: most >= _kth(least, positives + 1)
        for at, row in zip(group.index, group["row"]):
            left, score = _scan(wanted[at], mine, possible)
            left, score = left[numbers[own[left]] != row], score[numbers[own[left]] != row]
            first = _first(score, ids[own[left]], numbers[own[left]], positives)
            yield row, 0, own[left[first]], score[first]

    near = stored(_best(_by_block(others, anchors, nearest), positives).drop("rank"), "positives")
    seekers = stored(anchors.join(near.groupBy(F.col("anchor_row").alias("row")).agg(
        F.collect_set("score").alias("scores")), "row"), "anchors")

    def almost_as_near(group, wanted, columns, ids, numbers, same) -> Iterator[tuple]:
        """The first of other labels in the window under each positive's score."""
        own = np.flatnonzero(~same)
        if not len(own):
            return
        others_here = columns[:, own]
        for at, row, scores in zip(group.index, group["row"], group["scores"]):
            windows = [(-(-int(s) * LEAST // 100), int(s)) for s in scores if s >= 0]

            def possible(least, most):
                stay = np.zeros(len(least), bool)
                for low, high in windows:
                    stay |= (most >= max(low, _kth(least[most <= high], negatives))) & (least <= high)
                return stay

            left, score = _scan(wanted[at], others_here, possible)
            for low, high in windows:
                inside = np.flatnonzero((score >= low) & (score <= high))
                first = inside[_first(score[inside], ids[own[left[inside]]], numbers[own[left[inside]]], negatives)]
                yield row, high, own[left[first]], score[first]

    found = _best(_by_block(others, seekers, almost_as_near), negatives).select(
        "anchor_row", F.col("sought").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    pairs = near.select("anchor_row", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(pairs, ["anchor_row", "positive_score"])
            .join(anchors.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id")), "anchor_row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
