"""Keep the best few rows of many groups while scores arrive tile by tile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_rows(groups: np.ndarray, scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, best first; equal scores by ascending row."""
    order = np.lexsort((rows, -scores, groups))
    ordered = groups[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < k]


class Leaders:
    """The ``k`` best (score, row) pairs of each group so far.

    ``least`` holds, per group, the lowest score that can still get in: the
    k-th best once a group is full, so that later tiles pass few candidates on.
    """

    def __init__(self, least: np.ndarray, k: int):
        self.least, self.k = least.astype(np.int64), k
        self.groups = self.scores = self.rows = np.zeros(0, np.int64)

    def offer(self, groups: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        """Take in more pairs; none of them may lie below ``least``."""
        if not len(groups):
            return
        groups = np.concatenate([self.groups, groups])
        scores = np.concatenate([self.scores, scores.astype(np.int64)])
        rows = np.concatenate([self.rows, rows])
        kept = best_rows(groups, scores, rows, self.k)
        self.groups, self.scores, self.rows = groups[kept], scores[kept], rows[kept]
        full, counts = np.unique(self.groups, return_counts=True)
        full = full[counts == self.k]
        # Groups stand in order with their best first, so the last row of a full one is its k-th best.
        self.least[full] = self.scores[np.searchsorted(self.groups, full, "right") - 1]


def rank_within(df: DataFrame, group: str, score: Column, row: Column, k: int) -> DataFrame:
    """The ``k`` best rows of each group over all tasks, numbered from 1 in column ``rank``."""
    order = Window.partitionBy(group).orderBy(score.desc(), row.asc())
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
