"""Combine labelling rules that vote or abstain into one probability, without labels.

Rules vote 1 (good), 0 (bad) or null (abstain).  All rows are counted by their
pattern of votes.  Expectation-maximisation over the counted patterns estimates
how often each rule votes how on good and on bad rows, and with that the
probability that a row with given votes is good.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 10  # 3 ** 10 patterns at most reach the driver


def pattern(votes: list[Column]) -> Column:
    """The votes of a row as one number in base three: 0 bad, 1 good, 2 abstained."""
    if len(votes) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules")
    return reduce(lambda code, vote: code * 3 + F.coalesce(vote.cast("int"), F.lit(2)), votes, F.lit(0))


def fit(counts: dict[int, int], rules: int, rounds: int = 100) -> np.ndarray:
    """Log-odds of good for each rule and vote (bad, good, none), and in the last row the prior.

    It starts from the belief that a row with any bad vote is bad.  Every rate
    is smoothed by one made-up vote, so an empty table gives even odds.  Among
    votes cast only: to abstain says nothing.
    """
    codes = np.array(sorted(counts), dtype=np.int64)
    weight = np.array([counts[c] for c in codes.tolist()], dtype=float)
    votes = np.array([codes // 3 ** (rules - 1 - j) % 3 for j in range(rules)]).reshape(rules, -1)
    good = np.where((votes == 0).any(axis=0), 0.1, 0.9)
    odds = np.zeros((rules + 1, 3))
    for _ in range(rounds):
        rates = [
            np.array([[(weight * belief)[row == v].sum() + 0.5 for v in range(2)] for row in votes])
            for belief in (good, 1 - good)
        ]
        rates = [r / r.sum(axis=1, keepdims=True) for r in rates]
        odds[:-1, :2] = np.log(rates[0] / rates[1])
        odds[-1] = np.log(((weight * good).sum() + 1) / ((weight * (1 - good)).sum() + 1))
        total = odds[-1, 0] + sum(odds[j][row] for j, row in enumerate(votes))
        good = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
    return odds


def estimate(rows: DataFrame, votes: list[Column]) -> np.ndarray:
    """``fit`` over the vote patterns of all rows."""
    counted = rows.groupBy(pattern(votes).alias("code")).count().collect()
    return fit({code: n for code, n in counted}, len(votes))


def probability(votes: list[Column], odds: np.ndarray) -> Column:
    """The estimated probability that a row with these votes is good."""
    total = F.lit(float(odds[-1, 0]))
    for vote, (bad, good, none) in zip(votes, odds[:-1].tolist()):
        total = total + F.when(vote.isNull(), none).when(vote == 1, good).otherwise(bad)
    return 1 / (1 + F.exp(-total))
