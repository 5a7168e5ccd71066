"""Exact medians of made-up groups, one of them much larger than the rest."""

import random
from statistics import median

import pytest

from quayside.operators.medians import medians


@pytest.mark.parametrize("seed", range(3))
def test_medians(spark, seed):
    dice = random.Random(seed)
    rows = [("hot", dice.gauss(0, 1), dice.randrange(3)) for _ in range(60_000 + seed)]
    rows += [(dice.choice([None, "a", "b", "c"]), float(dice.randrange(100)), dice.choice([None, 1, 2])) for _ in range(60)]
    rows += [("one", 7.5, None), ("two", 1.0, 1), ("two", 2.0, 2)]
    got = {r.key: (r.x, r.y) for r in medians(spark.createDataFrame(rows, "key string, x double, y int"), ["key"], ["x", "y"]).collect()}
    groups = {k: [[v for g, *r in rows if g == k and (v := r[i]) is not None] for i in (0, 1)] for k in {k for k, _, _ in rows}}
    assert got == {k: tuple(median(v) if v else None for v in columns) for k, columns in groups.items()}
