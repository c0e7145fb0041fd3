"""Hard negatives against plain matrix products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearwatch.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, anchor string"


def plain(rows, positives=5, negatives=3):
    """All rows that `mine` should return, from every pair of usable rows."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2]
              and all(x is not None and math.isfinite(x) for x in r[2])]
    found = []
    for a, anchor in enumerate(usable):
        if anchor[0] % 3:
            continue
        scored = sorted((-sum(math.floor(x * 256) * math.floor(y * 256) for x, y in zip(anchor[2], r[2])), r[0], r[1])
                        for n, r in enumerate(usable) if n != a and len(r[2]) == len(anchor[2]))
        for score, vec_id, _ in [s for s in scored if s[2] == anchor[1]][:positives]:
            near = [s for s in scored if s[2] != anchor[1] and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found += [(anchor[0], vec_id, n + 1, s[1], -score, -s[0]) for n, s in enumerate(near)]
    return sorted(found)


def mined(spark, rows):
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hn.mine(vectors, F.col("vec_id") % 3 == 0).collect())


def test_scores_are_exact_inner_products():
    rng = np.random.default_rng(0)
    a, c = rng.integers(-500, 500, (7, 16)), rng.integers(-500, 500, (9, 16))
    planes = hn.bit_planes(c, 10)
    assert (hn.from_planes(planes) == c).all()
    assert (hn.scores(hn.subset_sums(a), planes) == c @ a.T).all()


@pytest.mark.parametrize("dims, scale, block", [(5, 1.0, 1 << 24), (16, 3e4, 2000)])
def test_equals_all_pairs(spark, monkeypatch, dims, scale, block):
    monkeypatch.setattr(hn, "BLOCK_BYTES", block)
    rng = np.random.default_rng(dims)
    centre = rng.normal(size=dims)
    rows = [(n, int(rng.integers(3)), [float(x) for x in scale * (centre + rng.normal(size=dims))]) for n in range(240)]
    rows += rows[:5] + [rows[6]] * 60
    assert mined(spark, rows) == plain(rows) != []


def test_rows_that_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.7, 0.0]), (3, None, [1.0, 1.0]), (6, 1, None), (9, 1, []),
            (12, 1, [float("nan"), 1.0]), (15, 1, [None, 1.0]), (18, 1, [float("inf"), 1.0]), (4, 2, [0.8]), (None, 2, [0.8, 0.0])]
    assert mined(spark, rows) == plain(rows) == [(0, 1, 1, 2, 230 * 256, 179 * 256)]
    assert mined(spark, []) == []


def test_components_beyond_long_integers_are_an_error(spark):
    with pytest.raises(ValueError):
        mined(spark, [(0, 1, [1e300])])
