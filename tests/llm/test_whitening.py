"""Whitened vectors against numpy."""

import math

import numpy as np
import pytest

from keyedjobs.llm.whitening import numbered, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string, id string"


def plain(rows, n_components):
    """Exact deviations, and the whitened components up to their sign."""
    kept = [(key, [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for key, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in kept})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[(n * a - s) / n for a, s in zip(x, sums)] for x in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    out = []
    for key, x in kept:
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums))
        offset = np.array([(n * a - s) / n for a, s in zip(x, sums)])
        for k in range(n_components):
            out.append((key, k + 1, n, deviation, abs(offset @ axes[:, k]) / math.sqrt(values[k]), values[k] / values.sum()))
    return sorted(out)


def test_components_match_numpy(spark):
    rng = np.random.default_rng(3)
    mixing = rng.normal(size=(5, 5))
    vectors = [[float(c) for c in row] for row in rng.normal(size=(300, 5)) @ mixing]
    rows = [*enumerate(vectors), *((1000 + k, vectors[0]) for k in range(200)), (7, vectors[7]), (None, vectors[8]),
            (2001, None), (2002, [1.0, None, 0.0, 0.0, 0.0]), (2003, [1.0, math.nan, 0.0, 0.0, 0.0]), (2004, [math.inf] * 5)]
    table = spark.createDataFrame([(key, v, "clash", "clash") for key, v in rows], SCHEMA).repartition(7)
    found = whiten(table, n_components=3).collect()
    assert max(row.identity_error for row in found) < 1e-9
    got = sorted((-1 if row.vec_id is None else row.vec_id, *row[1:4], abs(row.whitened), row.explained) for row in found)
    expected = plain([(-1 if key is None else key, v) for key, v in rows], 3)
    assert [row[:4] for row in got] == [row[:4] for row in expected]
    assert np.allclose([row[4:] for row in got], [row[4:] for row in expected], rtol=1e-8, atol=1e-8)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]])
def test_nothing_to_whiten(spark, vectors):
    table = spark.createDataFrame([(n, v, None, None) for n, v in enumerate(vectors)], SCHEMA)
    result = whiten(table)
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert result.collect() == []


def test_a_constant_entry_has_no_component(spark):
    table = spark.createDataFrame([(n, [float(n), 5.0], None, None) for n in range(20)], SCHEMA)
    assert {row.component for row in whiten(table).collect()} == {1}


def test_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        whiten(spark.createDataFrame([(1, [1.0], None, None), (2, [1.0, 2.0], None, None)], SCHEMA))


def test_rows_are_numbered_without_gaps(spark):
    rows, n = numbered(spark.range(1000).repartition(9).where("id % 10 < 7"), "numbers")
    assert n == 700 and sorted(row["index"] for row in rows.collect()) == list(range(700))
