"""Whitening against a local eigendecomposition, on small vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import queries
from tickerlake.llm.whitening import grid, usable, whiten


def embeddings() -> list:
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).tolist()
    odd = [None, [], [None, *[1.0] * 5], [float("nan"), *[1.0] * 5], [float("inf"), *[1.0] * 5]]
    return [*rows, *rows[:50], *[rows[0]] * 100, *odd]


def test_whitened_embeddings(spark, tmp_path):
    rows = [(i, vector, "x") for i, vector in enumerate(embeddings())]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()

    points = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows[:450]}
    fitted = np.unique(np.array(list(points.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, k) for i in points for k in (1, 2, 3, 4)}
    signs = {}
    for row in got:
        k = row["component"]
        expected = (points[row["vec_id"]] - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        sign = signs.setdefault(k, np.sign(expected * row["whitened"]))
        assert row["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert (row["n"], row["deviation"]) == (n, ((n * points[row["vec_id"]] - sums) ** 2).sum())
        assert row["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, rows):
    vectors = spark.createDataFrame([(r,) for r in rows], "vector array<double>").select(grid("vector").alias("vector"))
    found = whiten(vectors)
    assert found is None if not rows else (found.n, found.explained.size, found.rows.first()["whitened"]) == (1, 0, [])


def test_lengths_must_agree(spark):
    vectors = spark.createDataFrame([([1.0],), ([1.0, 2.0],), (None,)], "vector array<double>").where(usable("vector"))
    with pytest.raises(ValueError, match="one length"):
        whiten(vectors.select(F.transform("vector", lambda c: c.cast("long")).alias("vector")))
