"""Links between embeddings and their whitening, against plain numpy over all pairs."""

import numpy as np
import pytest

from cohortlens.llm import jobs, vector_links, whitening
from cohortlens.llm.minhash import spanning_roots

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"
NAN, INF = float("nan"), float("inf")


def made_up_vectors(groups=((400, 0.02), (60, 0.15), (3, 0.1), (2, 0.0)), single=700, length=32):
    """Random vectors, and groups that scatter around a common one."""
    pick = np.random.default_rng(11)
    parts = [pick.standard_normal((single, length))]
    for size, spread in groups:
        parts.append(pick.standard_normal(length) + spread * pick.standard_normal((size, length)))
    vectors = np.concatenate(parts).astype(np.float32)
    return vectors[pick.permutation(len(vectors))]


def linked_pairs(vectors, threshold):
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    return linked


@pytest.mark.parametrize("block, threshold", [(1000, 0.95), (50, 0.95), (1000, 0.8)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block, threshold):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    vectors = made_up_vectors()
    linked = linked_pairs(vectors, threshold)
    root = spanning_roots(len(vectors), *np.nonzero(linked))
    odd = [None, [], [0.0] * 32, [NAN] * 32, [INF] + [1.0] * 31, [None] * 32, [1.0] * 31]
    rows = [(i, v.tolist(), 0, "clash") for i, v in enumerate(vectors)]
    rows += [(5000 + i, v, None, None) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows, SCHEMA), threshold).collect()}
    assert len(got) == len(rows)
    for i in range(len(odd)):
        assert tuple(got[5000 + i]) == (5000 + i, 0, 5000 + i, True)
    number = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (number <= linked.sum(axis=1)).all()
    assert number.sum() >= 0.99 * linked.sum()
    same = [got[i]["component_id"] == root[i] for i in range(len(vectors))]
    assert np.mean(same) > 0.99
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_neighbours_right_at_the_threshold_are_met():
    pick = np.random.default_rng(2)
    points = vector_links.unit_vectors(pick.standard_normal((3000, 64)))
    index = vector_links.MultiIndex.fit(points, 0.95, 0.95, 14)
    aside = pick.standard_normal(points.shape)
    aside = vector_links.unit_vectors(aside - (aside * points).sum(axis=1)[:, None] * points)
    others = 0.95 * points + (1 - 0.95**2) ** 0.5 * aside

    def meets(searched, stored):
        rows, keys = index.visits(searched, np.zeros((len(searched), 0), dtype=bool))
        home = index.homes(stored)
        return np.bincount(rows[keys == home[rows]], minlength=len(searched)) > 0

    one, other = meets(points, others), meets(others, points)
    assert one.mean() > 0.92
    assert (one | other).mean() > 0.98


def test_links_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.01]), (None, [1.0, 0.0]), (3, [0.0, 1.0])]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (3, 0, 3, True)], key=str
    )
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_cross_products_are_exact():
    pick = np.random.default_rng(3)
    for rows in (1, 63, 64, 500):
        x = pick.integers(-5000, 200_000, (rows, 5))
        assert (whitening.cross_products(x) == x.T @ x).all()


def test_whitening(spark):
    vectors = made_up_vectors(single=900, length=12)
    rows = [(i, v.tolist(), 0, "clash") for i, v in enumerate(vectors)]
    rows += [(5000, None, 0, None), (5001, [NAN] * 12, 0, None), (5002, [None] * 12, 0, None), (5003, [1.0], 0, None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=5).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 5 * len(vectors)
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = ((x - sums / n) @ axes)[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    whitened = got["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-9)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-9)
    assert np.allclose(got["explained"][:5], values[::-1][:5] / values.sum())
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {n}
    deviation = [sum((n * a - b) ** 2 for a, b in zip(row, sums.tolist())) for row in x.tolist()]
    assert [int(d) for d in got["deviation"][::5]] == deviation


def test_whitening_of_equal_vectors_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0])]
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    two = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0])]
    got = whitening.whiten(spark.createDataFrame(two, "vec_id long, embedding array<double>")).collect()
    assert sorted(round(r["whitened"], 9) for r in got) == [-round(2**0.5, 9), *[round(0.5**0.5, 9)] * 2]


def test_whitening_of_a_stored_table(spark, scratch_dir):
    rows = [(i, v.tolist()) for i, v in enumerate(made_up_vectors(single=50))]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, scratch_dir)
    assert dict(got.dtypes)["deviation"] == "bigint" and got.count() == 8 * len(rows)
