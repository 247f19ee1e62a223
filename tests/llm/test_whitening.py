from math import floor, isfinite, nan

import numpy as np
import pytest

from bronzegate.llm import whitening
from bronzegate.llm.queries import whiten_embeddings
from bronzegate.llm.whitening import WhiteningModel, orthogonalize, pivoted_cholesky
from tests.helpers import bag, frame, records
from tests.llm.corpus import add_conflicting_columns


def make_embeddings_df(spark, vectors, element_type="double"):
    return frame(
        spark,
        list(enumerate(vectors)),
        f"vec_id bigint, embedding array<{element_type}>",
    )


@pytest.mark.parametrize(
    "dimensions, rank", [(1, 1), (2, 2), (7, 7), (40, 40), (12, 5), (3, 0)]
)
def test_orthogonalized_cholesky_factor_contains_eigenvectors(dimensions, rank):
    samples = np.random.default_rng(dimensions).normal(size=(dimensions, rank))
    scatter = samples @ samples.T
    factor = pivoted_cholesky(scatter)
    assert factor.shape == (dimensions, rank) and [*(factor == 0).sum(axis=0)] == list(
        range(rank)
    )
    rotated = orthogonalize(factor)
    eigenvalues = (rotated**2).sum(axis=0)
    assert np.allclose(
        np.sort(eigenvalues),
        np.linalg.eigvalsh(scatter)[dimensions - rank :],
        rtol=1e-9,
        atol=1e-12,
    )
    assert np.allclose(scatter @ rotated, rotated * eigenvalues, rtol=0, atol=1e-10)


def test_whitening_preserves_precision_across_variance_scales(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    rng = np.random.default_rng(0)
    scales = 10.0 ** np.array([0, -9, 6, -3, 3])
    df = make_embeddings_df(
        spark,
        ((rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 1e3) * scales).tolist(),
    )
    model = WhiteningModel.fit(df.repartition(3))
    whitened = np.array([row["whitened"] for row in records(model.apply(df))])
    assert model.variances[0] > 1e28 * model.variances[
        -1
    ] and model.explained.sum() == pytest.approx(1)
    assert (
        np.abs(whitened.T @ whitened / 300 - np.eye(5)).max() < 1e-10
        and model.identity_error(df) < 1e-10
    )
    assert model.identity_error(
        df.selectExpr("transform(embedding, x -> 2 * x) embedding")
    ) == pytest.approx(3)


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    valid = [[1.0, 0.0, 0.1], [-1.0, 0.0, 0.1], [0.0, 1.0, 0.1], [0.0, -1.0, 0.1]] * 3
    invalid = [
        None,
        [],
        [1.0, None, 1.0],
        [nan, 1.0, 1.0],
        [float("inf"), 1.0, 1.0],
        [1.0, 2.0],
    ]
    df = add_conflicting_columns(make_embeddings_df(spark, invalid + valid)).selectExpr(
        "*", "1 AS vector", "2 AS whitened"
    )
    model = WhiteningModel.fit(df)
    assert model.count == 12 and model.variances == pytest.approx([0.5, 0.5])
    assert np.allclose(model.components, np.eye(3)[:, :2])
    whitened_df = model.apply(df)
    assert whitened_df.columns == df.columns
    assert {
        row["vec_id"] for row in records(whitened_df) if row["whitened"] is None
    } == set(range(len(invalid)))


@pytest.mark.parametrize("count", [0, 1, 50])
def test_model_save_and_load_round_trip_is_exact(spark, tmp_path, count):
    model = WhiteningModel.fit(
        make_embeddings_df(
            spark, np.random.default_rng(0).normal(size=(count, 5)).tolist()
        ),
        components=3,
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = WhiteningModel.load(spark, f"{tmp_path}/model")
    assert all(
        np.array_equal(getattr(loaded, name), value)
        for name, value in vars(model).items()
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors, "float").coalesce(1).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whiten_embeddings(spark, str(tmp_path)).isEmpty()


def test_duplicates_count_once_and_deviation_is_null_on_int64_overflow(spark, tmp_path):
    vectors = [[0.0], [0.001], [0.0], [2.0**40], [1e38], [nan], [None], None]
    make_embeddings_df(spark, vectors, "float").coalesce(1).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert bag(
        whiten_embeddings(spark, str(tmp_path)).selectExpr("*", "round(whitened) w"),
        "n",
        "deviation",
        "w",
    ) == {
        (2, None, -1): 3,
        (2, None, 1): 1,
    }


def test_sample_whitening_matches_dense_eigensolver(spark, sample):
    points = {
        row["vec_id"]: tuple(
            floor(64 * entry) + 1_000_000 for entry in row["embedding"]
        )
        for row in sample["embeddings"]
        if row["embedding"]
        and all(entry is not None and isfinite(entry) for entry in row["embedding"])
    }
    distinct_points = np.array(sorted(set(points.values())))
    count = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1]
        for part in np.linalg.eigh(
            np.cov((count * distinct_points - sums).T / count, bias=True)
        )
    )
    scaled_deviations = (
        count * np.array([points[vec_id] for vec_id in sorted(points)]) - sums
    )

    actual = (
        whiten_embeddings(spark, sample.folder).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(len(points), 16)
        for name in actual.column_names
    }
    expected = (
        scaled_deviations / count @ eigenvectors[:, :16] / np.sqrt(eigenvalues[:16])
    )
    assert np.allclose(
        actual["whitened"],
        expected * np.sign((expected * actual["whitened"]).sum(axis=0)),
        atol=1e-10,
    )
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == count
    ).all()
    assert (
        actual["deviation"] == (scaled_deviations**2).sum(axis=1, keepdims=True)
    ).all()
    assert np.allclose(
        actual["explained"], eigenvalues[:16] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
