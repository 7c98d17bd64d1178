"""Models that last: refreshed ones against a plain version of the fit, and requests answered by them. All rows are made up."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from shopseg.operators.reviews import reviews_of
from shopseg.plans import log_jobs, retraining_jobs
from shopseg.schema import ROUTE_FEATURES
from tests.conftest import tables


def plain_refresh(x, centres, mean, std, tol):
    """Lloyd's rounds from saved centres, written out with arrays."""
    new_mean, new_std = x.mean(0), x.std(0, ddof=1)
    z, c = (x - new_mean) / new_std, (centres * std + mean - new_mean) / new_std
    start = c
    while True:
        near = ((z[:, None] - c) ** 2).sum(2).argmin(1)
        moved = np.array([z[near == i].mean(0) if (near == i).any() else c[i] for i in range(len(c))])
        done, c = np.linalg.norm(moved - c, axis=1).max() <= tol, moved
        if done:
            near = ((z[:, None] - c) ** 2).sum(2).argmin(1)
            return np.bincount(near, minlength=len(c)), c, np.linalg.norm(c - start, axis=1)


def test_refreshed_models_equal_a_plain_fit(spark, tmp_path):
    where, folder = tables("sf0.001"), str(tmp_path / "models")
    got = {(r.model_name, r.cluster): r for r in retraining_jobs.refresh_saved_models(spark, where, folder).collect()}
    saved = spark.read.parquet(f"{where}/model_centres.parquet").dropDuplicates(["model_name", "cluster"]).toPandas()
    prepared = log_jobs.prepared_features(spark, where).toPandas()
    assert len(got) == len(saved)
    for name, model in saved.sort_values("cluster").groupby("model_name"):
        first = model.iloc[0]
        counts, centres, moved = plain_refresh(prepared[list(first.features)].to_numpy(float), np.stack(model.centre),
                                               first.scaler_mean, first.scaler_std, first.tol)
        for i, cluster in enumerate(model.cluster):
            row = got[name, cluster]
            assert row.n_rows == counts[i]
            assert np.allclose(row.centre, centres[i]) and np.isclose(row.moved, moved[i])
        assert spark.read.parquet(f"{folder}/{name}").count() == len(model)
    with pytest.raises(AnalysisException):
        retraining_jobs.refresh_saved_models(spark, where, folder)


def test_trained_models_answer_every_request_alike(spark):
    where = tables("sf0.001")
    rows = retraining_jobs.answer_requests_with_trained_models(spark, where).collect()
    asked = retraining_jobs.answerable_elements(spark, where).select("request_id", "position", "route").collect()
    routes = {(r.request_id, r.position): r.route for r in asked}
    assert {(r.request_id, r.position) for r in rows} == set(routes) and len(rows) == len(routes)
    prepared = log_jobs.prepared_features(spark, where).toPandas()
    for route, features in ROUTE_FEATURES.items():
        mine = [r for r in rows if routes[r.request_id, r.position] == route]
        assert len({str(r.centres) for r in mine}) == 1
        x, centres = prepared[features].to_numpy(float), np.array(mine[0].centres)
        mean, std = x.mean(0), x.std(0, ddof=1)
        z, c = (x - mean) / std, (centres - mean) / std
        near = ((z[:, None] - c) ** 2).sum(2).argmin(1)
        assert all(np.allclose(z[near == i].mean(0), c[i], atol=1e-3) for i in range(len(c)))
        for r in mine:
            gaps = (((np.array(r.features) - mean) / std - c) ** 2).sum(1)
            assert gaps[r.cluster] <= gaps.min() + 1e-9


def test_reviews_keep_what_earlier_records_told(spark):
    rows = [("p", 1, "r1, r2", "u1,u2", "Ann,Bo", "good,bad", "x,y"),
            ("p", 2, "r2,r1,r2,,nan", "v2,v1,v3,,", "only one", "nan,,late,,", None),
            ("q", 3, "nan", "u", "n", "t", "c"), ("q", 4, None, "u", "n", "t", "c"), ("q", 5, "r1", None, None, "a,b", " c ")]
    df = spark.createDataFrame(rows, "product_id string, arrival_seq long, review_id string, user_id string, user_name string, "
                               "review_title string, review_content string")
    got = {(r.product_id, r.review_id): r for r in reviews_of(df).collect()}
    assert {k: (r.user_id, r.user_name, r.review_title, r.review_content, r.first_seq, r.last_seq) for k, r in got.items()} == {
        ("p", "r1"): ("v1", "Ann", "good", "x", 1, 2), ("p", "r2"): ("v2", "Bo", "bad", "y", 1, 2),
        ("q", "r1"): (None, None, None, "c", 5, 5)}
    assert reviews_of(df.limit(0)).count() == 0
