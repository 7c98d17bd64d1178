"""k-means laws: ids 0..m-1, at most min(k, distinct vectors) clusters, and a fixed point of Lloyd's rounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from shopseg.operators.kmeans import _seed_in_parallel, kmeans
from shopseg.operators.training import train_segments
from shopseg.plans import clustering_jobs as C
from shopseg.sources.models import load_models
from tests.conftest import tables


def check_laws(pdf, features, group=None, tol=1e-3, k=3):
    groups = [pdf] if group is None else [g for _, g in pdf.groupby(group, dropna=False)]
    for g in groups:
        x = g[features].to_numpy(dtype=float)
        mean = x.mean(axis=0)
        std = x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
        std = np.where(np.isnan(std) | (std == 0), 0.0, std)
        z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
        ids = sorted(g["cluster"].unique())
        distinct = len({tuple(r) for r in z.round(12)})
        assert ids == list(range(len(ids))), ids
        assert len(ids) <= min(k, distinct)
        means = np.array([z[g["cluster"].to_numpy() == c].mean(axis=0) for c in ids])
        d = np.sqrt(((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2))
        own = d[np.arange(len(z)), g["cluster"].to_numpy()]
        assert np.all(own <= d.min(axis=1) + tol)


@pytest.mark.parametrize("job,features", [
    (C.segment_by_price_rating, ["discounted_price", "rating"]),
    (C.segment_by_rating_count, ["rating", "rating_count"]),
    (C.segment_by_discount, ["discount_percentage"]),
])
def test_segmentations_reach_a_fixed_point(spark, job, features):
    check_laws(job(spark, tables("sf0.001")).toPandas(), features)


def test_cluster_table_fails_on_gaps_when_asked(spark):
    with pytest.raises(ValueError, match="rating"):
        C.cluster_table(spark, tables("sf0.001"), on_invalid="fail").collect()


def test_planted_blobs_are_recovered(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0.0, 0.0], [10.0, 10.0], [-10.0, 10.0]])
    pts = np.vstack([c + rng.normal(0, 0.5, size=(40, 2)) for c in centres])
    rows = [(i, float(a), float(b), i // 40) for i, (a, b) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, a double, b double, truth int")
    out = kmeans(df, ["a", "b"], ["id"]).assignments.toPandas()
    pairs = set(zip(out["truth"], out["cluster"]))
    assert len(pairs) == 3 and len({p[1] for p in pairs}) == 3


def test_fewer_distinct_vectors_than_k(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 7.0), (4, None)], "id long, x double").where("x is not null")
    out = kmeans(df, ["x"], ["id"]).assignments.toPandas()
    assert sorted(out["cluster"].unique()) == [0, 1]
    one = kmeans(spark.createDataFrame([(1, 3.0)], "id long, x double"), ["x"], ["id"]).assignments.collect()
    assert [(r.cluster, r.distance) for r in one] == [(0, 0.0)]


def test_grouped_fit_keeps_groups_apart(spark):
    rows = [(i, "hot" if i % 3 else "cold", float(i % 7), float((i * 5) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, a double, b double")
    out = kmeans(df, ["a", "b"], ["id"], group_cols=["g"]).assignments.toPandas()
    check_laws(out, ["a", "b"], group="g")


def test_training_profile_matches_its_rows(spark):
    prof = C.train_snapshot_segments(spark, tables("sf0.001")).toPandas()
    from shopseg.plans.log_jobs import prepared_features
    n = prepared_features(spark, tables("sf0.001")).count()
    assert prof["n_rows"].sum() == n
    assert sorted(prof["cluster"]) == list(range(len(prof)))


def test_training_goes_on_until_settled(spark):
    # On an evenly filled line the borders between clusters creep for many rounds.
    rows = spark.range(3000).selectExpr("id", "pow(id / 3000, 4) AS x")
    profile, fit = train_segments(rows, ["id"], ["x"], k=7, seed=1)
    assert fit.converged and fit.rounds > 20
    out = fit.assignments.toPandas()
    check_laws(out, ["x"], k=7)
    z = (out["x"] - out["x"].mean()) / out["x"].std()
    for r in profile.collect():
        mine = out["cluster"] == r.cluster
        assert abs(z[mine].mean() - r.centre[0]) < 1e-3 and r.n_rows == mine.sum()
        assert abs(out["x"][mine].mean() - r.avg_x) < 1e-9


def test_passes_to_seed_do_not_grow_with_the_number_of_centres(spark, monkeypatch):
    rng = np.random.default_rng(3)
    spots = rng.permutation(100)[:20]
    rows = spark.createDataFrame([(i, float(spots[i % 20] // 10), float(spots[i % 20] % 10), i % 20) for i in range(600)],
                                 "id long, a double, b double, truth int")
    passes, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: passes.append(1) or collect(df))
    counts = {}
    for k in (5, 20):
        vectors = rows.withColumn("_z", F.array("a", "b")).withColumn("_g", F.struct(F.lit(0)))
        passes.clear()
        centres = _seed_in_parallel(vectors, k, 42, ["id"])
        counts[k] = len(passes)
        assert len({tuple(c) for _, c in centres}) == k
    assert counts[5] == counts[20]
    monkeypatch.undo()
    out = kmeans(rows, ["a", "b"], ["id"], k=20).assignments.toPandas()
    assert len(set(zip(out["truth"], out["cluster"], strict=True))) == 20


def test_one_failing_snapshot_leaves_the_others_trained(spark, tmp_path):
    log = spark.read.parquet(tables("sf0.001") + "/listing_records.parquet")
    empty = log.withColumn("rating", F.lit(None).cast("double"))
    (tmp_path / "models" / "taken").mkdir(parents=True)  # a model is only replaced when asked
    profiles, status = C.train_snapshots({"good": log, "empty": empty, "taken": log, "fine": log}, str(tmp_path))
    assert {r.snapshot for r in profiles.collect()} == {"good", "fine"}
    assert {name: state.split(":")[0] for name, state in status.items()} == {
        "good": "trained", "fine": "trained", "empty": "failed", "taken": "failed"}
    assert spark.read.parquet(f"{tmp_path}/status").count() == 4
    assert len(load_models(spark.read.parquet(f"{tmp_path}/models/fine"))["fine"].centres) == 3


def test_centres_of_a_grouped_fit_count_its_rows(spark):
    rows = [(i, f"g{i % 4}", float((i * 7) % 13), float((i * 3) % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, g string, a double, b double")
    fit = kmeans(df, ["a", "b"], ["id"], group_cols=["g"])
    out = fit.assignments.toPandas()
    check_laws(out, ["a", "b"], group="g")
    cents = fit.centres.toPandas()
    assert cents.groupby("g")["n_rows"].sum().to_dict() == out.groupby("g").size().to_dict()
