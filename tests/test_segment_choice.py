"""Choosing a segment count, Spark ML models, and the whole flow from an export to models."""

import numpy as np
from pyspark.ml import PipelineModel

from shopseg.plans import clustering_jobs as C
from shopseg.plans.export_jobs import backfill_log_from_export
from shopseg.plans.log_jobs import prepared_features, standardize_features
from tests.conftest import tables


def silhouette(z, labels):
    """From all pairs of rows."""
    d = ((z[:, None] - z[None]) ** 2).sum(axis=2)
    out = []
    for i, own in enumerate(labels):
        same = labels == own
        if same.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) - {own})
        out.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(out)


def test_segment_counts_are_scored_as_over_all_pairs(spark):
    z = standardize_features(spark, tables("sf0.001")).drop("arrival_seq").toPandas().to_numpy()
    got = C.choose_segment_count(spark, tables("sf0.001")).toPandas()
    assert got["k"].tolist() == list(range(2, 9)) and (got["n_rows"] == len(z)).all()
    assert (np.diff(got["cost"]) <= 1e-9).all()
    for row in got.itertuples():
        centres = np.array([list(c) for c in row.centres])
        gaps = ((z[:, None] - centres[None]) ** 2).sum(axis=2)
        labels = gaps.argmin(axis=1)
        assert np.isclose(gaps.min(axis=1).sum(), row.cost)
        assert np.isclose(silhouette(z, labels), row.silhouette, atol=1e-4)
        assert all(np.allclose(z[labels == i].mean(axis=0), c, atol=1e-3) for i, c in enumerate(centres))
    assert got.loc[got["best"], "k"].tolist() == [got.loc[got["silhouette"].idxmax(), "k"]]


def test_ml_model_puts_every_listing_in_its_nearest_segment(spark, tmp_path):
    path = str(tmp_path / "model")
    got = C.train_with_spark_ml(spark, tables("sf0.001"), path=path).toPandas().set_index("arrival_seq")["cluster"]
    log = spark.read.parquet(tables("sf0.001") + "/listing_records.parquet")
    assert len(got) == log.count() and got.notna().all()
    assert len(PipelineModel.load(path).stages) == 4
    x = prepared_features(spark, tables("sf0.001")).toPandas().set_index("arrival_seq")[C.FEATURES]
    z = (x - x.mean()) / x.std()
    means = z.groupby(got.loc[z.index]).mean()
    d = np.sqrt(((z.to_numpy()[:, None] - means.to_numpy()[None]) ** 2).sum(axis=2))
    own = d[np.arange(len(z)), means.index.get_indexer(got.loc[z.index])]
    assert (own <= d.min(axis=1) + 1e-3).all()


def test_export_runs_through_to_models(spark, tmp_path):
    got = C.run_export_to_models(spark, tables("sf0.001"), str(tmp_path / "run")).toPandas()
    n = spark.read.parquet(tables("sf0.001") + "/listing_export.parquet").count()
    third = -(-n // 3)
    sizes = got.groupby("snapshot")["snapshot_rows"].first().to_dict()
    assert sizes == {"small": third, "medium": min(2 * third, n), "full": n}
    assert (got.groupby("snapshot")["n_rows"].sum() <= got.groupby("snapshot")["snapshot_rows"].first()).all()
    assert spark.read.parquet(str(tmp_path / "run/models/full")).count() == (got["snapshot"] == "full").sum()


def test_sampled_fit_assigns_every_listing(spark):
    got = C.fit_kmeans_on_sample(spark, tables("sf0.001")).toPandas()
    assert len(got) == spark.read.parquet(tables("sf0.001") + "/listing_records.parquet").count()
    assert got["cluster"].notna().all()


def test_second_backfill_appends_nothing(spark, tmp_path):
    for _ in range(2):
        rows = backfill_log_from_export(spark, tables("sf0.001"), folder=str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log/log")).count() == rows.count()
    assert spark.read.parquet(str(tmp_path / "log/claims")).count() == 1
