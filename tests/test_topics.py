"""Ingest holds on any topic, and reports do not depend on clocks. All messages are made up for the tests."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopseg.functions.messages import with_decoded
from shopseg.plans import clustering_jobs, export_jobs, topic_jobs
from shopseg.schema import ENVELOPE_SCHEMA
from shopseg.session import checkpoint_root
from shopseg.sources.models import load_models
from shopseg.sources.snapshots import read_snapshot_csv, write_snapshot_csv
from shopseg.sources.topic import envelope_file_stream
from shopseg.streaming.ingest import IngestPaths, finalize_snapshots, read_log, run_ingest
from tests.conftest import tables

GOOD, BAD = b'{"product_id": "a", "rating": 4.0}', b"{bad"


def write_topic(spark, folder, values, first=0, minutes=None):
    at = minutes or range(first, first + len(values))
    rows = [(b"a", v, "t", 0, first + i, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m))
            for i, (v, m) in enumerate(zip(values, at, strict=True))]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "topic_messages.parquet"))
    return folder


@pytest.mark.parametrize("values", [[], [GOOD, GOOD], [BAD, None], [BAD, GOOD]])
def test_stream_jobs_hold_on_any_topic(spark, tmp_path, values):
    folder, good = write_topic(spark, str(tmp_path), values), values.count(GOOD)
    assert topic_jobs.ingest_listing_topic(spark, folder).count() == good
    assert topic_jobs.upsert_listing_table(spark, folder).count() == min(good, 1)
    assert topic_jobs.stream_label_listings(spark, folder).count() == good
    assert topic_jobs.batch_by_time(spark, folder).agg(F.sum("n_messages")).first()[0] == (len(values) or None)
    snapshots = topic_jobs.stream_milestone_snapshots(spark, folder).groupBy("snapshot").count().collect()
    assert {r[0]: r[1] for r in snapshots} == {0: {}, 1: {"small": 1, "medium": 1, "full": 1},
                                               2: {"small": 1, "medium": 2, "full": 2}}[good]


def test_a_limit_loses_nothing(spark, tmp_path):
    folder = str(tmp_path / "in")
    source, paths = os.path.join(folder, "topic_messages.parquet"), IngestPaths.under(str(tmp_path / "out"))
    cut = []
    for i in range(3):
        write_topic(spark, folder, [GOOD, BAD, GOOD], 3 * i)
        run_ingest(envelope_file_stream(spark, source), paths, limit=3 if i < 2 else None, expected=6,
                   on_snapshot=lambda name, path: cut.append(name))
        if i == 1:
            assert cut == ["small", "medium"]
    assert [r.seq for r in read_log(spark, paths).orderBy("offset").collect()] == [1, 2, 3, 4, 5, 6]
    assert read_log(spark, paths, 3).count() == 3
    assert finalize_snapshots(spark, paths) == {"small": 2, "medium": 4, "full": 6}


def test_ingest_writes_whole_records_only_to_the_log(spark, tmp_path):
    source, paths = str(tmp_path / "topic_messages.parquet"), IngestPaths.under(str(tmp_path / "out"))
    write_topic(spark, str(tmp_path), [GOOD, BAD, GOOD, GOOD])
    write_topic(spark, str(tmp_path), [GOOD, BAD])  # read twice
    ordered = Path(checkpoint_root(spark))
    before = set(ordered.glob("ordered-rows-*"))
    run_ingest(envelope_file_stream(spark, source), paths)
    for folder in set(ordered.glob("ordered-rows-*")) - before:
        assert "product_id" not in spark.read.parquet(str(folder)).columns
    assert [(r.seq, r.offset) for r in read_log(spark, paths).orderBy("seq").collect()] == [(1, 0), (2, 2), (3, 3)]
    assert len(list(Path(paths.log).glob("batch_id=0/*.parquet"))) == 1


def test_late_messages_keep_their_place_in_the_partition(spark, tmp_path):
    folder = write_topic(spark, str(tmp_path), [GOOD] * 4, minutes=[5, 1, 9, 2])
    log = topic_jobs.ingest_listing_topic(spark, folder).orderBy("seq")
    assert [r.offset for r in log.collect()] == [0, 1, 2, 3]


def test_only_whole_json_texts_are_accepted(spark):
    values = {b'{"product_id":"a"} trailing': "not_json", b'{"product_id":"a"},1': "not_json", b'{"product_id":"a"}]': "not_json",
              b' {"product_id":"a","product_id":"b"} ': None, b"[]": "not_object", b"": "not_json"}
    rows = spark.createDataFrame([(bytearray(v),) for v in values], "value binary")
    got = {bytes(r.value): r.reason for r in with_decoded(rows).collect()}
    assert got == values


def test_values_are_parsed_once(spark):
    plan = topic_jobs.quarantine_malformed_messages(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("try_parse_json") + plan.count("parseJson") <= 2


def test_texts_like_the_null_mark_survive_csv(spark, tmp_path):
    rows = spark.createDataFrame([("\\N", 1), ("\\\\N", 2), (None, 3), ("", 4), ("a\\b", 5)], "s string, i int")
    write_snapshot_csv(rows, str(tmp_path / "csv"))
    assert sorted(read_snapshot_csv(spark, str(tmp_path / "csv"), rows.schema).collect(), key=lambda r: r.i) == rows.collect()


def test_published_export_is_ingested_again(spark, tmp_path):
    folder = str(tmp_path)
    sent = export_jobs.publish_listing_export(spark, tables("sf0.001"), dt.datetime(2026, 3, 1, 10),
                                              f"{folder}/topic_messages.parquet")
    got = topic_jobs.ingest_listing_topic(spark, folder)
    assert got.count() == sent.count()
    clean = export_jobs.clean_listings(spark, tables("sf0.001"))
    assert got.select("product_id", "rating").exceptAll(clean.select("product_id", "rating")).isEmpty()


def test_milestones_are_trained_and_saved(spark, tmp_path):
    profile = clustering_jobs.train_on_milestones(spark, tables("sf0.001"), folder=str(tmp_path))
    assert {r.snapshot for r in profile.collect()} == {"small", "medium", "full"}
    model = load_models(spark.read.parquet(f"{tmp_path}/models/full"))["full"]
    assert 1 <= len(model.centres) <= 3
