"""Exports are added to the log once each, and number on from each other and from the stream. Messages are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F
from shopseg.plans.export_jobs import backfill_log_from_export
from shopseg.sources.log import claim_numbers
from shopseg.streaming.ingest import IngestPaths, read_log
from tests.conftest import tables

WHEN = dt.datetime(2026, 3, 29, 10)


def test_an_export_is_numbered_after_the_log_and_loaded_once(spark, tmp_path):
    folder = str(tmp_path)
    rows = backfill_log_from_export(spark, tables("sf0.001"), WHEN, folder).collect()
    log = spark.read.parquet(os.path.join(tables("sf0.001"), "listing_records.parquet"))
    top = log.agg(F.max("arrival_seq")).first()[0]
    export = spark.read.parquet(os.path.join(tables("sf0.001"), "listing_export.parquet")).orderBy("row_no").collect()
    assert sorted((r.row_no, r.seq) for r in rows) == [(r.row_no, top + i + 1) for i, r in enumerate(export)]
    assert {r.timestamp for r in rows} == {WHEN}
    again = backfill_log_from_export(spark, tables("sf0.001"), dt.datetime(2027, 1, 1), folder).collect()
    assert sorted(again, key=str) == sorted(rows, key=str)
    assert read_log(spark, IngestPaths.under(folder)).count() == len(export)


def test_a_claim_made_again_gives_the_same_numbers(spark, tmp_path):
    path = str(tmp_path / "claims")
    assert [claim_numbers(spark, path, c, 5, after=2) for c in ("a", "b", "a", "c")] == [2, 7, 2, 12]
