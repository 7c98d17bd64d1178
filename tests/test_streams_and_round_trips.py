"""Streams equal the batch result however split and restarted; CSV and JSON round trips lose nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shopseg.functions.messages import with_decoded
from shopseg.operators.messages import accepted_in_arrival_order, decode_messages, distinct_messages
from shopseg.plans.export_jobs import encode_records
from shopseg.schema import RECORD_FIELDS, RECORD_SCHEMA
from shopseg.sources.snapshots import read_snapshot_csv, write_snapshot_csv
from shopseg.sources.topic import envelope_file_stream
from shopseg.streaming.ingest import IngestPaths, read_log, run_ingest
from tests.conftest import tables


def _write_chunks(spark, ordered, schema, folder, parts, step):
    for i in parts:
        chunk = ordered[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_ingest_stream_equals_batch_across_batches_and_restart(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    src = os.path.join(root, "src")
    msgs = spark.read.parquet(os.path.join(tables("sf0.001"), "topic_messages.parquet"))
    ordered = msgs.orderBy("timestamp", "partition", "offset").collect()
    step = (len(ordered) + 3) // 4
    paths = IngestPaths.under(os.path.join(root, "out"))

    def run():
        run_ingest(envelope_file_stream(spark, os.path.join(src, "*", "*.parquet")), paths)

    _write_chunks(spark, ordered, msgs.schema, src, [0, 1], step)
    run()
    run()  # a restart with nothing new changes nothing
    _write_chunks(spark, ordered, msgs.schema, src, [2, 3], step)
    run()
    log = read_log(spark, paths)
    assert log.select("batch_id").distinct().count() >= 2
    got = log.select("partition", "offset", "seq", "product_id").collect()
    want = accepted_in_arrival_order(decode_messages(distinct_messages(msgs))).select(
        "partition", "offset", "seq", "product_id").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_snapshot_csv_round_trip_keeps_every_value(spark):
    # Made-up records with quotes, commas, line breaks, spaces, NaN and nulls.
    rows = [("P1", 'TV 32" wide, black, slim', " lead and trail ", 1099.0, float("nan"), None, 4.2, 24269,
             "line1\nline2", "nan", "", "a,b", "t", "c", "i", "l", dt.datetime(2026, 3, 1, 12, 0, 0, 123456)),
            ("P2", "₹ और", "x|y", None, 1.0, 0.0, None, None, "q\"q", "u", "n", "r", "t", "c", "i", "l",
             dt.datetime(2026, 3, 2, 0, 0, 0, 1))]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "snap")
    assert write_snapshot_csv(df, path)
    back = read_snapshot_csv(spark, path).collect()

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back), key=str) == sorted(map(norm, df.collect()), key=str)
    assert not write_snapshot_csv(df.where(F.lit(False)), path)


def test_encoded_records_decode_back(spark):
    log = spark.read.parquet(os.path.join(tables("sf0.001"), "listing_records.parquet"))
    enc = encode_records(log).select("arrival_seq", "value")
    dec = with_decoded(enc).where("accepted").select("arrival_seq", *RECORD_FIELDS)
    nan_as_null = log.select("arrival_seq", *[
        F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("discounted_price", "actual_price", "discount_percentage",
                                                        "rating") else F.col(c) for c in RECORD_FIELDS])
    assert dec.count() == log.count()
    assert dec.exceptAll(nan_as_null).count() == 0
