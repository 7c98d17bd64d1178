"""Streams that remember earlier batches: repeated reads, late messages, restarts and live totals. All messages are made up."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from shopseg.functions.times import utc_hour
from shopseg.plans import topic_jobs
from shopseg.schema import ENVELOPE_SCHEMA
from shopseg.sources.models import SavedModel
from shopseg.sources.topic import envelope_file_stream
from shopseg.streaming.counts import LiveProgress, RunningCounts, distinct_stream
from shopseg.streaming.ingest import IngestPaths, read_log, read_quarantine
from shopseg.streaming.segments import SEGMENT_SCHEMA, SegmentUpkeep, run_segment_upkeep
from shopseg.streaming.upsert import read_products

START = dt.datetime(2026, 3, 1, 10)


def listing(product, price=900.0, rating=2.0):
    return f'{{"product_id": "{product}", "discounted_price": {price}, "rating": {rating}}}'.encode()


def add(spark, folder, *messages):
    """A file of messages given as offset, minute and value; the next batch reads it."""
    rows = [(b"k", value, "t", 0, offset, START + dt.timedelta(minutes=minute)) for offset, minute, value in messages]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "topic_messages.parquet"))


def test_a_message_read_again_in_a_later_batch_adds_no_row(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, source, (0, 0, listing("a")), (1, 1, listing("b")), (1, 1, listing("b")))
    assert topic_jobs.stream_label_listings(spark, source, folder=out).count() == 2
    add(spark, source, (1, 1, listing("b")), (2, 2, listing("b")), (3, 2, b"{bad"))
    got = topic_jobs.stream_label_listings(spark, source, folder=out).orderBy("offset").collect()
    assert [(r.offset, r.product_id, r.price_rating) for r in got] == [
        (0, "a", "High Price, Low Rating"), (1, "b", "High Price, Low Rating"), (2, "b", "High Price, Low Rating")]


def test_windows_are_updated_by_late_messages_and_kept_over_restarts(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def windows():
        return {(r.window_start - START).seconds // 60: tuple(r)[2:] for r in
                topic_jobs.batch_by_time(spark, source, folder=out).collect()}

    add(spark, source, (0, 1, listing("a")), (1, 9, b"{bad"), (2, 25, listing("a")))
    first = {0: (2, 1, 1, 1), 20: (1, 1, 0, 1)}
    assert windows() == first
    assert windows() == first  # a restart with nothing new
    add(spark, source, (2, 25, listing("a")), (3, 2, listing("a")), (4, 3, listing("b")))
    assert windows() == {0: (4, 3, 1, 2), 20: (1, 1, 0, 1)}


def test_labels_by_hour_count_products_once(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, source, (0, 0, listing("a")), (1, 59, listing("a")), (2, 61, listing("a", 100.0, 4.5)))
    topic_jobs.hourly_label_mix(spark, source, folder=out)
    add(spark, source, (3, 5, listing("b")), (0, 0, listing("a")))
    got = topic_jobs.hourly_label_mix(spark, source, folder=out).orderBy("hour_start").collect()
    assert [tuple(r)[1:] for r in got] == [("High Price, Low Rating", 3, 2), ("Low Price, High Rating", 1, 1)]


def test_totals_are_readable_while_the_stream_runs(spark, tmp_path):
    source, live = str(tmp_path / "in"), LiveProgress()
    add(spark, source, (0, 0, listing("a")), (1, 61, b"{bad"))
    stream = distinct_stream(envelope_file_stream(spark, os.path.join(source, "topic_messages.parquet")))
    counts = RunningCounts(stream, {"hour": utc_hour("broker_ts")}, {"accepted": F.count_if("accepted")}, str(tmp_path / "out"))

    def wait_for(messages):
        for _ in range(600):
            if live.messages >= messages:
                return
            time.sleep(0.1)

    spark.streams.addListener(live)
    query = counts.start(processingTime="0 seconds")
    try:
        wait_for(2)
        assert query.isActive and (live.messages, live.accepted) == (2, 1)
        add(spark, source, (2, 30, listing("b")), (0, 0, listing("a")))
        wait_for(3)
        assert query.isActive and (live.messages, live.accepted) == (3, 2)
    finally:
        query.stop()
        spark.streams.removeListener(live)
    assert {r.hour.hour: r.accepted for r in counts.read().collect()} == {10: 2, 11: 0}
    assert sum(r.accepted for r in counts.read().collect()) == live.accepted


def test_old_ids_are_forgotten_when_asked(spark, tmp_path):
    source = str(tmp_path / "in")
    add(spark, source, (0, 0, listing("a")), (0, 0, listing("a")))
    stream = distinct_stream(envelope_file_stream(spark, os.path.join(source, "topic_messages.parquet")), "7 days")
    counts = RunningCounts(stream, {"product_id": F.col("product_id")}, {"n": F.count("*")}, str(tmp_path / "out"))
    counts.start().awaitTermination()
    assert [tuple(r) for r in counts.read().collect()] == [("a", 1)]


def test_segments_remember_where_a_product_came_from(spark, tmp_path):
    model = SavedModel("m", ["discounted_price"], [0.0], [1.0], [(0, [100.0]), (1, [500.0]), (2, [900.0])])
    batches = [[(0, 0, listing("a", 100)), (1, 1, listing("b", 500)), (2, 2, listing("a", 100))],
               [(3, 3, listing("a", 900)), (4, 4, listing("b", 500)), (2, 2, listing("a", 100)), (5, 5, b'{"product_id": "c"}')],
               [(6, 6, listing("a", 900)), (7, 7, listing("b", 100)), (8, 8, listing("b", 500)), (9, 9, listing("a", 900))]]
    want = [("a", 10, 2, 4, 0, 1), ("b", 9, 1, 9, 0, 2)]
    for name, parts in (("split", batches), ("whole", [sum(batches, [])])):
        source, out = str(tmp_path / name), str(tmp_path / f"{name}-out")
        for part in [*parts, []]:
            if part:
                add(spark, source, *part)
            stream = envelope_file_stream(spark, os.path.join(source, "topic_messages.parquet"))
            table = run_segment_upkeep(stream, out, model)
        assert [tuple(r) for r in table.orderBy("product_id").collect()] == want
    upkeep = SegmentUpkeep(str(tmp_path / "split-out"), model)
    last = spark.createDataFrame([(b"k", v, "t", 0, o, START + dt.timedelta(minutes=m)) for o, m, v in batches[2]], ENVELOPE_SCHEMA)
    upkeep(last, 2)  # the last batch once more, as after a failure
    assert [tuple(r)[:6] for r in read_products(spark, upkeep.table, schema=SEGMENT_SCHEMA).orderBy("product_id").collect()] == want


def test_numbers_sent_as_text_are_repaired_once(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, source, (0, 0, listing("a")), (1, 1, '{"product_id": "b", "discounted_price": "₹1,099", "rating": 4}'.encode()),
        (2, 2, b'{"product_id": "c", "rating_count": "24,269", "rating": true}'), (3, 3, b"{bad"),
        (4, 4, b'{"product_id": "d", "rating_count": "24,269", "discount_percentage": "64%", "actual_price": ""}'))
    first = topic_jobs.replay_quarantined_messages(spark, source, folder=out).orderBy("offset").collect()
    assert [(r.offset, r.repaired, r.seq, r.product_id) for r in first] == [
        (1, True, 2, "b"), (2, False, None, None), (3, False, None, None), (4, True, 3, "d")]
    assert (first[0].discounted_price, first[0].rating, first[0].actual_price) == (1099.0, 4.0, None)
    assert (first[3].rating_count, first[3].discount_percentage, first[3].actual_price) == (24269, 64.0, 0.0)
    add(spark, source, (5, 5, listing("e")), (1, 1, listing("b")))
    assert topic_jobs.replay_quarantined_messages(spark, source, folder=out).orderBy("offset").collect() == first
    paths = IngestPaths.under(out)
    assert [(r.seq, r.offset) for r in read_log(spark, paths).orderBy("seq").collect()] == [(1, 0), (2, 1), (3, 4), (4, 5)]
    assert {r.offset for r in read_quarantine(spark, paths).collect()} == {2, 3}
