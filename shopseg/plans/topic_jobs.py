"""Jobs over the listing topic: decoding, quarantine, copies, streaming ingest and per-message reports."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.functions.labels import discount_label, price_rating_label, rating_count_label
from shopseg.functions.messages import LOCAL_TIMESTAMP_PATTERN, NUMBER_PARSERS, utf8_text
from shopseg.functions.times import utc_day, utc_hour
from shopseg.operators import messages as M
from shopseg.operators.scoring import score_one_model
from shopseg.operators.sequencing import SNAPSHOT_NAMES
from shopseg.plans import sqltext as S
from shopseg.schema import DOUBLE_FIELDS, RECORD_FIELDS, TEXT_FIELDS, TRAINING_FEATURES
from shopseg.session import scratch_path
from shopseg.sources.models import read_models
from shopseg.sources.tables import TOPIC_MESSAGES, read_table, read_written, table_path
from shopseg.sources.topic import envelope_file_stream
from shopseg.streaming.counts import RunningCounts, distinct_stream, start_rows
from shopseg.streaming.ingest import (QUARANTINE_SCHEMA, IngestPaths, finalize_snapshots, read_log, read_replayed,
                                      replay_quarantine, run_ingest)
from shopseg.streaming.segments import run_segment_upkeep


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC_MESSAGES)


def decoded_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.distinct_messages(M.decode_messages(topic(spark, tables_dir)).drop("value"))


def decode_listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message with ``accepted`` and its typed record (all null when rejected)."""
    return decoded_topic(spark, tables_dir).select("partition", "offset", "accepted", *RECORD_FIELDS)


def _ok_sql(f: str) -> str:
    t = f"json_type(txt, '$.{f}')"
    absent = f"({t} IS NULL OR {t} = 'NULL')"
    if f in TEXT_FIELDS:
        return f"({absent} OR {t} = 'VARCHAR')"
    if f in DOUBLE_FIELDS:
        return f"({absent} OR {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))"
    if f == "rating_count":
        return (f"({absent} OR {t} = 'BIGINT' OR ({t} = 'UBIGINT' AND "
                f"TRY_CAST(json_extract_string(txt, '$.{f}') AS BIGINT) IS NOT NULL))")
    ts = f"json_extract_string(txt, '$.timestamp')"
    return (f"({absent} OR ({t} = 'VARCHAR' AND regexp_matches({ts}, {S.q(LOCAL_TIMESTAMP_PATTERN)}) "
            f"AND TRY_CAST({ts} AS TIMESTAMP) IS NOT NULL))")


def _value_sql(f: str) -> str:
    if f in TEXT_FIELDS:
        return f"json_extract_string(txt, '$.{f}')"
    if f in DOUBLE_FIELDS:
        return f"CAST(json_extract(txt, '$.{f}') AS DOUBLE)"
    if f == "rating_count":
        return f"CAST(json_extract(txt, '$.{f}') AS BIGINT)"
    return "CAST(json_extract_string(txt, '$.timestamp') AS TIMESTAMP)"


_DECODED_CTE = (
    "m AS (SELECT DISTINCT ON (topic, partition, \"offset\") * FROM topic_messages), "
    "t AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM m), "
    "c AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'not_utf8' "
    "WHEN NOT json_valid(txt) THEN 'not_json' WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' "
    "WHEN NOT (" + " AND ".join(_ok_sql(f) for f in RECORD_FIELDS) + ") THEN 'wrong_type' END AS reason FROM t), "
    "dec AS (SELECT topic, partition, \"offset\", key, value, timestamp AS broker_ts, reason, reason IS NULL AS accepted, "
    + ", ".join(f"CASE WHEN reason IS NULL THEN {_value_sql(f)} END AS {f}" for f in RECORD_FIELDS) + " FROM c)")
DECODE_LISTING_MESSAGES_SQL = (f"WITH {_DECODED_CTE} SELECT partition, \"offset\", accepted, "
                               + ", ".join(RECORD_FIELDS) + " FROM dec")


def quarantine_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message that cannot be decoded, with key text, broker time and the first failing reason."""
    return M.quarantine(decoded_topic(spark, tables_dir))


QUARANTINE_MALFORMED_MESSAGES_SQL = (
    f"WITH {_DECODED_CTE} SELECT partition, \"offset\", try(decode(key)) AS key, broker_ts AS timestamp, reason "
    "FROM dec WHERE NOT accepted")


def dedupe_listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of byte-identical (partition, key, value) messages: first offset, copies, last offset."""
    groups = M.collapse_copies(topic(spark, tables_dir))
    return groups.select("partition", "offset", utf8_text("key").alias("key"), "copies", "last_offset")


DEDUPE_LISTING_MESSAGES_SQL = (
    "WITH g AS (SELECT partition, min(\"offset\") AS first_offset, any_value(key) AS k, count(*) AS copies, "
    "max(\"offset\") AS last_offset FROM topic_messages GROUP BY partition, key, value) "
    "SELECT partition, first_offset AS \"offset\", try(decode(k)) AS key, copies, last_offset FROM g")


def _accepted_sql() -> str:
    return ("arr AS (SELECT *, max(broker_ts) OVER (PARTITION BY topic, partition ORDER BY \"offset\") AS arrival "
            "FROM dec), acc AS (SELECT *, row_number() OVER (ORDER BY arrival, partition, \"offset\") AS seq "
            "FROM arr WHERE accepted)")


# --- streaming ---------------------------------------------------------------------------------------------

def stream_topic_into_log(spark: SparkSession, tables_dir: str, limit: int | None = None,
                          expected: int | None = None, folder: str | None = None, on_snapshot=None) -> IngestPaths:
    """Run the ingest stream over the stored topic until it has consumed everything; returns its tables."""
    paths = IngestPaths.under(folder or scratch_path(spark, "ingest"))
    source = envelope_file_stream(spark, table_path(tables_dir, TOPIC_MESSAGES))
    run_ingest(source, paths, limit=limit, expected=expected, on_snapshot=on_snapshot)
    return paths


def ingest_listing_topic(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Stream the topic into the durable arrival log; accepted records numbered by arrival, rejects quarantined."""
    paths = stream_topic_into_log(spark, tables_dir, limit=n)
    return read_log(spark, paths, n).select("partition", "offset", "seq", *RECORD_FIELDS)


INGEST_LISTING_TOPIC_SQL = (f"WITH {_DECODED_CTE}, {_accepted_sql()} SELECT partition, \"offset\", seq, "
                            + ", ".join(RECORD_FIELDS) + " FROM acc")


def upsert_listing_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Current state per product: merge the streamed records so each product holds its latest one."""
    from shopseg.streaming.upsert import run_upsert
    folder = folder or scratch_path(spark, "products")
    table = run_upsert(envelope_file_stream(spark, table_path(tables_dir, TOPIC_MESSAGES)), folder)
    return table.select("product_id", "seq", *[c for c in RECORD_FIELDS if c != "product_id"])


UPSERT_LISTING_TABLE_SQL = (
    f"WITH {_DECODED_CTE}, {_accepted_sql()}, r AS (SELECT *, row_number() OVER (PARTITION BY product_id "
    "ORDER BY seq DESC) AS rk FROM acc WHERE product_id IS NOT NULL) SELECT product_id, seq, "
    + ", ".join(c for c in RECORD_FIELDS if c != "product_id") + " FROM r WHERE rk = 1")


def maintain_product_segments(spark: SparkSession, tables_dir: str, model: str = "full", folder: str | None = None) -> DataFrame:
    """Every product's current segment, the one before it and since when, kept up to date as the stream delivers.

    With a ``folder`` of an earlier run the stream goes on from there.
    """
    source = envelope_file_stream(spark, table_path(tables_dir, TOPIC_MESSAGES))
    return run_segment_upkeep(source, folder or scratch_path(spark, "segment-upkeep"), read_models(spark, tables_dir, model)[model])


def _segments_sql() -> str:
    z = " + ".join(
        f"power(CASE WHEN mc.scaler_std[{i + 1}] = 0 THEN 0 ELSE (CAST(a.{c} AS DOUBLE) - mc.scaler_mean[{i + 1}]) "
        f"/ mc.scaler_std[{i + 1}] END - mc.centre[{i + 1}], 2)" for i, c in enumerate(TRAINING_FEATURES))
    ok = " AND ".join(f"NOT {S.absent(f'a.{c}')}" for c in TRAINING_FEATURES)
    return (f"WITH {_DECODED_CTE}, {_accepted_sql()}, near AS (SELECT a.product_id, a.seq, arg_min(mc.cluster, ({z}, mc.cluster)) "
            f"AS cluster FROM acc a, model_centres mc WHERE mc.model_name = 'full' AND a.product_id IS NOT NULL AND {ok} "
            "GROUP BY 1, 2), steps AS (SELECT *, lag(cluster) OVER (PARTITION BY product_id ORDER BY seq) AS before FROM near), "
            "runs AS (SELECT *, before IS DISTINCT FROM cluster AS starts FROM steps) "
            "SELECT product_id, max(seq) AS seq, arg_max(cluster, seq) AS cluster, max(seq) FILTER (WHERE starts) AS since_seq, "
            "arg_max_null(before, seq) FILTER (WHERE starts) AS previous_cluster, "
            "count(*) FILTER (WHERE before <> cluster) AS moves FROM runs GROUP BY product_id")


MAINTAIN_PRODUCT_SEGMENTS_SQL = _segments_sql()


def replay_quarantined_messages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Repairs quarantined messages whose numbers were sent as text and adds them to the log.

    Returns every message that the ingest put in quarantine, with its record and ``seq`` if it is in the log now.
    With a ``folder`` of an earlier run the ingest goes on from there.
    """
    paths = stream_topic_into_log(spark, tables_dir, folder=folder)
    replay_quarantine(topic(spark, tables_dir), paths)
    rejected = read_written(spark, paths.quarantine, QUARANTINE_SCHEMA).select(*M.MESSAGE_ID, "reason")
    added = read_replayed(spark, paths).select(*M.MESSAGE_ID, "seq", *RECORD_FIELDS)
    return rejected.join(added, M.MESSAGE_ID, "left").select(
        "partition", "offset", "reason", F.col("seq").isNotNull().alias("repaired"), "seq", *RECORD_FIELDS)


def _replayed_sql() -> str:
    parse = {"rating": S.rating, "rating_count": S.count, "discount_percentage": S.percent}

    def text(f: str) -> str:
        return f"json_extract_string(txt, '$.{f}')"

    ok = " AND ".join(f"(json_type(txt, '$.{f}') = 'VARCHAR' OR {_ok_sql(f)})" if f in NUMBER_PARSERS else _ok_sql(f)
                      for f in RECORD_FIELDS)
    fields = ", ".join(f"CASE WHEN json_type(txt, '$.{f}') = 'VARCHAR' THEN {parse.get(f, S.price)(text(f))} "
                       f"ELSE {_value_sql(f)} END AS {f}" if f in NUMBER_PARSERS else f"{_value_sql(f)} AS {f}" for f in RECORD_FIELDS)
    return (f"WITH {_DECODED_CTE}, arr AS (SELECT c.*, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY \"offset\") "
            f"AS arrival FROM c), fixed AS (SELECT topic, partition, \"offset\", (SELECT count(*) FROM dec WHERE accepted) + "
            f"row_number() OVER (ORDER BY arrival, partition, \"offset\") AS seq, {fields.replace('CAST(json_extract(', 'TRY_CAST(json_extract(')} "
            f"FROM arr WHERE reason = 'wrong_type' AND {ok}) SELECT d.partition, d.\"offset\", d.reason, seq IS NOT NULL AS repaired, seq, "
            + ", ".join(f"fixed.{f}" for f in RECORD_FIELDS)
            + " FROM dec d LEFT JOIN fixed USING (topic, partition, \"offset\") WHERE NOT d.accepted")


REPLAY_QUARANTINED_MESSAGES_SQL = _replayed_sql()


def _written_by_stream(spark: SparkSession, tables_dir: str, label: str, result, folder: str | None = None) -> DataFrame:
    """What ``result`` makes of each accepted message, appended to a table once, whichever batches read the message."""
    folder = folder or scratch_path(spark, label)
    rows = result(distinct_stream(envelope_file_stream(spark, table_path(tables_dir, TOPIC_MESSAGES))).where("accepted"))
    start_rows(rows, folder).awaitTermination()
    return read_written(spark, f"{folder}/table", rows.schema)


def stream_label_listings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The three threshold labels of each accepted message, as the stream delivers it.

    With a ``folder`` of an earlier run the stream goes on from there.
    """
    return _written_by_stream(spark, tables_dir, "labels", lambda accepted: accepted.select(
        "partition", "offset", "product_id",
        price_rating_label("discounted_price", "rating").alias("price_rating"),
        rating_count_label("rating", "rating_count").alias("rating_count_label"),
        discount_label("discount_percentage").alias("discount_label")), folder)


STREAM_LABEL_LISTINGS_SQL = (
    f"WITH {_DECODED_CTE} SELECT partition, \"offset\", product_id, "
    f"{S.price_rating('discounted_price', 'rating')} AS price_rating, "
    f"{S.rating_count('rating', 'rating_count')} AS rating_count_label, "
    f"{S.discount('discount_percentage')} AS discount_label FROM dec WHERE accepted")


def stream_score_saved_model(spark: SparkSession, tables_dir: str, model: str = "full",
                             folder: str | None = None) -> DataFrame:
    """Each accepted message's nearest segment of a saved model, as the stream delivers it."""
    m = read_models(spark, tables_dir, model)[model]
    return _written_by_stream(spark, tables_dir, "scores", lambda accepted: score_one_model(
        accepted, m, ["partition", "offset", "product_id"]), folder)


def _stream_score_sql() -> str:
    from shopseg.schema import TRAINING_FEATURES as FT
    z = " + ".join(
        f"power(CASE WHEN mc.scaler_std[{i + 1}] = 0 THEN 0 ELSE (CAST(a.{c} AS DOUBLE) - mc.scaler_mean[{i + 1}]) "
        f"/ mc.scaler_std[{i + 1}] END - mc.centre[{i + 1}], 2)" for i, c in enumerate(FT))
    ok = " AND ".join(f"(a.{c} IS NOT NULL AND NOT isnan(CAST(a.{c} AS DOUBLE)))" for c in FT)
    return (f"WITH {_DECODED_CTE}, a AS (SELECT * FROM dec WHERE accepted), "
            f"d AS (SELECT a.partition, a.\"offset\", a.product_id, mc.cluster, {z} AS d2, {ok} AS ok "
            "FROM a, model_centres mc WHERE mc.model_name = 'full'), "
            "b AS (SELECT *, row_number() OVER (PARTITION BY partition, \"offset\" ORDER BY d2, cluster) AS rk FROM d) "
            "SELECT partition, \"offset\", product_id, CASE WHEN ok THEN cluster END AS cluster, "
            "CASE WHEN ok THEN sqrt(d2) END AS distance FROM b WHERE rk = 1")


STREAM_SCORE_SAVED_MODEL_SQL = _stream_score_sql()


def count_topic(spark: SparkSession, tables_dir: str, keys: dict[str, Column], totals: dict[str, Column], label: str,
                folder: str | None = None, accepted_only: bool = False) -> DataFrame:
    """Totals of the topic's distinct messages by ``keys``, counted as the stream delivers them."""
    messages = distinct_stream(envelope_file_stream(spark, table_path(tables_dir, TOPIC_MESSAGES)))
    counts = RunningCounts(messages.where("accepted") if accepted_only else messages, keys, totals,
                           folder or scratch_path(spark, label))
    counts.start().awaitTermination()
    return counts.read()


def hourly_label_mix(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted messages and distinct products per broker hour (UTC) and price-rating label."""
    keys = {"hour_start": utc_hour("broker_ts"), "price_rating": price_rating_label("discounted_price", "rating"),
            "product_id": F.col("product_id")}
    counts = count_topic(spark, tables_dir, keys, {"n": F.count("*")}, "label-mix", folder, accepted_only=True)
    return counts.groupBy("hour_start", "price_rating").agg(F.sum("n").alias("n_messages"),
                                                            F.count("product_id").alias("n_products"))


HOURLY_LABEL_MIX_SQL = (
    f"WITH {_DECODED_CTE} SELECT date_trunc('hour', broker_ts) AS hour_start, "
    f"{S.price_rating('discounted_price', 'rating')} AS price_rating, count(*) AS n_messages, "
    "count(DISTINCT product_id) AS n_products FROM dec WHERE accepted GROUP BY 1, 2")


def batch_by_time(spark: SparkSession, tables_dir: str, width: str = "10 minutes", folder: str | None = None) -> DataFrame:
    """Messages, accepted, rejected and distinct products per fixed broker-time window.

    With a ``folder`` of an earlier run the stream goes on from there.
    """
    keys = {"window": F.window("broker_ts", width), "product_id": F.col("product_id")}
    totals = {"n": F.count("*"), "ok": F.count_if("accepted")}
    counts = count_topic(spark, tables_dir, keys, totals, "time-windows", folder)
    return counts.groupBy("window.start", "window.end").agg(
        F.sum("n").alias("n_messages"), F.sum("ok").alias("n_accepted"), F.sum(F.col("n") - F.col("ok")).alias("n_rejected"),
        F.count("product_id").alias("n_products")).withColumnsRenamed({"start": "window_start", "end": "window_end"})


BATCH_BY_TIME_SQL = (
    f"WITH {_DECODED_CTE}, w AS (SELECT *, to_timestamp(floor(epoch(broker_ts) / 600) * 600) AS ws FROM dec) "
    "SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS n_messages, "
    "count(*) FILTER (WHERE accepted) AS n_accepted, count(*) FILTER (WHERE NOT accepted) AS n_rejected, "
    "count(DISTINCT product_id) FILTER (WHERE accepted) AS n_products FROM w GROUP BY ws")


def ingest_progress(spark: SparkSession, tables_dir: str, expected: int | None = None,
                    folder: str | None = None) -> DataFrame:
    """Hourly ingest progress: accepted, running total, share of the expected total and time elapsed.

    While the stream runs, a ``streaming.counts.LiveProgress`` listener has the totals so far. The hourly
    table is small, so the running sums are windows over it rather than over messages.
    """
    hourly = count_topic(spark, tables_dir, {"hour_start": utc_hour("broker_ts")}, {
        "accepted": F.count("*"), "_first": F.min("broker_ts"), "_last": F.max("broker_ts")}, "progress", folder, accepted_only=True)
    w = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(F.lit(1))
    out = (hourly.withColumn("cumulative", F.sum("accepted").over(w))
           .withColumn("_start", F.min("_first").over(total))
           .withColumn("_upto", F.max("_last").over(w))
           .withColumn("_expected", F.lit(expected).cast("double") if expected else
                       F.sum("accepted").over(total).cast("double")))
    return out.select("hour_start", "accepted", "cumulative",
                      (F.lit(100.0) * F.col("cumulative") / F.col("_expected")).alias("pct_of_expected"),
                      ((F.unix_micros("_upto") - F.unix_micros("_start")) / 1e6).alias("elapsed_seconds"))


INGEST_PROGRESS_SQL = (
    f"WITH {_DECODED_CTE}, h AS (SELECT date_trunc('hour', broker_ts) AS hour_start, count(*) AS accepted, "
    "min(broker_ts) AS f, max(broker_ts) AS l FROM dec WHERE accepted GROUP BY 1) "
    "SELECT hour_start, accepted, sum(accepted) OVER (ORDER BY hour_start) AS cumulative, "
    "100.0 * sum(accepted) OVER (ORDER BY hour_start) / sum(accepted) OVER () AS pct_of_expected, "
    "(epoch_us(max(l) OVER (ORDER BY hour_start)) - epoch_us(min(f) OVER ())) / 1e6 AS elapsed_seconds FROM h")


def approx_distinct_products(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per UTC day of broker time, plus a whole-input row with a null day (HLL++)."""
    # Copies of a message change no distinct count, so they need not be found.
    acc = M.decode_messages(topic(spark, tables_dir)).where(F.col("accepted")).select(
        utc_day("broker_ts").alias("day"), "product_id")
    return acc.rollup("day").agg(F.approx_count_distinct("product_id", rsd).alias("approx_products")).select(
        "day", F.col("approx_products").cast("bigint"))


def accepted_messages(spark: SparkSession, tables_dir: str) -> int:
    """How many distinct messages of the topic can be decoded."""
    return decoded_topic(spark, tables_dir).where("accepted").count()


def stream_milestone_snapshots(spark: SparkSession, tables_dir: str, expected: int | None = None) -> DataFrame:
    """Cumulative small, medium and full snapshots cut while streaming, rewritten from the final count."""
    expected = expected or accepted_messages(spark, tables_dir)
    paths = stream_topic_into_log(spark, tables_dir, limit=expected, expected=expected)
    cuts = finalize_snapshots(spark, paths, expected)
    parts = [spark.read.parquet(os.path.join(paths.snapshots, name)).select(
        F.lit(name).alias("snapshot"), "seq", "product_id") for name in SNAPSHOT_NAMES if name in cuts]
    if not parts:
        return read_log(spark, paths).select(F.lit(None).cast("string").alias("snapshot"), "seq",
                                             "product_id").where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STREAM_MILESTONE_SNAPSHOTS_SQL = (
    f"WITH {_DECODED_CTE}, {_accepted_sql()}, cut AS (SELECT count(*) AS n, CAST(ceil(count(*) / 3.0) AS BIGINT) AS t "
    "FROM acc), names AS (SELECT * FROM (VALUES ('small'), ('medium'), ('full')) v(snapshot)) "
    "SELECT names.snapshot, seq, product_id FROM acc, cut, names WHERE (names.snapshot = 'small' AND seq <= t) "
    "OR (names.snapshot = 'medium' AND seq <= least(2 * t, n)) OR names.snapshot = 'full'")
