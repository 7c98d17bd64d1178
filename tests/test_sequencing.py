"""Positions follow all order columns, and rows that tie in the first one are dealt to many tasks."""

from pyspark.sql import functions as F

from shopseg.operators.sequencing import assign_positions, positions_and_total, written_in_order


def test_rows_of_one_arrival_time_are_numbered_by_many_tasks(spark):
    rows = spark.range(4000).select(F.lit("2026-03-01").cast("timestamp").alias("arrival"), (F.col("id") % 6).alias("partition"),
                                    F.col("id").alias("offset"))
    order = ["arrival", "partition", "offset"]
    ranges = written_in_order(rows, order, 8).groupBy(F.shiftright("_row", 33)).count().collect()
    assert len(ranges) == 8 and max(r["count"] for r in ranges) < 1000
    got, total = positions_and_total(rows, order, "seq", 8)
    expected = sorted((i % 6, i) for i in range(4000))
    assert total == 4000 and [(r.partition, r.offset) for r in got.orderBy("seq").collect()] == expected
    assert [r.seq for r in got.orderBy("seq").collect()] == list(range(1, 4001))


def test_missing_values_come_first_and_an_empty_table_has_no_positions(spark):
    rows = spark.createDataFrame([("b", 1), (None, 2), ("b", None), ("a", 9)], "name string, n int")
    got = assign_positions(rows, ["name", "n"]).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(None, 2, 1), ("a", 9, 2), ("b", None, 3), ("b", 1, 4)]
    assert positions_and_total(rows.where("n > 100"), ["n"])[1] == 0
