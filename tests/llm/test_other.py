"""Mixing, archives, search, quotes and components. All pages, messages and vectors are made up for the tests."""

import random
import textwrap
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopseg.llm import mixing, quotes, top_k, warc
from shopseg.llm.components import connected_components


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0, 1), ("a", "y", 100.0, 1), ("b", "z", 100.0, 1), ("c", "u", 5.0, 1)],
                                   "top string, leaf string, tokens double, documents long")
    weights = {("a",): 1, ("b",): 1, ("c",): 0, ("a", "x"): 1, ("a", "y"): 1}
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], weights, 1.0, 100, 1)
    assert {r.leaf: round(r.budget, 6) for r in got.collect()} == {"x": 10, "y": 40, "z": 50, "u": 0}
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], weights, 1.0, 1000, 1)
    assert {r.leaf: round(r.budget, 6) for r in got.collect()} == {"x": 10, "y": 100, "z": 100, "u": 0}


def test_mix_meets_its_budgets(spark):
    rows = [(i, "en" if i % 4 else "de", None if i % 3 else "web", 10, 0) for i in range(4000)] + [(9999, "fr", "web", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n int, epoch int")
    taken = mixing.mix(docs, ["lang", "source"], F.col("n"), {("en",): 1, ("de",): 1}, total=36_000, epochs=2, seed=3)
    sums = {r.lang: r.n for r in taken.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    assert abs(sums["en"] - 18_000) <= 20 and abs(sums["de"] - 18_000) <= 20
    assert taken.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert taken.columns == docs.columns
    assert mixing.mix(docs.limit(0), ["lang"], F.col("n")).count() == 0


def test_loser_tree_merges_runs():
    random.seed(4)
    for n in range(9):
        runs = [sorted((random.randint(0, 20),) for _ in range(random.randint(0, 8))) for _ in range(n)]
        assert list(warc.merge_runs(runs)) == sorted(sum(runs, []))


def test_archives_give_back_pages(spark):
    pages = [(1, "http://b.example/x", "same"), (2, "http://a.b.example/?q=1", "same"), (3, None, "same"), (4, "u r\nl", None),
             (5, "http://b.example/x", ""), (6, "http://[bad", "\r\n\r\né"), (None, "http://c.example", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(df, "page_id", "url", "html", "2026-01-01T00:00:00Z")
    got = {r.id: r for r in warc.read_captures(index).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 3, 2: 3, 3: None, 4: 5, 5: None, 6: None, None: 3}
    assert got[3].payload == b"same" and got[1].payload is None and got[1].payload_bytes == 4
    assert got[1].payload_digest == got[3].payload_digest and got[6].payload == "\r\n\r\né".encode()
    keys = [(r.url_key, r.date, r.id or 0) for r in index.orderBy("place").collect()]
    assert keys == sorted(keys)
    large = warc.write_archives(df, "page_id", "url", "html", "2026-01-01T00:00:00Z", least_bytes=5)
    assert warc.read_captures(large).where("record_type = 'revisit'").count() == 0
    assert warc.read_captures(warc.write_archives(df.limit(0), "page_id", "url", "html", "x")).count() == 0


@pytest.mark.parametrize("spread", [1, 40])
def test_best_rows_match_a_full_search(spark, spread):
    random.seed(spread)
    vectors = {i: [random.randint(-spread, spread) for _ in range(6)] for i in range(400)}
    rows = [*vectors.items(), (500, None), (501, [1, None]), (None, [1] * 6), (502, [3])]
    df = spark.createDataFrame(rows, "id long, v array<int>")
    vectors[502] = [3, 0, 0, 0, 0, 0]
    got = defaultdict(list)
    for r in top_k.top_k(df.where("id % 100 = 0"), df, 5, "id", "v").orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.row_id))
    for q in (0, 100, 200, 300):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        assert got[q] == scores[:5]
    assert set(got) == {0, 100, 200, 300}
    assert top_k.top_k(df.limit(0), df, 5, "id", "v").count() == 0


def test_quotes_link_messages(spark):
    mail = [(1, 1, "t", "user", "Hello there.\nHow are you?"), (2, 2, "t", None, "> hello THERE\n>  How are you?\nFine, thanks."),
            (3, 3, "t", "user", "> > How are you?\n> Fine, thanks.\nGood."), (4, 4, "t", "user", ">> how are you\n> lost\nYes"),
            (5, 5, "other", "user", "> Good.\nWhat?"), (6, 6, "t", "user", None), (None, 7, "t", "user", "> Good.")]
    df = spark.createDataFrame(mail, "id long, place long, thread string, role string, text string")
    got = {r.id: r for r in quotes.conversations(df, "id", "text", "role", "place", "thread").collect()}
    assert {i: (r.reply_to, r.root, r.depth) for i, r in got.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 1), 5: (None, 5, 0), 6: (None, 6, 0), None: (None, None, 0)}
    assert got[3].text == "Good." and got[2].formatted == "<|user|>\nFine, thanks.\n"
    assert quotes.conversations(df.limit(0), "id", "text", "role", "place").count() == 0


def test_shared_lines_do_not_outvote_the_message_quoted(spark):
    shared = ["Hello all", "The meeting is on Monday", "Kind regards"]
    first, second = "\n".join(shared), "\n".join([*shared[:2], "Bring the plans", shared[2]])
    mail = [(1, first), (2, second), (3, "> " + second.replace("\n", "\n> ") + "\nI will."),
            (4, "> Hello all\n> Bring the plans\nWhich ones?"), (5, "Bring the plans"), (6, "> " + first.replace("\n", "\n> ") + "\nFine")]
    df = spark.createDataFrame(mail, "id long, text string").withColumn("role", F.lit("user"))
    got = {r.id: r.reply_to for r in quotes.conversations(df, "id", "text", "role", "id").collect()}
    assert got == {1: None, 2: None, 3: 2, 4: 2, 5: None, 6: 1}


def test_quotes_are_found_however_they_are_wrapped(spark):
    text = ("Dear all,\n\nthe boiler in the cellar was replaced last week. It now heats\nboth floors, but the valve "
            "upstairs still leaks! Who can look at it?\n\nAnna")
    whole = "\n".join("> " + x for part in text.split("\n\n") for x in [*textwrap.wrap(part, 23), ""])
    some = "\n".join("> > " + x for x in textwrap.wrap("It now heats both floors, but the valve upstairs still leaks!", 31))
    mail = [(1, text), (2, whole + "\nI can."), (3, some + "\n> I\n> can.\nThanks"), (4, some + "\nStill?")]
    df = spark.createDataFrame(mail, "id long, text string").withColumn("role", F.lit("user"))
    got = {r.id: r.reply_to for r in quotes.conversations(df, "id", "text", "role", "id").collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: 1}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (60, 59), (60, 59)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 61)}
