"""Equal texts, phrases and shared openings against plain versions. All texts and conversations are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopseg.llm import exact_dedup, phrases
from shopseg.llm.prefix_trie import trie_report

TEXTS = ["", None, "a", "a ", "A", "é", "x" * 300_000, "x" * 299_999 + "y"]


@pytest.mark.parametrize("weak", [False, True])
def test_equal_texts_are_grouped_by_their_content(spark, weak):
    random.seed(3)
    rows = [(i, random.choice(TEXTS), "extra", i) for i in range(200)] + [(1000 + i, f"only {i}", None, 0) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, digest int").repartition(7)
    digest = F.length(F.coalesce("text", F.lit(""))) if weak else None  # many texts share a length
    got = exact_dedup.equal_text_groups(docs, digest=digest).collect()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    expected = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                 hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows}
    assert len(got) == len(rows) and set(map(tuple, got)) == expected


def test_equal_texts_of_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (None, "b"), (None, "c"), (None, "c"), (7, "d"), (7, "d")],
                                 "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.equal_text_groups(docs).collect())
    assert got == {(None, 4, 2, False): 1, (4, 4, 2, True): 1, (None, None, 1, True): 1, (None, None, 2, True): 2, (7, 7, 2, True): 2}


def plain_phrases(rows, least):
    """All counts by language and words, the words of each language, and the scored phrases."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i:i + n])) for n in range(1, 5) for i in range(len(found) - n + 1))
    frequent = {x: a for x, a in counts.items() if a >= least and len(x[1]) > 1}
    out = {}
    for (lang, phrase), a in frequent.items():
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        left, right = min(cuts, key=lambda x: 2_000_000 * a // sum(x))
        inside = (b for (other, longer), b in frequent.items() if other == lang and len(longer) > len(phrase)
                  and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer))))
        if not any(100 * b >= 80 * a for b in inside):
            out[lang, " ".join(phrase)] = (a, left, right, words[lang], 2_000_000 * a // (left + right))
    return counts, out


@pytest.fixture(scope="module")
def chatter(spark):
    random.seed(9)
    words = ["New", "york", "CITY", "é", "ÉA", "b\x0bc", "\x85", " ", "of", "x,y"]
    texts = [" ".join(random.choices(words, range(1, 11), k=random.randint(0, 40))) for _ in range(150)]
    texts += ["in the  end\tof days. " * 40, "tied one\n" * 30, "tied two\n" * 30, None, "", " \t\n", "Hot line " * 3000]
    rows = [(random.choice(["en", "fr", None]), x) for x in texts] * 2
    return rows, spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(5)


@pytest.mark.parametrize("bits", [32, 3])
def test_frequent_phrases_even_if_fingerprints_collide(chatter, bits):
    rows, docs = chatter
    counts, _ = plain_phrases(rows, 30)
    got = {(r.lang, tuple(r.phrase.split(" "))): r.f for r in phrases.frequent_phrases(docs, 30, print_bits=bits).collect()}
    assert got == {x: a for x, a in counts.items() if a >= 30}


def test_collocations(chatter):
    rows, docs = chatter
    got = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(docs).collect()}
    assert got == plain_phrases(rows, 30)[1]


def test_best_of_each_language_breaks_ties_by_phrase(spark):
    rows = [("en", f"p{i:03d}", i % 7) for i in range(300)] + [("fr", "é", 1), ("fr", "z", 1), ("fr", "\U0001f642", 1)]
    got = phrases.best_of_each(spark.createDataFrame(rows, "lang string, phrase string, score long"), "lang",
                               [F.desc("score"), F.col("phrase")], "phrase", 50).collect()
    expected = sorted((x for x in rows if x[0] == "en"), key=lambda x: (-x[2], x[1]))[:50]
    expected += sorted((x for x in rows if x[0] == "fr"), key=lambda x: x[1].encode())
    assert [(r.lang, r.phrase, r.score) for r in sorted(got, key=lambda r: (r.lang, r.rank))] == expected
    assert sorted(r["rank"] for r in got) == sorted([*range(1, 51), 1, 2, 3])


def test_texts_longer_than_a_block_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 10)
    for text in [b"", b"a b. c d e f g h i j k l. m", b"a.b.c.d.e.f.g.h.i.j.k.l.m.", b"abcdefghijklmnop"]:
        parts = list(phrases.parts_of(text))
        assert b"".join(parts) == text.replace(b".", b"\n") + b"\n" and all(x.endswith(b"\n") for x in parts)


def plain_trie(conversations):
    """A row for each distinct opening of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    rows = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_of_openings(spark):
    random.seed(4)
    conversations = {i: [(random.choice(["user", ""]), random.choice(["é", "b", ""])) for _ in range(random.randint(0, 5))]
                     for i in range(-3, 120)}
    conversations[500] = [("user", "again")] * 400
    conversations[501] = [("user", "again")] * 300 + [("user", "x" * 300_000)]
    turns = [(i, None if t == 0 else t, role or None, text or None, 1) for i, x in conversations.items()
             for t, (role, text) in enumerate(x)]
    random.shuffle(turns)
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int")
    others = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = trie_report(turns, others).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(conversations)


def test_tree_of_turns_without_a_conversation_and_repeated_rows(spark):
    rows = [(None, 1, "user", "a"), (None, 2, "user", "b"), (7, 1, "user", "a"), (7, 1, "user", "a")]
    got = trie_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in got} == {(7, 0, 2, 2), (7, 1, 2, 2), (7, 2, 1, 1), (None, 2, 1, 1)}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert exact_dedup.equal_text_groups(docs).count() == 0
    assert phrases.collocations(docs).count() == 0
    assert trie_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
