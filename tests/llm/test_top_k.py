"""The search over sorted lists against plain scores of all rows. All vectors are made up."""

import math

import numpy as np
import pytest

from shopseg.llm import top_k


def plain_best(rows, query, own, k):
    scores = rows @ query
    return [int(i) for i in np.lexsort((np.arange(len(rows)), -scores)) if i != own][:k]


@pytest.mark.parametrize("n,width,skew", [(1, 3, 1), (5, 3, 1), (20, 2, 1), (21, 2, 1), (300, 4, 1), (4000, 16, 3)])
def test_no_best_row_is_ruled_out(n, width, skew):
    rows = np.floor(np.random.default_rng(n).standard_normal((n, width)) * 500 / float(skew) ** np.arange(width))
    rows[n // 2:] = rows[:n - n // 2]  # ties: every row is there twice
    lists = top_k.SortedLists(rows)
    for own in range(0, n, max(n // 20, 1)):
        found = lists.may_qualify(rows[own], np.arange(n) == own, 5)
        assert set(plain_best(rows, rows[own], own, 5)) <= set(found.tolist())


def test_reading_stops_early_if_few_components_matter():
    rows = np.floor(np.random.default_rng(0).standard_normal((8000, 16)) * 5000 / 4.0 ** np.arange(16))
    lists = top_k.SortedLists(rows)
    found = lists.may_qualify(rows[0], np.arange(8000) == 0, 20)
    assert lists.entries_read < rows.size / 10 and len(found) < 800


def test_a_query_without_components_meets_every_row():
    lists = top_k.SortedLists(np.ones((30, 2)))
    assert lists.may_qualify(np.zeros(2), np.arange(30) == 3, 5).tolist() == [i for i in range(30) if i != 3]
    assert lists.entries_read == 0


def test_embeddings_are_compared_in_steps(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = {i: [float(x) for x in rng.standard_normal(6)] for i in range(90)}
    vectors |= {100: vectors[20], 101: vectors[20], 120: [math.nan] + [1.0] * 5, 121: None, 122: [None] * 6, 123: [math.inf] * 6}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    steps = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items() if i < 120}
    got = {}
    for r in top_k.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    assert set(got) == {0, 20, 40, 60, 80, 100}
    for query, found in got.items():
        best = sorted((-sum(a * b for a, b in zip(steps[query], v, strict=True)), i) for i, v in steps.items() if i != query)
        assert found == [(rank, *pair) for rank, pair in enumerate(best[:20], 1)]
