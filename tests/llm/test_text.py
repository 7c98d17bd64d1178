"""Operators on texts against plain versions of what they compute. All texts are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopseg.llm import packing, quality, simhash_dedup, suffix_dedup, token_count, token_files, tokens

ODD = ["", " ", "  x   y\n \n z ", "á   b", "ΣΑΣ İ'S don't", "<|endoftext|> a<|startoftext|>",
       "\x1c\x85 12½", "\U0001f642" * 30, None]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def some_texts(n, seed=5):
    random.seed(seed)
    words = ["".join(random.choices("abcdefghé", k=random.randint(1, 8))) for _ in range(60)]
    passages = [" ".join(random.choices(words, k=25)) for _ in range(4)]
    texts = []
    for _ in range(n):
        parts = [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(3)]
        parts.insert(random.randint(0, 3), random.choice(passages))
        texts.append(random.choice([" ", "\n", ""]).join(parts))
    return [*texts, *texts[:5], "x" * 300, "x" * 200, "a" * 49, "a" * 49, *ODD]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 7, t, "kept", i) for i, t in enumerate(some_texts(60))]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, length int").repartition(5)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages_are_cut(docs):
    texts, got = {r.doc_id: (r.text or "").encode() for r in docs.collect()}, by_id(suffix_dedup.without_repeats(docs))
    seen = {}
    for i in sorted(texts):
        text, gone = texts[i], bytearray(len(texts[i]))
        for at in range(len(text) - 49):
            if seen.setdefault(text[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        assert got[i].kept == bytes(x for x, cut in zip(text, gone, strict=True) if not cut)
        assert sum(s.end - s.start for s in got[i].spans) == sum(gone)
        assert got[i].n_bytes == len(text)
    assert len(got) == len(texts)


def test_repeated_rows_and_missing_ids_survive_the_cut(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    kept = [(r.doc_id, len(r.kept)) for r in suffix_dedup.without_repeats(rows).collect()]
    assert Counter(kept) == {(1, len(text)): 2, (2, 0): 1, (None, 0): 1}


def test_only_the_copy_goes_among_rows_that_share_an_id(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    others = [" ".join(hashlib.sha256(bytes([i, j])).hexdigest() for j in range(2)) for i in range(40)]
    rows = [(1, text), (None, text), (2, text), *((i, t) for i, t in zip([None, 2] * 20, others, strict=True))]
    got = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(bytes(r.kept).decode() for r in got) == Counter([text, "", "", *others])


def test_near_duplicate_groups_match_all_pairs(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    prints = {i: simhash_dedup.fingerprint(t, 3) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    got = by_id(simhash_dedup.near_duplicate_groups(docs, 3, 3))
    assert {i: r.component_id for i, r in got.items()} == {i: find(i) for i in texts}


@pytest.mark.parametrize("flips", range(4))
def test_chain_keys_miss_no_close_pair(spark, flips):
    random.seed(flips)
    rows = []
    for i in range(300):
        value = random.getrandbits(64)
        other = value ^ sum(1 << b for b in random.sample(range(64), flips))
        rows += [(i, int(np.uint64(x).view(np.int64))) for x in (value, other)]
    keys = spark.createDataFrame(rows, "pair int, fingerprint long").selectExpr("pair", "fingerprint")
    keys = keys.select("pair", "fingerprint", simhash_dedup.F.inline(simhash_dedup.chain_keys()))
    met = keys.groupBy("pair", "key").count().where("count > 1").select("pair").distinct()
    assert met.count() == 300


def test_token_counts_are_those_of_the_library(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(token_count.with_token_counts(docs, path))
    for r in docs.collect():
        assert got[r.doc_id].n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert got[r.doc_id].n_bytes == len((r.text or "").encode())


@pytest.mark.parametrize("size", [1, 2, 7])
def test_state_maps_of_chunks_compose(size):
    transducer = token_count.transducer(tokens.read_tokenizer(tokenizer_path("word_bpe_49k.json")))
    for text in some_texts(5):
        text = (text or "").encode()
        assert transducer.count(text, size) == transducer.count(text)


def test_token_files_give_back_all_ids_in_order(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    got = by_id(token_files.read_token_files(token_files.write_token_files(docs, path, 2)))
    for r in sorted(docs.collect()):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[r.doc_id].start, got[r.doc_id].ids) == (start, ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("values", [[0], [7] * 4096, [5, 2**32 - 1, 6], range(100, 4000), [2**32 - 1, 0] * 9])
def test_blocks_give_back_their_values(values):
    values = np.array(values, "<u4")
    assert (token_files.unpack_block(b"xyz" + token_files.pack_block(values), 3) == values).all()


@pytest.mark.parametrize("lengths", [[5, 5, 5], [10] * 7, [9, 1, 8, 2, 7, 3, 6, 4, 5, 5], [6, 6, 4, 3, 1, 0, 0]])
def test_plans_hold_every_piece_once(lengths):
    plan = packing.local_search(packing.best_fit(Counter(lengths), 10), 10)
    assert Counter(x for held, n in plan.items() for x in held * n) == Counter(lengths)
    assert all(sum(held) <= 10 for held in plan)
    assert sum(plan.values()) == {15: 2, 70: 7, 50: 5, 20: 2}[sum(lengths)]


def test_search_empties_a_bin():
    assert packing.local_search({(6, 2): 1, (5, 3): 1, (4,): 1}, 10) in ({(6, 4): 1, (5, 3, 2): 1},)


def fewest_bins(lengths, capacity):
    """By trying every bin for every piece."""
    best = len(lengths)

    def put(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + lengths[i] <= capacity and bins[j] not in bins[:j]:
                put(i + 1, [*bins[:j], bins[j] + lengths[i], *bins[j + 1:]])
        put(i + 1, [*bins, lengths[i]])

    put(0, [])
    return best


def test_search_saves_bins_that_best_fit_needs():
    random.seed(6)
    saved = 0
    for _ in range(150):
        lengths = sorted(random.choices(range(15, 40), k=11), reverse=True)
        first = packing.best_fit(Counter(lengths), 100)
        plan = packing.local_search(first, 100)
        assert Counter(x for held, n in plan.items() for x in held * n) == Counter(lengths)
        assert all(sum(held) <= 100 for held in plan)
        best = fewest_bins(lengths, 100)
        assert best <= sum(plan.values()) <= sum(first.values())
        saved += sum(first.values()) > sum(plan.values()) == best
    assert saved >= 5


def test_documents_are_packed_without_gaps(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_tokens(docs, path, 2, 64).collect()
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
           for r in docs.collect()}
    bins = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for held in bins.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_quality_counts_and_outliers(spark):
    random.seed(1)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(500)]
    good = [(i, " ".join(random.choices(words, k=80)), "en", "web", 0) for i in range(300)]
    odd = [(900, " ".join(w + "%%%" for w in random.choices(words, k=80)), "en", "web", 0),
           (901, "a b c " * 40, "en", None, 0), (902, None, None, None, None), (903, "x\nx\n \nx", "en", "web", 0)]
    docs = spark.createDataFrame(good + odd, "doc_id long, text string, lang string, source string, peers int")
    got = by_id(quality.judge(docs))
    assert {i for i, r in got.items() if not r.kept} == {900, 901, 902, 903}
    assert not got[900].base_failed and got[900].n_symbols == 240
    assert (got[901].n_words, got[901].n_repeat_words) == (120, 120)
    assert (got[902].n_words, got[902].word_chars) == (0, 0)
    assert (got[903].n_words, got[903].n_dup_lines, got[903].n_repeat_words) == (3, 2, 0)


def test_rare_sources_are_compared_with_large_ones(spark):
    random.seed(2)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(random.choices(words, k=80)) for _ in range(304)]
    junk = [" ".join(w + "%%%" for w in x.split()) for x in texts[300:303]]
    rows = [(i, x, "en", "web") for i, x in enumerate(texts[:300])]
    rows += [(900, junk[0], "en", "rare"), (901, junk[1], "de", "rare"), (902, junk[2], "", ""), (903, texts[303], "en", "new")]
    got = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r.kept} == {900, 901, 902}


def plain_estimate(x):
    """Median, quartiles and steps of the minimum covariance determinant, in numpy: mean, covariance and median distance."""
    def quantile(values, part):
        return np.sort(values)[int(np.ceil(part * len(values))) - 1]

    def distances(mean, cov):
        lower = np.zeros((4, 4))
        for i in range(4):
            for j in range(i + 1):
                rest = cov[i, j] - lower[i, :j] @ lower[j, :j]
                lower[i, j] = np.sqrt(max(rest, 0) + 0.15 ** 2) if i == j else rest / lower[j, j]
        return (np.linalg.solve(lower, (x - mean).T) ** 2).sum(axis=0), 2 * np.log(np.diag(lower)).sum()

    mean = np.array([quantile(v, 0.5) for v in x.T])
    cov, before = np.diag([((quantile(v, 0.75) - quantile(v, 0.25)) / 1.349) ** 2 for v in x.T]), None
    while True:
        d, _ = distances(mean, cov)
        core = x[d <= quantile(d, 0.75)]
        mean, cov = core.mean(axis=0), np.cov(core.T, bias=True)
        d, det = distances(mean, cov)
        if before is not None and det > before - 0.01:
            return mean, cov, quantile(d, 0.5), lambda m, c: distances(m, c)[0]
        before = det


def test_distances_match_a_plain_estimate(spark):
    random.seed(8)
    words = ["".join(random.choices("abcdefgh", k=random.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(w + "%" * (random.random() < i % 5 / 20) for w in random.choices(words[i % 40:], k=60 + i % 30))
             for i in range(60)]
    docs = spark.createDataFrame([(i, x, "en", "web") for i, x in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    x = np.array([tuple(r) for r in quality.with_counts(docs).orderBy("doc_id").select(*quality.vector()).collect()])
    mean, cov, median, distances = plain_estimate(x)  # the source is all of its language, and this is all there is
    got = by_id(quality.judge(docs))
    assert np.allclose([got[i].distance for i in range(60)], distances(mean, cov) / max(median / 3.357, 1), rtol=1e-6)


def test_a_small_source_of_its_own_kind_is_judged_by_itself_too(spark):
    random.seed(3)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(500)]
    web = [(i, " ".join(random.choices(words, k=80)), "en", "web") for i in range(300)]
    tables = [(1000 + i, " ".join(w + "%" * (j % 3 == 0) for j, w in enumerate(random.choices(words, k=80))), "en", "tables")
              for i in range(150)]
    alone = [(2000, tables[0][1], "en", "other")]
    got = by_id(quality.judge(spark.createDataFrame(web + tables + alone, "doc_id long, text string, lang string, source string")))
    assert got[1000].distance < got[2000].distance / 2
    assert all(got[i].kept for i in range(1000, 1150))


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert suffix_dedup.without_repeats(none).count() == 0
    assert simhash_dedup.near_duplicate_groups(none, 3, 3).count() == 0
    assert quality.judge(none).count() == 0
    assert token_count.with_token_counts(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    path = tokenizer_path("byte_bpe_50k.json")
    assert token_files.read_token_files(token_files.write_token_files(none, path, 2)).count() == 0
    assert packing.pack_tokens(none, path, 2, 64).count() == 0


def test_digest_of_what_is_left(spark, tmp_path):
    spark.createDataFrame([(1, "short")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = suffix_dedup.remove_repeated_passages(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 5, 0, 0, hashlib.sha256(b"short").hexdigest())


def test_buckets_of_sampled_strings_are_alike_in_size():
    text = np.random.default_rng(1).integers(97, 123, 1 << 20, np.uint8).tobytes()
    rows = pa.table({"doc_id": [1], "text": pa.array([text], pa.binary())})
    none = pa.table({x: [] for x in ("block", "bucket", "kind", "payload")})
    hashes = np.unique(suffix_dedup.sample(suffix_dedup.Block(rows, "doc_id", "text", none), suffix_dedup.Cover(50))[0])
    sizes = np.diff(suffix_dedup.slices(hashes, 50))
    assert sizes.max() < 1.2 * sizes.mean() and sizes.min() > 0.8 * sizes.mean()
