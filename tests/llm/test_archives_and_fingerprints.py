"""Archived pages and fingerprints against plain versions. All pages and texts are made up."""

import base64
import hashlib

import xxhash

from shopseg.llm import simhash_dedup, warc


def test_captures_of_a_page_are_ordered_by_time_over_several_writes(spark):
    rows = [(i, f"http://site{i % 3}.example/", str(i), f"2026-0{1 + i * 7 % 9}-01T00:00:00Z" if i % 10 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, captured string").repartition(4)
    parts = [warc.write_archives(df.where(f"page_id % 2 = {i}"), "page_id", "url", "html", "2025-12-31T00:00:00Z",
                                 date_col="captured") for i in (0, 1)]
    index = warc.merge_index(parts[0].unionByName(parts[1]).drop("place"))
    got = [(r.url_key, r.date, r.id) for r in index.orderBy("place").collect()]
    assert got == sorted((warc.url_key(url), when or "2025-12-31T00:00:00Z", i) for i, url, _, when in rows)
    assert {r.id: r.payload.decode() for r in warc.read_captures(index).collect()} == {i: html for i, _, html, _ in rows}


def test_archived_tables_equal_plain_digests(spark, tmp_path):
    pages = {i: ["", None, "<p>é</p>", "x" * 300_000, f"page {i}", "\r\n\r\n"][i % 6] for i in range(1, 40)}
    rows = [(i, f"http://a.example/{i % 4}", html) for i, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    last = {(html or ""): i for i, html in sorted(pages.items())}
    want = set()
    for i, html in pages.items():
        data, original = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.add((i, len(data), digest, *(("response", None) if i == original else ("revisit", original))))
    assert {tuple(r)[:5] for r in warc.archive_pages(spark, str(tmp_path)).collect()} == want


def test_fingerprints_equal_a_count_of_every_bit():
    for text in ["", " \t\n", "One", "one TWO", "a b c", "A b c d É é", "x y z " * 400, "v\x0bw\x0cx\ry z u"]:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        for c in "\t\n\x0b\x0c\r":
            lowered = lowered.replace(c, " ")
        words = [w for w in lowered.split(" ") if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2)
        assert simhash_dedup.fingerprint(text.encode(), 3) == want
