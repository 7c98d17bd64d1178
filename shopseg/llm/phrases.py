"""Frequent phrases whose words occur together more than apart.

Counting all phrases by their text would shuffle the corpus many times over. So tasks
cut their texts into blocks of words and hash every phrase of a block by prefix
polynomials: the sum of word value times power of a base, from the start to each
word, gives the fingerprint of any run of words by one subtraction. Fingerprints are
summed over all blocks with a pointer to where each block holds the phrase. Pointers
of frequent ones go back to their blocks, which alone turn them into text. Counts are
then summed by text, so phrases that share a fingerprint do not mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import group_count, stored, table
from shopseg.llm.shared_files import new_file, new_folder, read_file
from shopseg.llm.tokens import byte_strings, texts_of

MOST_WORDS = 4
BLOCK_BYTES = 8 << 20
GROUP_BYTES = 8 << 20
BREAK, SPACE = 10, 32
#: A-Z in lower case, tabs as spaces, and all that ends a piece as a line break.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
BASE = 0x9E3779B97F4A7C15
NO_LANGUAGE = "und"


def parts_of(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about a block at most, cut between pieces, each with a break at its end."""
    text, start = text.translate(PLAIN) + b"\n", 0
    while len(text) - start > BLOCK_BYTES:
        end = text.rfind(b"\n", start, start + BLOCK_BYTES)
        end = text.index(b"\n", start + BLOCK_BYTES) if end < 0 else end
        yield text[start:end + 1]
        start = end + 1
    if start < len(text):
        yield text[start:]


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, list[str]]]:
    """Joined texts of about a block, with the end and the language of each."""
    parts, langs, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
            for part in parts_of(text):
                if size + len(part) > BLOCK_BYTES and parts:
                    yield b"".join(parts), np.cumsum(list(map(len, parts))), langs
                    parts, langs, size = [], [], 0
                parts.append(part)
                langs.append(lang)
                size += len(part)
    if parts:
        yield b"".join(parts), np.cumsum(list(map(len, parts))), langs


def words_in(text: bytes, ends: np.ndarray, langs: list[str]) -> tuple[pa.DictionaryArray, pa.DictionaryArray, np.ndarray]:
    """All words in order: each with its language and the number of its piece."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], (data != SPACE) & (data != BREAK)))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(stops - starts))).astype("<i4")
    words = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:]])])
    of_text = pa.array(langs, pa.string()).dictionary_encode()
    codes = of_text.indices.to_numpy()[np.searchsorted(ends, starts, side="right")]
    pieces = np.cumsum(data == BREAK)[starts]
    return words.dictionary_encode(), pa.DictionaryArray.from_arrays(codes, of_text.dictionary), pieces


def values_of(column: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit value for each word."""
    known = byte_strings(column.dictionary.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))[column.indices.to_numpy()]


def phrase_entries(words: pa.DictionaryArray, langs: pa.DictionaryArray,
                   pieces: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each number of words: fingerprint, first position and count of each phrase."""
    powers = np.cumprod(np.full(len(words), BASE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values_of(words) * powers)))
    inverse = np.cumprod(np.full(len(words), pow(BASE, -1, 2**64), np.uint64), out=powers)
    codes, of_lang = words.indices.to_numpy(), langs.indices.to_numpy()
    lang_values = values_of(langs)
    for n in range(1, MOST_WORDS + 1):
        at = np.flatnonzero(pieces[n - 1:] == pieces[:len(pieces) - n + 1]).astype(np.int32)
        prints = (sums[at + n] - sums[at]) * inverse[at] + lang_values[at]
        order = np.argsort(prints, kind="stable")
        prints, at = prints[order], at[order]
        del order
        new = np.ones(len(at), bool)
        new[1:] = prints[1:] != prints[:-1]
        for code in [of_lang, *(codes[i:] for i in range(n))]:  # phrases that share a fingerprint get entries of their own
            new[1:] |= code[at[1:]] != code[at[:-1]]
        first = np.flatnonzero(new)
        yield n, prints[first], at[first], np.diff(first, append=len(at))


def pack(*columns: np.ndarray) -> bytes:
    """Columns of unsigned 32-bit integers, one after the other, compressed."""
    return pa.compress(b"".join(x.astype("<u4").tobytes() for x in columns), codec="zstd", asbytes=True)


def unpack(data: bytes, rows: int, columns: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * rows * columns, codec="zstd", asbytes=True), "<u4").reshape(columns, rows)


def frequent_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text",
                     print_bits: int = 32) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``f`` of each phrase of up to four words that a language holds ``least`` times.

    Words are what spaces and tabs separate, with A-Z in lower case. Phrases do not cross
    punctuation or line ends. A missing text is empty, a missing language is ``und``, and
    repeated rows count each. Fewer ``print_bits`` give the same phrases with more work.
    """
    folder = new_folder(docs.sparkSession, "words")
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    groups = group_count(rows, F.octet_length("text"), GROUP_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, ends, langs in word_blocks(batches):
            words, of_word, pieces = words_in(text, ends, langs)
            if not len(words):
                continue
            with new_file(folder, ".parquet") as (file, name):
                pq.write_table(pa.table({"word": words, "lang": of_word}), file, compression="zstd")
            for n, prints, at, counts in phrase_entries(words, of_word, pieces):
                group = (prints >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                order = np.lexsort((at, group))
                group, prints, at, counts = group[order], prints[order], at[order], counts[order]
                cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else []
                out = [(int(group[a]), n, name, int(b - a), pack(prints[a:b] & np.uint64(2**print_bits - 1),
                                                                 np.diff(at[a:b], prepend=0), counts[a:b]))
                       for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_pylist([dict(zip(ENTRIES.names, x, strict=True)) for x in out], ENTRIES)

    def keep_frequent(entries: pa.Table) -> pa.Table:
        held = [unpack(x, rows, 3) for x, rows in zip(entries["data"].to_pylist(), entries["rows"].to_pylist(), strict=True)]
        prints = np.concatenate([x[0] for x in held])
        order = np.argsort(prints, kind="stable")
        first = np.flatnonzero(np.diff(prints[order].astype(np.int64), prepend=-1))
        total = np.add.reduceat(np.concatenate([x[2] for x in held])[order], first, dtype=np.int64)
        frequent = np.empty(len(prints), bool)
        frequent[order] = np.repeat(total >= least, np.diff(first, append=len(prints)))
        out, start = [], 0
        for x, n, block in zip(held, entries["n"].to_pylist(), entries["block"].to_pylist(), strict=True):
            keep = frequent[start:start + x.shape[1]]
            start += x.shape[1]
            if keep.any():
                out.append({"group": 0, "n": n, "block": block, "rows": int(keep.sum()),
                            "data": pack(np.cumsum(x[1])[keep], x[2][keep])})
        return pa.Table.from_pylist(out, ENTRIES)

    def read_phrases(pointers: pa.Table) -> pa.Table:
        held = pq.read_table(pa.BufferReader(read_file(pointers["block"][0].as_py())), read_dictionary=["word", "lang"])
        words, langs = (held[x].combine_chunks() for x in ("word", "lang"))
        out = []
        for n, rows, data in zip(*(pointers[x].to_pylist() for x in ("n", "rows", "data")), strict=True):
            at, counts = unpack(data, rows, 2)
            parts = [words.take(pa.array(at + i)).cast(pa.binary()) for i in range(n)]
            phrase = pc.binary_join_element_wise(*parts, b" ").cast(pa.string())
            out.append(pa.table({"lang": langs.take(pa.array(at)).cast(pa.string()), "words": pa.array([n] * rows, pa.int32()),
                                 "phrase": phrase, "f": counts.astype(np.int64)}))
        return pa.concat_tables(out)

    entries = rows.mapInArrow(count, "group long, n int, block string, rows int, data binary")
    pointers = stored(entries.groupBy("group", "n").applyInArrow(keep_frequent, entries.schema), "phrase-pointers")
    phrases = pointers.groupBy("block").applyInArrow(read_phrases, "lang string, words int, phrase string, f long")
    return phrases.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


ENTRIES = pa.schema([("group", pa.int64()), ("n", pa.int32()), ("block", pa.string()), ("rows", pa.int32()),
                     ("data", pa.binary())])


def run_of_words(start: int | Column, length: int | Column) -> Column:
    """``length`` words of the list ``list`` from ``start`` on, counted from 1."""
    return F.array_join(F.slice("list", start, length), " ")


def collocations(docs: DataFrame, least: int = 30, scale: int = 2_000_000, most_part: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Phrases of two to four words with how well they hold together.

    Of a phrase that occurs ``a`` times, cut in two parts that occur ``l`` and ``r`` times, the
    ``score`` is ``scale * a / (l + r)``, rounded down, at the cut where it is lowest, the
    first of several. A phrase goes if a longer one that holds it occurs at least
    ``most_part`` percent as often. ``n`` counts all words of the language. Missing texts,
    missing languages and repeated rows are as in ``frequent_phrases``.
    """
    known = stored(frequent_phrases(docs, least, lang_col, text_col), "phrases")
    totals = docs.groupBy(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang")).agg(
        F.sum(F.regexp_count(F.col(text_col), F.lit(WORD))).cast("long").alias("n"))

    phrases = known.where("words > 1").withColumn("list", F.split("phrase", " ")).withColumnRenamed("f", "a")
    cuts = phrases.select("lang", "phrase", "a", "words", "list", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run_of_words(1, F.col("k")).alias("left"),
                       run_of_words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr(f"cast(a as decimal(20,0)) * {scale} div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),
                      i -> array_join(slice(list, i, n), ' '))))""")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    held = scored.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {most_part}"))
    return held.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_of_each(rows: DataFrame, group: str, order: list[Column], spread: str, most: int, parts: int = 64) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``. Each group is dealt to parts, which send on only their best."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(spread), F.lit(parts)))
    for keys in ([group, "part"], [group]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= most)
    return rows.drop("part")


def best_collocations(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best."""
    found = collocations(table(spark, tables_dir, "documents"))
    best = best_of_each(found, "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], "phrase", most)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
