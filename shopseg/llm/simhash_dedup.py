"""Near-duplicate groups by 64-bit fingerprints that differ in few bits.

Comparing all fingerprints is out of the question, so candidates are found by
rings of segments. A fingerprint is read as a ring of four 16-bit segments. If two
differ in at most three bits, then from some segment on, every chain of one, two and
three segments differs in at most 0, 1 and 2 bits: its share of the budget. The
first segment of such a chain is equal, one byte of the second is, and one of the
three bytes left is. These 32 equal bits are the key to look for candidates, five
for each start. Candidates must then keep the budget along the chain before their
whole distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import group_count, stored, table
from shopseg.llm.components import connected_components, local_roots
from shopseg.llm.tokens import texts_of

SEGMENTS = 4
MOST_BITS = 3
#: Bytes of a chain, after its first segment, that a key holds.
KEY_BYTES = [("b1", "b2"), ("b1", "c1"), ("b1", "c2"), ("b2", "c1"), ("b2", "c2")]
BYTE_AT = {"b1": 40, "b2": 32, "c1": 24, "c2": 16}
GROUP_ROWS = 200_000
NO_ID = 2**63 - 1


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit by bit what more than half of the shingles' hashes hold; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(words) - size + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > len(bits), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``fingerprint`` (64 bits as a long) of each row's whole text.

    A-Z become lower case, words are what white space separates, and a text of fewer
    words than a shingle is one shingle.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle) for x in texts_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_col, "fingerprint"])

    docs = docs.select(id_col, text_col)
    return docs.mapInArrow(read, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, fingerprint long")


def chain_keys() -> F.Column:
    """For each start and choice of bytes: the key, and the fingerprint turned so that the chain comes first."""
    keys = []
    for start in range(SEGMENTS):
        by = 16 * start
        turned = F.col("fingerprint") if not by else F.shiftleft("fingerprint", by).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - by))
        for i, names in enumerate(KEY_BYTES):
            mask = (0xFFFF << 48) | sum(0xFF << BYTE_AT[x] for x in names)
            key = turned.bitwiseAND(F.lit(mask - 2**64)).bitwiseOR(F.lit(start * len(KEY_BYTES) + i))
            keys.append(F.struct(key.alias("key"), turned.alias("turned")))
    return F.array(*keys)


def close_pairs(keys: np.ndarray, turned: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows with equal keys (in order) whose fingerprints differ in at most ``most`` bits."""
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        differ = turned[at] ^ turned[at + step]
        near = np.ones(len(at), bool)
        for chain in range(2, SEGMENTS + 1):
            part = np.bitwise_count(differ >> np.uint64(64 - 16 * chain))
            near &= part <= chain * most // SEGMENTS
        yield at[near], at[near] + step
        step += 1


def near_duplicate_groups(docs: DataFrame, shingle: int, most_bits: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``fingerprint`` and ``component_id`` of each row.

    Rows are linked if their fingerprints differ in at most ``most_bits`` (0 to 3)
    bits; ``component_id`` is the least id that links lead to, the row's own included.
    Texts without words, missing ones too, have fingerprint 0 and are linked like
    others. Rows without an id are grouped too, but never name a group, unless
    nobody else is in it: then it is null.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    prints = stored(with_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.coalesce(F.min(id_col), F.lit(NO_ID)).cast("long").alias("first")),
                   "distinct-fingerprints")
    rows = first.select("first", F.inline(chain_keys()))
    groups = group_count(first, F.lit(SEGMENTS * len(KEY_BYTES)), GROUP_ROWS)

    def link(rows: pa.Table) -> pa.Table:
        key, turned, ids = (rows.column(x).to_numpy() for x in ("key", "turned", "first"))
        order = np.argsort(key, kind="stable")
        key, turned, ids = key[order], turned[order].view(np.uint64), ids[order]
        a, b = ids[:0], ids[:0]
        for x, y in close_pairs(key, turned, most_bits):
            a, b = np.concatenate((a, ids[x])), np.concatenate((b, ids[y]))
            if len(a) > 1_000_000:
                a, b = local_roots(a, b)
        a, b = local_roots(a, b)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    links = (rows.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))
             .groupBy("group").applyInArrow(link, "a long, b long"))
    roots = connected_components(links)
    named = stored(first.join(roots, F.col("first") == F.col("id"), "left")
                   .select("fingerprint", F.nullif(F.coalesce("root", "first"), F.lit(NO_ID)).alias("component_id")),
                   "named-fingerprints")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents whose fingerprints of three-word shingles differ in at most three bits."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=3, most_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
