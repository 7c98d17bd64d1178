"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the documents of one range of ids, in order. Its token ids lie in
blocks of ``BLOCK`` values. A block stores its least value and the differences
from it, packed at the width that most of them need; the few that need more have
their low bits there and the rest in a list of exceptions. Blocks, the index of
where each begins, and the index of documents follow each other:

    blocks | block starts (u64) | document ids (i64) | token counts (u64) | n blocks, n documents, n ids (u64)
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import one_by_one, stored, table
from shopseg.llm.shared_files import new_file, new_folder, read_file
from shopseg.llm.tokens import encoder, read_tokenizer, texts_of

BLOCK = 4096
#: Share of a block's values, in percent, that its width must hold.
PERCENTILE = 98
HEADER = np.dtype([("least", "<u4"), ("count", "<u2"), ("exceptions", "<u2"), ("width", "u1")])
FILES = "path string, first_id long, n_documents long, n_ids long"


def pack_block(values: np.ndarray) -> bytes:
    """One block of up to ``BLOCK`` unsigned 32-bit values."""
    least = values.min()
    rest = values - least
    at = (len(rest) - 1) * PERCENTILE // 100
    width = int(np.partition(rest, at)[at]).bit_length()
    high = rest.astype(np.uint64) >> np.uint64(width)
    odd = np.flatnonzero(high)
    header = np.array([(least, len(values), len(odd), width)], HEADER)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((header.tobytes(), np.packbits(bits).tobytes(), odd.astype("<u2").tobytes(),
                     high[odd].astype("<u4").tobytes()))


def unpack_block(data: bytes, start: int) -> np.ndarray:
    """The values of the block that begins at ``start``."""
    header = np.frombuffer(data, HEADER, 1, start)[0]
    n, odd, width = int(header["count"]), int(header["exceptions"]), int(header["width"])
    start += HEADER.itemsize
    size = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=n * width).reshape(n, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint64)
    where = np.frombuffer(data, "<u2", odd, start + size)
    rest[where] |= np.frombuffer(data, "<u4", odd, start + size + 2 * odd).astype(np.uint64) << np.uint64(width)
    return (rest + np.uint64(header["least"])).astype("<u4")


def write_file(file, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Writes documents, given as id and packed token ids; returns how many documents and ids there were."""
    starts, ids, counts, at = [], [], [], 0
    pending = bytearray()

    def flush(least: int) -> None:
        nonlocal at
        used = 0
        while len(pending) - used >= least:
            block = pack_block(np.frombuffer(bytes(pending[used:used + 4 * BLOCK]), "<u4"))
            used += min(4 * BLOCK, len(pending) - used)
            starts.append(at)
            at += len(block)
            file.write(block)
        del pending[:used]

    for doc_id, tokens in documents:
        ids.append(np.iinfo(np.int64).min if doc_id is None else doc_id)
        counts.append(len(tokens) // 4)
        pending += tokens
        if len(pending) >= 256 * BLOCK:
            flush(4 * BLOCK)
    flush(1)
    total = sum(counts)
    for values, kind in ((starts, "<u8"), (ids, "<i8"), (counts, "<u8"), ([len(starts), len(ids), total], "<u8")):
        file.write(np.array(values, kind).tobytes())
    return len(ids), total


def read_documents(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Id and token ids of each document of a file, in order."""
    n_blocks, n_docs, _ = (int(x) for x in np.frombuffer(data, "<u8", 3, len(data) - 24))
    index = len(data) - 24 - 8 * (n_blocks + 2 * n_docs)
    starts = np.frombuffer(data, "<u8", n_blocks, index)
    ids = np.frombuffer(data, "<i8", n_docs, index + 8 * n_blocks)
    counts = np.frombuffer(data, "<u8", n_docs, index + 8 * (n_blocks + n_docs))
    blocks = (unpack_block(data, int(x)) for x in starts)
    held = np.zeros(0, "<u4")
    for doc_id, count in zip(ids.tolist(), counts.tolist(), strict=True):
        parts, have = [held], len(held)
        while have < count:
            parts.append(next(blocks))
            have += len(parts[-1])
        joined = np.concatenate(parts) if len(parts) > 1 else held
        yield None if doc_id == np.iinfo(np.int64).min else doc_id, joined[:count]
        held = joined[count:]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Writes the token ids of all documents, ascending by id, and lists the files.

    Each document ends with ``end_id``. A missing text is empty. Documents without
    an id come first; repeated rows are written each. The list has a row for each
    file that holds a document: ``path``, ``first_id``, ``n_documents``, ``n_ids``
    and ``start``, the number of ids in the files before it.
    """
    content, end = read_tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
    folder = new_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = []

        def documents():
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for doc_id, tokens in zip(ids, encoder(content).encode(texts_of(batch.column(1))), strict=True):
                    first[:] = first or [doc_id]
                    yield doc_id, tokens + end

        with new_file(folder, ".tokens") as (file, path):
            n_docs, n_ids = write_file(file, documents())
        if n_docs:
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "first_id": first[0], "n_documents": n_docs, "n_ids": n_ids}],
                pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("n_documents", pa.int64()),
                           ("n_ids", pa.int64())]))

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = ordered.mapInArrow(write, FILES).withColumn("place", F.spark_partition_id())
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return (stored(files, "token-file-list")
            .withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).drop("place"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document) and ``ids`` (packed, four bytes each) from listed files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for doc_id, tokens in read_documents(read_file(file["path"])):
                    rows.append((doc_id, start, tokens.tobytes()))
                    start += len(tokens)
                    if len(rows) == 1000:
                        yield document_rows(rows)
                        rows = []
                if rows:
                    yield document_rows(rows)

    return one_by_one(files.select("path", "start"), "path").mapInArrow(read, "doc_id long, start long, ids binary")


def document_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())],
                                      list(kinds))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reports, from the files, where each lies and its checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(table(spark, tables_dir, "documents"), path, end_id=2)
    return read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
