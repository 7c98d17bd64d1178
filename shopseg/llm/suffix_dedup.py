"""Removal of passages that an earlier document already holds, by sorting suffixes in buckets.

Every stretch of ``length`` bytes that also starts in a document with a smaller
id is removed. Sorting all suffixes of a corpus would move many times its size,
so only a cover sample is sorted:

1. The sample is chosen by content: of the short strings in each window of
   ``length`` bytes, the one with the least hash. Equal windows therefore hold
   the same sample at the same offset, which is what a difference cover
   guarantees, with one position in fourteen instead of one in four.
2. Samples whose string is found only once cannot lie in a repeated window and
   are left out. The others go, with the bytes around them, to one bucket per
   range of hashes.
3. A bucket sorts its samples once by the bytes that follow and once by the bytes
   that precede. These ranks then settle every suffix: suffixes that start
   ``k`` bytes before a sample are sorted ``k`` by ``k``, comparing two ranks
   instead of up to ``length`` bytes.

Documents lie in blocks of a few megabytes. A block sends each distinct
surrounding once, however many of its documents hold it, so a passage that a
third of all documents share costs a bucket one entry per block. Whole copies of an
earlier document are found first, by their digest; nothing of them is sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import group_count, stored, table

BLOCK_BYTES = 2 << 20
#: Blocks of documents for each bucket of hashes. A block sends a row to each bucket.
BLOCKS_PER_BUCKET = 4
CHUNK = 1 << 18
NO_ID = 2**63 - 1
MESSAGE = "block int, bucket int, kind int, payload binary"
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Cover:
    """Sizes of windows and of the strings sampled from them."""

    def __init__(self, length: int):
        if not 16 <= length <= 500:
            raise ValueError("length must be from 16 to 500 bytes")
        self.length = length
        self.gram = max(length // 2 - 1, length - 63)
        self.offsets = length - self.gram + 1
        self.entry = np.dtype([("doc", "<i8"), ("windows", "<u8"), ("before", "u1", self.offsets - 1),
                               ("after", "u1", length)])


class Block:
    """The documents of one block, ascending by id, as one run of bytes.

    ``copy`` marks those that ``replies`` name as copies of an earlier document.
    """

    def __init__(self, rows: pa.Table, id_col: str, text_col: str, replies: pa.Table):
        pa.default_memory_pool().release_unused()  # what the block before this one has left
        ids = rows.column(id_col).cast(pa.int64()).fill_null(NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.rows, self.ids = rows.take(order), ids[order]
        texts = self.rows.column(text_col).cast(pa.large_binary()).fill_null(b"").combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.size = int(ends[-1] - ends[0])
        self.bounds = ends - ends[0]
        self.data = np.zeros(self.size + 1024, np.uint8)
        if self.size:
            self.data[:self.size] = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
        # Rows may share an id, or have none, so only id and text together tell which is the copy.
        copies = {x[1] for x in received(replies, 0)}
        self.copy = np.isin(self.ids, np.frombuffer(b"".join(x[:8] for x in copies), ">i8"))
        for i in np.flatnonzero(self.copy).tolist():
            digest = hashlib.sha256(self.data[self.bounds[i]:self.bounds[i + 1]]).digest()
            self.copy[i] = int(self.ids[i]).to_bytes(8, "big", signed=True) + digest in copies

    def documents(self) -> Iterator[tuple[int, int, bool]]:
        """Start and end of each document, and whether it is a copy."""
        return zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), self.copy.tolist(), strict=True)


def sample(block: Block, cover: Cover) -> tuple[np.ndarray, ...]:
    """Hash, position, first and last window start of each sampled string of a block.

    Strings are chosen for small hashes, so the hashes are mixed once more: ranges of them then hold equally many.
    """
    valid = np.zeros(block.size, bool)
    for start, end, copy in block.documents():
        valid[start:max(start, end - cover.length + 1)] = not copy
    low = np.uint64(2 * CHUNK - 1)
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for begin in range(0, block.size, CHUNK):
        windows = np.flatnonzero(valid[begin:begin + CHUNK])
        if not len(windows):
            continue
        n = int(windows[-1]) + cover.offsets
        words = np.ndarray(n + cover.gram, "<u8", block.data, begin, (1,)).copy()
        hashes = np.zeros(n, np.uint64)
        for i, at in enumerate([*range(0, cover.gram - 8, 8), cover.gram - 8]):
            hashes += words[at:at + n] * MIX[i % 3]
            hashes ^= hashes >> np.uint64(31)
        hashes *= MIX[0]
        least = (hashes & ~low) | np.arange(n, dtype=np.uint64)
        span = 1
        while 2 * span <= cover.offsets:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < cover.offsets:
            least = np.minimum(least[:n - cover.offsets + 1], least[cover.offsets - span:])
        at = (least[windows] & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.concatenate((first[1:], [len(at)])) - 1
        found.append((hashes[at[first]] * MIX[1], at[first] + begin, windows[first] + begin, windows[last] + begin))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def slices(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends in ascending hashes."""
    bounds = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(hashes, bounds), [len(hashes)]))


def messages(block: int, kind: int, parts: Iterator[tuple[int, bytes]]) -> pa.Table:
    """One row for each bucket that gets or sends something."""
    parts = [(bucket, payload) for bucket, payload in parts if payload]
    return pa.table({"block": pa.array([block] * len(parts), pa.int32()),
                     "bucket": pa.array([x[0] for x in parts], pa.int32()),
                     "kind": pa.array([kind] * len(parts), pa.int32()),
                     "payload": pa.array([x[1] for x in parts], pa.binary())})


def received(replies: pa.Table, kind: int) -> list[tuple[int, bytes]]:
    """Replies of a kind in order of their buckets."""
    return sorted((r["bucket"], r["payload"]) for r in replies.to_pylist() if r["kind"] == kind)


def repeated_strings(rows: pa.Table) -> pa.Table:
    """Tells each block which of the distinct hashes it sent have come from another block too."""
    sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("payload")]
    hashes = np.concatenate(sent)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    bits = [np.packbits(x).tobytes() for x in np.split(twice, np.cumsum([len(x) for x in sent])[:-1])]
    return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"),
                     "kind": pa.array([1] * len(sent), pa.int32()), "payload": pa.array(bits, pa.binary())})


def prefix_classes(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each row of bytes, and how many bytes each rank shares with the one before."""
    width = texts.shape[1]
    order = np.argsort(np.ascontiguousarray(texts).view(f"S{width}").ravel(), kind="stable")
    ranked = texts[order]
    differ = ranked[1:] != ranked[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, np.concatenate(([0], shared))


def earlier_windows(entries: np.ndarray, cover: Cover) -> np.ndarray:
    """For each entry the windows, as bits, that an entry of an earlier document holds too."""
    after, after_shared = prefix_classes(entries["after"])
    before, before_shared = prefix_classes(entries["before"][:, ::-1])
    gone = np.zeros(len(entries), np.uint64)
    for k in range(cover.offsets):
        bit = np.uint64(1) << np.uint64(k)
        own = np.flatnonzero(entries["windows"] & bit)
        if len(own) < 2:
            continue
        left = np.cumsum(before_shared < k)[before[own]]
        right = np.cumsum(after_shared < cover.length - k)[after[own]]
        group = left * (len(entries) + 1) + right
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], np.diff(group[order]) != 0)))
        docs = entries["doc"][own[order]]
        least = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs))))
        gone[own[order[docs > least]]] |= bit
    return gone


class Repeats:
    """The samples of a block that may lie in repeated windows, and what the block sends of them."""

    def __init__(self, block: Block, cover: Cover, buckets: int, replies: pa.Table):
        hashes, at, first, last = sample(block, cover)
        doc = np.searchsorted(block.bounds, at, side="right") - 1
        order = np.argsort(hashes, kind="stable")
        hashes, at, first, last, doc = (x[order] for x in (hashes, at, first, last, doc))
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
        counts = np.diff(np.append(starts, len(hashes)))
        sizes = np.diff(slices(hashes[starts], buckets))
        bits = dict(received(replies, 1))
        elsewhere = [np.unpackbits(np.frombuffer(bits[b], np.uint8), count=int(n)) for b, n in enumerate(sizes) if n]
        often = np.concatenate(elsewhere).astype(bool) if elsewhere else np.zeros(0, bool)
        ids = block.ids[doc]
        if len(starts):
            often |= np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        keep = np.repeat(often, counts)
        self.at, first, last, hashes, ids = at[keep], first[keep], last[keep], hashes[keep], ids[keep]
        entries = np.zeros(len(self.at), cover.entry)
        entries["doc"] = ids
        wide = np.concatenate((np.zeros(cover.offsets, np.uint8), block.data))
        around = np.lib.stride_tricks.sliding_window_view(wide, cover.offsets - 1 + cover.length)[self.at + 1]
        entries["before"], entries["after"] = around[:, :cover.offsets - 1], around[:, cover.offsets - 1:]
        one = np.uint64(1)
        high, low = (self.at - first).astype(np.uint64), (self.at - last).astype(np.uint64)
        entries["windows"] = ((one << high) - one | one << high) & ~((one << low) - one)
        self.windows = entries["windows"]
        # Of equal surroundings the block sends that of its first document; later ones lose all their windows.
        key = np.ascontiguousarray(entries).view(np.uint8).reshape(len(entries), cover.entry.itemsize)[:, 8:]
        key = np.ascontiguousarray(key).view(f"V{cover.entry.itemsize - 8}").ravel()
        _, index, self.group = np.unique(key, return_index=True, return_inverse=True)
        least = np.full(len(index), NO_ID)
        np.minimum.at(least, self.group, ids)
        sent = entries[index]
        sent["doc"] = least
        self.later = ids > least[self.group] if len(ids) else np.zeros(0, bool)
        self.order = np.argsort(hashes[index], kind="stable")
        self.sent, self.cuts = sent[self.order], slices(hashes[index][self.order], buckets)

    def removed(self, replies: pa.Table) -> np.ndarray:
        """The windows that go, as bits for each sample."""
        gone = np.zeros(len(self.sent), np.uint64)
        if len(gone):
            gone[self.order] = np.frombuffer(b"".join(x[1] for x in received(replies, 2)), np.uint64)
        return np.where(self.later, self.windows, gone[self.group] if len(gone) else self.windows)


def widen(gone: np.ndarray, text: np.ndarray) -> None:
    """Marks all bytes of each UTF-8 character of which some are marked."""
    inside = text[1:] & 0xC0 == 0x80
    for _ in range(3):
        gone[1:] |= gone[:-1] & inside
        gone[:-1] |= gone[1:] & inside


def later_copies(blocks: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A message to the block of each document that copies an earlier one, with its id and the text's digest."""
    narrow = blocks.select(F.col("__block").alias("block"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                           F.unhex(F.sha2(F.col(text_col).cast("binary"), 256)).alias("digest"))
    narrow = stored(narrow.where("digest is not null"), "text-digests")
    first = stored(narrow.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("digest", "first"), "copied-texts")
    later = narrow.join(first, "digest").where("id > first")
    return stored(later.select("block", F.lit(0).alias("bucket"), F.lit(0).alias("kind"),
                               F.concat(F.unhex(F.lpad(F.hex("id"), 16, "0")), "digest").alias("payload")), "later-copies")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                    whole_characters: bool = False) -> DataFrame:
    """Removes each stretch of ``length`` bytes that also starts in a document with a smaller id.

    Returns the columns of ``docs`` without the text, and ``kept`` (the bytes left,
    joined), ``n_bytes`` (of the whole text) and ``spans`` (start and end of each
    removed run, in bytes). Columns of ``docs`` with these names are replaced.
    Matches are judged on the input, overlap, and never cross documents. A missing
    text counts as empty. Documents of equal id do not remove each other; those
    without an id count as the last. Repeated rows stay as they are, one result each.
    With ``whole_characters``, a character that a cut would split is removed whole.
    """
    cover = Cover(length)
    docs = docs.drop("kept", "n_bytes", "spans", "__block")
    groups = group_count(docs, F.octet_length(text_col), BLOCK_BYTES)
    blocks = docs.withColumn("__block", F.pmod(F.xxhash64(id_col, text_col), F.lit(groups)).cast("int"))
    others, buckets = [c for c in docs.columns if c != text_col], groups // BLOCKS_PER_BUCKET + 1

    def send_hashes(rows: pa.Table, copies: pa.Table) -> pa.Table:
        hashes = np.unique(sample(Block(rows, id_col, text_col, copies), cover)[0])
        cuts = slices(hashes, buckets)
        return messages(rows.column("__block")[0].as_py(), 0,
                        ((i, hashes[cuts[i]:cuts[i + 1]].tobytes()) for i in range(buckets)))

    def send_surroundings(rows: pa.Table, replies: pa.Table) -> pa.Table:
        found = Repeats(Block(rows, id_col, text_col, replies), cover, buckets, replies)
        return messages(rows.column("__block")[0].as_py(), 0,
                        ((i, found.sent[found.cuts[i]:found.cuts[i + 1]].tobytes()) for i in range(buckets)))

    def sort_bucket(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), cover.entry) for x in rows.column("payload")]
        gone = np.split(earlier_windows(np.concatenate(sent), cover), np.cumsum([len(x) for x in sent])[:-1])
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"),
                         "kind": pa.array([2] * len(sent), pa.int32()),
                         "payload": pa.array([x.tobytes() for x in gone], pa.binary())})

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(rows, id_col, text_col, replies)
        found = Repeats(block, cover, buckets, replies)
        gone, starts = found.removed(replies), np.zeros(block.size + 1, bool)
        for k in range(cover.offsets):
            starts[found.at[(gone >> np.uint64(k) & np.uint64(1)).astype(bool)] - k] = True
        run = np.cumsum(starts[:-1], dtype=np.int32)
        run[length:] -= run[:-length].copy()
        covered = run > 0
        kept, spans = [], []
        for start, end, copy in block.documents():
            own = covered[start:end]
            own[:] |= copy and end - start >= length
            if own.any():
                if whole_characters:
                    widen(own, block.data[start:end])
                edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).view(np.int8)))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(block.data[start:end][~own].tobytes())
            else:
                spans.append([])
                kept.append(block.data[start:end].tobytes())
        out = block.rows.select(others)
        out = out.append_column("kept", pa.array(kept, pa.binary()))
        out = out.append_column("n_bytes", pa.array(np.diff(block.bounds), pa.int64()))
        return out.append_column("spans", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                                              ("end", pa.int64())]))))

    by_block, copies = blocks.groupBy("__block"), later_copies(blocks, id_col, text_col)
    hashes = by_block.cogroup(copies.groupBy("block")).applyInArrow(send_hashes, MESSAGE)
    repeated = copies.unionByName(hashes.groupBy("bucket").applyInArrow(repeated_strings, MESSAGE))
    sent = by_block.cogroup(repeated.groupBy("block")).applyInArrow(send_surroundings, MESSAGE)
    replies = repeated.unionByName(sent.groupBy("bucket").applyInArrow(sort_bucket, MESSAGE))
    schema = docs.select(*others, F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_bytes"),
                         F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans")).schema
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(cut, schema)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one holds."""
    left = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
