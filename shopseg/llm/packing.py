"""Packing of tokenised documents into as few fixed-size sequences as possible.

Only the lengths of pieces matter for packing, and there are at most ``capacity``
of them. So the bins are planned from the number of pieces of each length: a plan
is a list of kinds of bins, each with the lengths it holds and how many such bins
there are. Best fit, longest first, makes the plan; a local search then exchanges
pieces between two underfull bins at a time, so that one gets fuller and the other empties. The
plan's size depends on the capacity, not on the number of documents. Spark numbers
the pieces of each length and looks up the place of each in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import stored, table
from shopseg.llm.tokens import encoder, read_tokenizer, texts_of

Plan = dict[tuple[int, ...], int]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Bins by best fit, longest pieces first, for ``counts`` pieces of each length."""
    room: dict[int, Plan] = defaultdict(dict)

    def put(held: tuple[int, ...], n: int) -> None:
        kinds = room[capacity - sum(held)]
        kinds[held] = kinds.get(held, 0) + n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        for free in range(length, capacity):
            while left and room.get(free):
                held, n = room[free].popitem()
                fit = min(free // length, left) if length else left
                used = min(n, left // max(fit, 1))
                if n > used:
                    put(held, n - used)
                put(held + (length,) * fit, used)
                left -= used * fit
        each = capacity // length if length else left
        if left >= each > 0:
            put((length,) * each, left // each)
            left %= each
        if left:
            put((length,) * left, 1)
    plan: Plan = {}
    for kinds in room.values():
        plan.update(kinds)
    return plan


def exchange(low: tuple[int, ...], high: tuple[int, ...], capacity: int) -> tuple[tuple, tuple] | None:
    """What both bins hold after the exchange that fills one of them best, or None if none fills it better than now.

    Bit ``n`` of a number says that some of the pieces seen so far add up to ``n``.
    """
    pieces, sums, limit = low + high, [1], (2 << capacity) - 1
    for length in pieces:
        sums.append((sums[-1] | sums[-1] << length) & limit)
    fill = sums[-1].bit_length() - 1
    if fill <= max(sum(low), sum(high)):
        return None
    rest, full = [], []
    for length, before in zip(reversed(pieces), reversed(sums[:-1]), strict=True):
        if before >> fill & 1:
            rest.append(length)
        else:
            full.append(length)
            fill -= length
    return tuple(sorted(rest, reverse=True)), tuple(sorted(full, reverse=True))


def local_search(plan: Plan, capacity: int) -> Plan:
    """Exchanges pieces, one for one, two for one, alone or any others, between underfull bins.

    Each exchange raises the sum of squared fills. The search ends when the bins are as
    few as their total length allows, or when no two bins have an exchange left. Each pair of
    kinds is tried once, the emptiest bins first.
    """
    plan = dict(plan)
    fewest = -(-sum(sum(held) * n for held, n in plan.items()) // capacity)
    tried: set[tuple[tuple, tuple]] = set()
    while sum(plan.values()) > fewest:
        underfull = sorted((held for held in plan if sum(held) < capacity), key=sum)
        for low, high in combinations_with_replacement(underfull, 2):
            if (low, high) in tried or low == high and plan[low] < 2:
                continue
            if found := exchange(low, high, capacity):
                break
            tried.add((low, high))
        else:
            break
        n = plan[low] // 2 if high == low else min(plan[low], plan[high])
        for held in (low, high):
            plan[held] -= n
        for held in filter(None, found):
            plan[held] = plan.get(held, 0) + n
        plan = {held: k for held, k in plan.items() if k}
    return plan


def places(plan: Plan) -> list[tuple[int, int, int, int, int]]:
    """Length, first and last rank (exclusive), first bin and offset of each place that a kind of bin has."""
    out, ranks, first_bin = [], Counter(), 0
    for held, n in plan.items():
        offset = 0
        for length in held:
            out.append((length, ranks[length], ranks[length] + n, first_bin, offset))
            ranks[length] += n
            offset += length
        first_bin += n
    return out


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", key_cols: tuple[str, ...] = ("doc_id",)
         ) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: where each piece of at most ``capacity`` lies.

    ``key_cols`` order pieces of equal length, so that the same input is packed
    alike; repeated rows are packed each. Pieces without a length, with a negative one
    or one above the capacity are refused. ``pieces`` is read twice, so it should be a
    written table. Its columns with the names of the results are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset", "__slot", "__rank", "__before")
    length = F.col(length_col)
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slotted = pieces.withColumn("__slot", F.pmod(F.xxhash64(*key_cols), F.lit(slots)))
    sizes = slotted.groupBy(length.cast("long").alias("__length"), "__slot").agg(F.count(F.lit(1)).alias("__n"))
    sizes = stored(sizes, "piece-lengths")
    counts = {row[0]: row[1] for row in sizes.groupBy("__length").agg(F.sum("__n")).collect()}
    if any(n is None or not 0 <= n <= capacity for n in counts):
        raise ValueError(f"pieces must have lengths from 0 to {capacity}")
    plan = local_search(best_fit(counts, capacity), capacity)
    kinds = "__of long, __from long, __to long, __bin long, offset long"
    found = spark.createDataFrame(places(plan), kinds)
    in_length = Window.partitionBy("__length").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__length", F.col("__slot").alias("__in"),
                          F.coalesce(F.sum("__n").over(in_length), F.lit(0)).alias("__before"))
    in_slot = Window.partitionBy(length, "__slot").orderBy(*key_cols)
    ranked = (slotted.withColumn("__rank", F.row_number().over(in_slot) - 1)
              .join(before, (length == F.col("__length")) & (F.col("__slot") == F.col("__in")))
              .withColumn("__rank", F.col("__rank") + F.col("__before")))
    # The plan has at most a few places for each length, whatever the number of pieces.
    placed = ranked.join(F.broadcast(found), (length == F.col("__of")) & (F.col("__rank") >= F.col("__from"))
                         & (F.col("__rank") < F.col("__to")))
    return placed.select(*pieces.columns, (F.col("__bin") + F.col("__rank") - F.col("__from")).alias("sequence_id"),
                         "offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenises documents and cuts those longer than ``capacity`` into pieces of that many tokens.

    The first piece takes what is left over, so it may be shorter. A row for each
    piece: id, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32``. Each document ends with ``end_id``; a missing text is only that.
    """
    content, end = read_tokenizer(tokenizer_path), end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            encoded = encoder(content).encode(texts_of(batch.column(1)))
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoded, strict=True):
                tokens = memoryview(tokens + end)
                n = len(tokens) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(tokens[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            kinds = (batch.schema[0].type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                [id_col, "piece", "start", "length", "ids_crc32"])

    docs = docs.select(id_col, text_col)
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenises ``doc_id`` and ``text`` of ``docs`` and packs the pieces."""
    pieces = stored(token_pieces(docs, tokenizer_path, end_id, capacity), "token-pieces")
    return pack(pieces, capacity, key_cols=("doc_id", "piece"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_tokens(table(spark, tables_dir, "documents"), path, end_id=2, capacity=1024)
