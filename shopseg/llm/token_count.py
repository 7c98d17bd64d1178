"""Token counts by a transducer that is compiled from the tokenizer as words appear.

Tokens of a tokenizer that drops white space never cross it, so the transducer's
states are the bytes read since the last white space. Its transitions out of a
word carry the number of tokens that the word emits; a transition is compiled when
a word is first met. A chunk of text then acts on the states as a map that is
known without the state it starts from: the end of a word begun earlier, the
tokens emitted within, and the start of a word that goes on. Such maps compose
associatively, so long texts are counted chunk by chunk and joined in pairs.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import table
from shopseg.llm.tokens import PieceCache, load_tokenizer, read_tokenizer, texts_of

CHUNK_BYTES = 1 << 18
SPACE = b" \t\n\r\x0b\x0c"


class StateMap(NamedTuple):
    """What a chunk does. Without white space it only lengthens the word: ``emitted`` is None."""

    head: bytes
    emitted: int | None
    tail: bytes


class Transducer:
    def __init__(self, content: str):
        self.emits = PieceCache(load_tokenizer(content), len)

    def word(self, word: bytes) -> int:
        if word not in self.emits:
            self.emits.learn({word})
        return self.emits[word]

    def chunk(self, chunk: bytes) -> StateMap:
        words = chunk.split()
        if not words:
            return StateMap(b"", 0 if chunk else None, b"")
        head = words.pop(0) if chunk[0] not in SPACE else b""
        if not words and chunk[-1] not in SPACE and head:
            return StateMap(head, None, b"")
        tail = words.pop() if chunk[-1] not in SPACE else b""
        self.emits.learn(set(words))
        return StateMap(head, sum(map(self.emits.__getitem__, words)), tail)

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.emitted is None:
            return StateMap(a.head + b.head, b.emitted, b.tail)
        if b.emitted is None:
            return StateMap(a.head, a.emitted, a.tail + b.head)
        return StateMap(a.head, a.emitted + self.word(a.tail + b.head) + b.emitted, b.tail)

    def count(self, text: bytes, size: int = CHUNK_BYTES) -> int:
        maps = [self.chunk(text[i:i + size]) for i in range(0, max(len(text), 1), size)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2], strict=False)]
            maps = pairs + maps[len(maps) & ~1:]
        return self.word(maps[0].head) + (maps[0].emitted or 0) + self.word(maps[0].tail)


@functools.lru_cache(maxsize=2)
def transducer(content: str) -> Transducer:
    """One transducer for each worker process and tokenizer."""
    return Transducer(content)


def with_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Id, ``n_bytes`` and ``n_tokens`` of each row's whole text.

    The tokenizer must drop white space, as those with word ends do. Begin and end
    tokens are not counted; special strings in a text count as the library reads
    them. A missing text is empty and has no tokens; repeated rows are counted each.
    """
    content = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = transducer(content).count
        for batch in batches:
            counts = [(len(x), count(x)) for x in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[i] for x in counts], pa.int64()) for i in (0, 1))],
                [id_col, "n_bytes", "n_tokens"])

    docs = docs.select(id_col, text_col)
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = with_token_counts(table(spark, tables_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
