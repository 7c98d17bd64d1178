"""Token ids of texts, with the pieces between white space encoded once each."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

#: A space that begins a new piece for a byte-level tokenizer: the next character is surely not white space.
CUT = re.compile(rb" (?=[^\s\xc2\xe1-\xe3])")
CACHED_BYTES = 64 << 20
PER_PIECE = 150
JOINED_WORDS = 2000
BATCH_BYTES = 4 << 20
#: For each byte whether it begins a character that is surely not white space.
VISIBLE = np.array([bool(CUT.match(bytes([32, i]))) for i in range(256)])
ALPHANUMERIC = np.array([bytes([i]).isalnum() for i in range(256)])
PUNCTUATION = np.array([i == 10 or 32 < i < 127 and not bytes([i]).isalnum() for i in range(256)])


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text. Tasks get its content, since they may not see the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def load_tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def texts_of(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a missing text is empty."""
    return (x.as_py() or b"" for x in column.cast(pa.large_binary()))


def byte_strings(column: pa.Array) -> list[bytes]:
    """The values of a column of large binaries without missing ones, much faster than one by one."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1].tolist()
    data = data.to_pybytes() if data else b""
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def in_batches(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about four megabytes."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceCache(dict):
    """What ``result`` makes of the library's ids for each piece; emptied once it holds too much."""

    def __init__(self, tokenizer, result: Callable[[list[int]], Any], prefix: bytes = b""):
        self.tokenizer, self.result, self.prefix, self.held = tokenizer, result, prefix, 0

    def learn(self, pieces: set[bytes]) -> None:
        """Afterwards all of ``pieces`` are present."""
        new = [x for x in pieces if x not in self]  # subtracting keys would go through all that is held
        if self.held > CACHED_BYTES:
            self.clear()
            new, self.held = list(pieces), 0
        self.held += sum(map(len, new)) + PER_PIECE * len(new)
        texts = [(self.prefix + x).decode("utf-8", "replace") for x in new]
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self[piece] = self.result(found.ids)


class Encoder:
    """Encodes texts with a byte-level tokenizer, giving ids as little-endian unsigned 32-bit integers.

    Such a tokenizer splits a text before each space that a visible character
    follows, and between letter and punctuation, whatever stands around them. So the text's
    ids are those of the pieces, one after the other. Each distinct piece is encoded once, words joined to
    one text: tokens have known lengths, which tell where each word ends. Texts that hold a
    special token are encoded whole.
    """

    def __init__(self, content: str):
        self.tokenizer = load_tokenizer(content)
        self.specials = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)  # a character stands for a byte
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def learn(self, pieces: list[bytes], whole: set[bytes]) -> None:
        """Afterwards all of the distinct ``pieces`` are known; those in ``whole`` may hold special tokens."""
        if self.held > CACHED_BYTES // 2:  # what is not met again until the next time is forgotten
            self.known, self.older, self.held = {}, self.known, 0
        new = [x for x in pieces if x not in self.known]
        self.held += sum(map(len, new)) + PER_PIECE * len(new)
        words, others = [], []
        for piece in new:
            if piece in self.older:
                self.known[piece] = self.older[piece]
            elif CUT.match(piece) and piece not in whole:
                words.append(piece)
            else:
                others.append(piece)
        self.known.update((x, ids.tobytes()) for x, ids in zip(others, self.ids(others), strict=True))
        for i in range(0, len(words), JOINED_WORDS):
            part = words[i:i + JOINED_WORDS]
            ids = self.ids([b"".join(part)])[0]
            ends = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(list(map(len, part)))) + 1)
            ids, start = ids.tobytes(), 0
            for piece, end in zip(part, ends.tolist(), strict=True):
                self.known[piece], start = ids[start:end], end

    def encode(self, texts: Iterator[bytes]) -> Iterator[bytes]:
        for batch in in_batches(texts):
            data = np.frombuffer(b"".join(batch) + b" ", np.uint8)
            ends = np.cumsum(list(map(len, batch)))
            starts = (data[:-1] == 32) & VISIBLE[data[1:]]
            starts[1:] |= ALPHANUMERIC[data[:-2]] & PUNCTUATION[data[1:-1]]
            whole = set()
            for text, end in zip(batch, ends.tolist(), strict=True):
                if any(x in text for x in self.specials):
                    starts[end - len(text):end] = False
                    whole.add(text)
                if text:
                    starts[end - len(text)] = True
            if not len(starts):
                yield from (b"" for _ in batch)
                continue
            cuts = np.append(np.flatnonzero(starts), len(starts)).astype("<i8")
            pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            pieces = pieces.dictionary_encode()
            distinct = byte_strings(pieces.dictionary)
            self.learn(distinct, whole)
            found = list(map(self.known.__getitem__, distinct))
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids, first = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
            codes = pieces.indices.to_numpy()
            counts = sizes[codes]
            stops = np.cumsum(counts)
            ids = ids[np.arange(stops[-1]) + np.repeat(first[codes] - stops + counts, counts)]
            bounds = np.append(0, stops)[np.searchsorted(cuts, np.append(0, ends))]
            yield from (ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder for each worker process and tokenizer."""
    return Encoder(content)
