"""Packing tokenised documents into training sequences by harmonic classes.

Documents of more than 1/(k+1) and at most 1/k of a sequence form class k, and k of
them start a sequence together. Shorter documents fill the room that they leave, and
the last one is cut where the sequence ends. Only documents longer than a sequence
are cut by themselves. Each task packs its own documents, without a shuffle.
"""

from __future__ import annotations

import functools
import os
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.text import read_table
from roadcast.session import ship_package

LENGTH = 4096
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"
MOST_CACHED = 1_500_000
CLASSES = 64  # the last class also takes all shorter documents
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@functools.cache
def word_tokenizer(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Token ids of each text of a list, for vocabularies that never join words.

    Words are encoded once per worker and remembered, up to a number of them
    that bounds the memory; tasks of the same worker share what it knows.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[bytes, bytes] = {}

    def encode(texts: list[str]) -> list[np.ndarray]:
        split = [text.encode("utf-8", "replace").split() for text in texts]
        if len(known) > MOST_CACHED:
            known.clear()
        new = list({word for row in split for word in row}.difference(known))
        if new:
            found = tokenizer.encode([word.decode() for word in new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.searchsorted(np.array(found.word_ids), np.arange(len(new)), side="right")
            known.update(zip(new, (part.tobytes() for part in np.split(ids, ends[:-1]))))
        return [np.frombuffer(b"".join([known[word] for word in row]), "<u4") for row in split]

    return encode


def _encoded(batch: pa.RecordBatch, encode) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, ended by the end-of-document id."""
    for first in range(0, batch.num_rows, 128):
        part = batch.slice(first, 128)
        texts = [text or "" for text in part.column("text").to_pylist()]
        for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
            yield doc_id, np.append(ids, np.uint32(END_OF_DOCUMENT))


class _Waiting:
    """Documents and rests of documents that are not packed yet, by class."""

    def __init__(self, length: int):
        self.length, self.tokens, self.arrived = length, 0, 0
        self.classes: list[deque] = [deque() for _ in range(CLASSES + 1)]

    def add(self, piece: tuple, arrived: int | None = None) -> None:
        """``piece`` is (doc_id, start, ids, doc_tokens); the rest of a document keeps its place in the order."""
        if arrived is None:
            arrived = self.arrived = self.arrived + 1
        self.classes[min(self.length // len(piece[2]), CLASSES)].append((arrived, piece))
        self.tokens += len(piece[2])

    def full_class(self) -> int:
        """The class, of those with enough documents for a sequence, whose next document has waited longest; or 0."""
        full = [(pieces[0][0], k) for k, pieces in enumerate(self.classes) if k and len(pieces) >= k]
        return min(full)[1] if full else 0

    def take(self, k: int) -> tuple[int, tuple]:
        arrived, piece = self.classes[k].popleft()
        self.tokens -= len(piece[2])
        return arrived, piece

    def sequence(self, size: int, k: int = 0) -> list[tuple]:
        """Pieces of ``size`` tokens together: k documents of class k, then the longest that fit, the last one cut."""
        pieces = [self.take(k)[1] for _ in range(k)]
        room = size - sum(len(ids) for _, _, ids, _ in pieces)
        while room:
            fits = min(-(-self.length // room), CLASSES)
            arrived, piece = self.take(next(c for c in (*range(fits, CLASSES + 1), *range(fits - 1, 0, -1)) if self.classes[c]))
            doc_id, start, ids, total = piece
            if len(ids) > room:
                self.add((doc_id, start + room, ids[room:], total), arrived)
            pieces.append((doc_id, start, ids[:room], total))
            room -= len(pieces[-1][2])
        return pieces


def _sequences(documents: Iterator[tuple[int | None, np.ndarray]], length: int) -> Iterator[list[tuple]]:
    """The pieces (doc_id, start, ids, doc_tokens) of one sequence after the other."""
    waiting = _Waiting(length)
    for doc_id, ids in documents:
        start = 0
        while len(ids) - start >= length:
            yield [(doc_id, start, ids[start:start + length], len(ids))]
            start += length
        if start < len(ids):
            waiting.add((doc_id, start, ids[start:], len(ids)))
        # With this many tokens some class has enough documents, and there are others to fill the rest.
        while waiting.tokens >= CLASSES * length:
            yield waiting.sequence(length, waiting.full_class())
    while waiting.tokens >= length:
        yield waiting.sequence(length, waiting.full_class())
    while waiting.tokens:  # less than a sequence: lengths that are powers of two need no padding
        yield waiting.sequence(1 << (waiting.tokens.bit_length() - 1))


def _packer(path: str, length: int):
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path)
        task = TaskContext.get()
        first = (task.partitionId() if task else 0) << 33
        rows: list[tuple] = []
        held = 0
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        documents = (document for batch in batches for document in _encoded(batch, encode))
        for sequence, pieces in enumerate(_sequences(documents, length), first):
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            held += offset
            if held >= 1 << 20:
                yield flush()
                rows, held = [], 0
        if rows:
            yield flush()

    return run


def packed_sequences(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document with its place in a sequence of at most ``length`` tokens.

    ``vocabulary`` is the path of a word-level tokenizer file that every worker
    can read; ``length`` is a power of two. ``ids`` holds the piece's token ids
    as little-endian unsigned 32-bit numbers. Every document ends with the
    end-of-document id, so a null or empty text is one token. Every sequence is
    full or has a power of two as its length, so none is padded. Repeated rows
    are packed like different documents.
    """
    if length & (length - 1):
        raise ValueError("the sequence length must be a power of two")
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_packer(vocabulary, length), SCHEMA)


def document_packing(spark, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed, with a checksum in place of each piece's ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packed_sequences(read_table(spark, data_dir, "documents"), path).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids")
