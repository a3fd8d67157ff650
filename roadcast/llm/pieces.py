"""Encoding texts into SentencePiece ids with the bytes that each piece stands for, and decoding ids.

The model's compiled character map is applied at every place of a text to the
longest prefix that it knows, and each normalised byte remembers where its
source began. Pieces are found on the normalised text and projected back
through that alignment, so every id has a span of bytes in the original text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.text import read_table
from roadcast.session import ship_package

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
ENCODED = "doc_id long, ids binary, starts array<int>, ends array<int>"

# Numbers of fields in the model file's messages, and of the kind of a piece.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_KIND = 1, 3
USER_DEFINED, BYTE = 4, 6
SPACE_AS_SUFFIX, BYTE_FALLBACK = 24, 35
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
# Appended to a model, these normaliser settings replace its own: no character map, prefix, trimming or escaping.
AS_IS = bytes([NORMALIZER << 3 | 2, 8, CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, REMOVE_EXTRA_SPACES << 3, 0,
               ESCAPE_SPACES << 3, 0])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, message[at:at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of source strings and the texts that replace them."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._targets = compiled[4 + size:]
        firsts = [byte for byte in range(256) if self._units and self._child(self._below(0), byte) is not None]
        self._may_start = re.compile(b"[%s]" % b"".join(b"\\x%02x" % b for b in firsts)) if firsts else None

    def _below(self, node: int) -> int:
        unit = self._units[node]
        return node ^ (unit >> 10 << ((unit & 512) >> 6))

    def _child(self, below: int, byte: int) -> int | None:
        node = below ^ byte
        return node if node < len(self._units) and self._units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest known string that begins at ``start``."""
        below, found = self._below(0), None
        for at in range(start, len(text)):
            node = self._child(below, text[at])
            if node is None:
                break
            below = self._below(node)
            if self._units[node] >> 8 & 1:
                found = at + 1, self._units[below] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self._targets[found[1]:self._targets.index(0, found[1])]

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text and, for each of its bytes, where the character or string it comes from begins."""
        raw = np.frombuffer(text, np.uint8)
        own = np.maximum.accumulate(np.where(raw & 0xC0 != 0x80, np.arange(len(raw), dtype=np.int32), 0))
        if self._may_start is None:
            return text, own
        parts, sources, done, at = [], [], 0, 0
        while match := self._may_start.search(text, at):
            start = match.start()
            found = self.longest(text, start)
            if found is None:
                at = start + 1
                continue
            at, target = found
            parts += text[done:start], target
            sources += own[done:start], np.full(len(target), start, np.int32)
            done = at
        return b"".join([*parts, text[done:]]), np.concatenate([*sources, own[done:]])


class PieceCodec:
    """Encodes and decodes with a model file, exactly as its library does, and keeps the source of every piece.

    Needs a model that falls back to bytes and marks words by a leading space,
    so that ids alone tell how much of the text each one covers.
    """

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            model = file.read()
        fields = list(_fields(model))
        pieces = [dict(_fields(value)) for field, value in fields if field == PIECE]
        trainer = dict(_fields(b"".join(value for field, value in fields if field == TRAINER)))
        rules = dict(_fields(b"".join(value for field, value in fields if field == NORMALIZER)))
        if (trainer.get(SPACE_AS_SUFFIX) or not trainer.get(BYTE_FALLBACK) or not rules.get(ESCAPE_SPACES, 1)
                or any(piece.get(PIECE_KIND) == USER_DEFINED for piece in pieces)):
            raise ValueError(f"{path}: needs byte fallback, leading space marks and no user-defined pieces")
        self.map = CharacterMap(rules.get(CHARACTER_MAP, b""))
        self.prefix, self.trim = rules.get(DUMMY_PREFIX, 1), rules.get(REMOVE_EXTRA_SPACES, 1)
        self.width = np.array([1 if piece.get(PIECE_KIND) == BYTE else len(piece[PIECE_TEXT]) for piece in pieces])
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._plain = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IS)

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and for its end, the matching place in ``text``."""
        mapped, source = self.map.apply(text)
        raw = np.frombuffer(mapped, np.uint8)
        if self.trim:  # of each run of spaces the first is kept, at the start none
            space = raw == 32
            kept = ~(space & np.append(True, space)[:len(raw)])
            raw, source = raw[kept], source[kept]
        if not len(raw):
            return b"", np.zeros(1, np.int32)
        source = np.repeat(source, np.where(raw == 32, 3, 1))
        marked = raw.tobytes().replace(b" ", SPACE.encode())
        if self.prefix:
            marked, source = SPACE.encode() + marked, np.append(np.repeat(source[:1], 3), source)
        source = np.append(source, np.int32(len(text)))
        if self.trim:
            while marked.endswith(SPACE.encode()):
                marked = marked[:-3]
        return marked, source[:len(marked) + 1]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text, with the begin and end ids, and the first and last byte (exclusive) of each."""
        sources = [text.encode("utf-8", "replace") for text in texts]
        normal = [self.normalised(text) for text in sources]
        found = self._plain.encode([text for text, _ in normal], num_threads=1)
        first, last = self.library.bos_id(), self.library.eos_id()
        for text, (_, source), pieces in zip(sources, normal, found):
            ids = np.array([first, *pieces, last], "<u4")
            cuts = source[np.append(0, np.cumsum(self.width[ids[1:-1]]))]
            yield ids, np.concatenate([[0], cuts[:-1], [len(text)]]), np.concatenate([[0], cuts[1:], [len(text)]])


@functools.cache
def codec(path: str) -> PieceCodec:
    """The model's codec, loaded once per worker."""
    return PieceCodec(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids, starts and ends of every text, with the model's begin and end ids.

    ``model`` is the path of a model file that every worker can read. ``ids``
    holds little-endian unsigned 32-bit numbers; piece i stands for the bytes
    from ``starts[i]`` up to ``ends[i]`` of the text in UTF-8. Of a character
    that takes several ids, the last one has the bytes. A null text is empty and
    gives the begin and end ids alone; repeated rows and rows without doc_id
    give a row each.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                ids, starts, ends = zip(*encoder.encode([text or "" for text in part.column("text").to_pylist()]))
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in (starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()), *lists],
                    ["doc_id", "ids", "starts", "ends"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def decoded(tokens: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and the text they decode to, for rows with ids as ``encoded`` gives them; null ids are none."""
    ship_package(tokens.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = codec(model).library
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                texts = [library.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_pieces(spark, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all documents' ids and of the texts that they decode to."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    back = decoded(encoded(read_table(spark, data_dir, "documents"), model), model)
    return back.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
