"""Grouping spelling variants of the words of a corpus.

Letters are hashed to a few symbols, which turns the vocabulary into a much
smaller one of reduced words. Every reduced word generates all strings within
one edit over that small alphabet, which are joined with the reduced
vocabulary. Words whose reduced forms meet are then compared letter by letter.
One edit changes at most one symbol of the reduced word, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.text import fold_case
from roadcast.session import ship_package
from roadcast.sources.workspace import written

SYMBOLS = 6
LETTERS = r"([A-Za-zÀ-ÿ]+)"
SHORTEST = 5
RAREST = 3
OUTWEIGHS = 2  # how many times as frequent a word's accepted form must be
BASE = SYMBOLS + 1  # odd, so that its powers can be undone modulo 2**64
INVERSE = np.uint64(pow(BASE, -1, 2**64))
EXACT_LENGTH = 22  # reduced words up to this length have different numbers


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every maximal run of Latin letters in the texts, A-Z in lower case; none for a null text."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(fold_case(F.col("text")), F.lit(LETTERS))).alias("word"))


def reduced(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their letters as symbols from 1 on, a row per word."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words[i] for i in places).encode("utf-32-le"), np.uint32)
        yield places, (letters.reshape(-1, length).astype(np.uint64) * np.uint64(337) % np.uint64(1009)
                       % np.uint64(SYMBOLS) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    return np.array([pow(BASE, i, 2**64) for i in range(length)], np.uint64)


def codes(symbols: np.ndarray) -> np.ndarray:
    """Each reduced word as a number with one digit per symbol."""
    return (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def neighbourhood(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every reduced word within one edit of each row of symbols, itself included, each once."""
    count, length = symbols.shape
    power = _powers(length + 1)
    head = np.zeros((count, length + 1), np.uint64)
    np.cumsum(symbols * power[:-1], axis=1, dtype=np.uint64, out=head[:, 1:])
    whole = head[:, -1:]
    edge = np.ones((count, 1), bool)
    rows, found = [np.arange(count)], [whole[:, 0]]

    def add(numbers: np.ndarray, wanted: np.ndarray) -> None:
        rows.append(np.nonzero(wanted)[0])
        found.append(numbers[wanted])

    # Of a run of equal symbols the last is dropped; a symbol is put in behind its equals, not before them.
    add(head[:, :-1] + (whole - head[:, 1:]) * INVERSE, np.append(symbols[:, :-1] != symbols[:, 1:], edge, axis=1))
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        other = symbols != symbol
        add(whole + (symbol - symbols) * power[:-1], other)
        add(head + symbol * power + (whole - head) * np.uint64(BASE), np.append(other, edge, axis=1))
    row, number = np.concatenate(rows), np.concatenate(found)
    if length >= EXACT_LENGTH:
        row, number = np.unique(np.stack([row.astype(np.uint64), number]), axis=1)
    return row, number


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code = np.empty(batch.num_rows, np.uint64)
        for places, symbols in reduced(batch.column("word").to_pylist()):
            code[places] = codes(symbols)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code.view(np.int64))], [*batch.schema.names, "code"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code = batch.column("code").to_numpy()
        for places, symbols in reduced(batch.column("word").to_pylist()):
            step = 1 + 100_000 // symbols.shape[1] ** 2  # keeps the arrays small for long words too
            for first in range(0, len(places), step):
                some = slice(first, first + step)
                row, number = neighbourhood(symbols[some])
                yield pa.RecordBatch.from_arrays([pa.array(code[places[some]][row]), pa.array(number.view(np.int64))],
                                                 ["code", "near_code"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of different words of (word, n) that one edit turns into each other.

    An edit inserts, deletes or replaces one code point. Each pair comes in both directions.
    """
    ship_package(vocabulary.sparkSession)
    words = written(vocabulary.select("word", "n").mapInArrow(_coded, "word string, n long, code long"), "reduced-words")
    # One word stands for all that reduce to the same symbols.
    meeting = (words.groupBy("code").agg(F.min("word").alias("word")).mapInArrow(_neighbours, "code long, near_code long")
               .join(words.select(F.col("code").alias("near_code")).distinct(), "near_code"))
    near = words.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (written(meeting, "meeting-reductions").join(words.select("code", "word"), "code").join(near, "near_code")
            .where((F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "near", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms of (word, form) lead. Each pass doubles the steps that are taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = written(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = longer.select("word", "root")
        if not longer.where("moved").limit(1).count():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n and root for every word of a corpus that is long and frequent enough.

    ``words`` has a row per occurrence of a ``word``; words of at least 5 code
    points and 3 occurrences count, null ones don't. n_near is the number of
    words one edit away. ``form`` is the most frequent of them (ties: the first
    by code point) if it is at least twice as frequent as the word, else null.
    ``root`` is reached by following forms to the last, the word itself if it
    has none. No words give no rows.
    """
    vocabulary = written(words.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= RAREST), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    accepted = -F.col("best.rank") >= OUTWEIGHS * F.col("n")
    judged = written(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(accepted, F.col("best.near")).alias("form"),
        F.when(accepted, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
