"""Text expressions and table helpers that the corpus operators share.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return. Only A-Z are folded when case is ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The text's words in order; none for a null text."""
    spaced = F.coalesce(text, F.lit(""))
    for space in SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def fold_case(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body mentions it."""
    return F.transform(F.array(value), body)[0]
