"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns the packed pieces. ``run`` writes every
stage to the shared work folder, so no stage repeats the work of another. A stage
decides on rows, not on doc_ids, so repeated and missing ids do no harm; its
documents must be read from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.exact_dedup import exact_duplicates
from roadcast.llm.mixing import mixed_documents
from roadcast.llm.ngram_join import near_duplicates
from roadcast.llm.packing import VOCABULARY, packed_sequences
from roadcast.llm.quality import quality_verdicts
from roadcast.llm.rows import NumberedRows
from roadcast.llm.text import read_table
from roadcast.sources.workspace import written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    numbered = NumberedRows(docs)
    return numbered.kept(quality_verdicts(numbered.rows).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    numbered = NumberedRows(docs)
    return numbered.kept(exact_duplicates(numbered.rows).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    numbered = NumberedRows(docs)
    return numbered.kept(near_duplicates(numbered.rows).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    numbered = NumberedRows(docs)
    return numbered.restored(mixed_documents(numbered.rows))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Spark reads large files first; the training order is that of the files' names and of the rows in them.
    name = F.col("_metadata.file_name")
    docs = docs.select("doc_id", "text", F.length(name).alias("digits"), name.alias("file"), F.col("_metadata.row_index").alias("row")).sort(
        "digits", "file", "row")
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
