"""Exact duplicates, with the frequent texts split off before any shuffle.

A Misra-Gries pass over the text digests finds the few that may be frequent.
Their true counts and surviving rows are then computed and broadcast, so their
copies are resolved where they lie; only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadcast.llm.text import fold_case, read_table
from roadcast.sources.workspace import written

SUPPORT = 0.002


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they match after folding A-Z; a null text counts as
    empty. The largest doc_id of equal texts is kept. Rows that repeat a doc_id
    with the same text share one verdict; a null doc_id is kept only in a group
    without any other. At most ``2 / support`` digests are ever broadcast.
    """
    digests = written(docs.select(
        "doc_id", F.unhex(F.sha2(fold_case(F.coalesce("text", F.lit(""))), 256)).alias("digest")), "text-digests")
    frequent = (digests.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], support)
                .select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest")))
    winners = (digests.join(F.broadcast(frequent), "digest").groupBy("digest")
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    winners = written(winners, "frequent-texts")
    resolved = digests.join(F.broadcast(winners), "digest")
    same_text = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(winners), "digest", "left_anti")
            .withColumn("keep_id", F.max("doc_id").over(same_text))
            .withColumn("group_size", F.count("*").over(same_text)))
    return resolved.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
