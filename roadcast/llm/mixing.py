"""Mixing sources to target weights along a curriculum.

Every source has a weight at the start and at the end of training; in between
the weight changes evenly. Its share of all tokens follows from the mean
weight, limited to a few passes over the source. A document copy that begins
after so many tokens of its source is trained on when the integrated weight
schedule has asked for that many: inverting the schedule gives its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadcast.llm.rows import columns_of, free_name
from roadcast.llm.text import read_table, words
from roadcast.sources.workspace import written

MOST_PASSES = 3
TILT = 0.5
BINS = 4096


def repeating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources by code point (null last), as a curriculum.

    Weights of every other source fall by half their mean over training, the
    others rise as much, so that the mix changes while shares stay as weighted.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    tilt = F.when(rank % 2 == 1, TILT).otherwise(-TILT)
    weight = (rank - 1) % 3 + 1
    return sources.select("source", (weight * (1 + tilt)).alias("start_weight"),
                          (weight * (1 - tilt)).alias("end_weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Token target per source: its weighted share of all tokens, at most ``most_passes`` times its size.

    What sources beyond that limit cannot take is shared among the others by
    weight. In the order of limit to weight the limited sources come first, so
    running sums over this small table find them without iterating.
    """
    w = weights.withColumnRenamed("source", "of")
    table = (sizes.join(w, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
             .withColumn("most", F.lit(most_passes) * F.col("source_size")))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    table = (table.withColumn("left", F.sum("source_size").over(everything)
                              - F.coalesce(F.sum("most").over(before), F.lit(0)))
             .withColumn("open", F.sum("weight").over(everything)
                         - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
             .withColumn("level", F.when(F.col("left") / F.col("open") < F.col("most") / F.col("weight"),
                                         F.col("left") / F.col("open"))))
    # The first source under its limit sets the level for itself and all after it.
    level = F.min(F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(), "source", "level"))
    first = table.where("level is not null").agg(level["level"].alias("common"))
    return table.join(F.broadcast(first)).select(
        "source", "source_size", "start_weight", "end_weight",
        F.least(F.col("most").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias(
            "target"))


def _position(tokens: Column, target: Column, start: Column, end: Column) -> Column:
    """Time in [0, 1] at which a source's schedule has asked for so many of its target tokens."""
    asked = tokens / target * (start + end) / 2
    slope = end - start
    # start * t + slope * t**2 / 2 = asked, in the form that also holds for a slope of zero
    return F.least(F.lit(1.0), 2 * asked / (start + F.sqrt(F.greatest(start * start + 2 * slope * asked, F.lit(0.0)))))


def training_plan(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """One row per document: size, source_size, target, taken and the positions of its copies.

    Documents of a source follow each other in a fixed pseudo-random order. The
    mix passes over them until the source's target is met; the last document is
    then cut, so ``taken`` of all documents adds up to the target, rounded. A
    document without words, or not reached, has no positions. Weights default to
    ``repeating_weights``. Repeated rows are taken like different documents.
    """
    sized = written(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                                F.xxhash64("doc_id", F.lit("mix")).alias("turn"))
                    .withColumn("bin", F.pmod(F.shiftright("turn", 40), F.lit(BINS))), "document-sizes")
    # Running sums in two levels: over the bins of a source, then inside a bin, so a large source has many tasks.
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    by_bin = Window.partitionBy("source").orderBy("bin")
    offsets = bins.withColumn("offset", F.sum("bin_size").over(by_bin) - F.col("bin_size"))
    sizes = written(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), "source-sizes")
    targets = written(source_targets(sizes, weights or repeating_weights(sizes)), "source-targets")
    per_bin = offsets.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("bin").alias("of_bin"), "offset", "source_size", "target", "start_weight",
        "end_weight")
    inside = Window.partitionBy("source", "bin").orderBy("turn", "doc_id", "size")
    placed = (sized.withColumn("ahead", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
                               - F.col("size"))
              .join(per_bin, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin")))
              .withColumn("begin", F.col("offset") + F.col("ahead"))
              .withColumn("wanted", F.round("target").cast("long")))
    copies = F.when(F.col("size") > 0, F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES)), lambda k: F.col("begin") + k * F.col("source_size")),
        lambda at: at < F.col("wanted"))).otherwise(F.array().cast("array<bigint>"))
    return (placed.withColumn("starts", copies).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("starts", F.lit(0).cast("long"),
                    lambda total, at: total + F.least(F.col("size"), F.col("wanted") - at)).alias("taken"),
        F.transform("starts", lambda at: _position(at, F.col("target"), F.col("start_weight"), F.col("end_weight")))
        .alias("positions")))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents as the mix takes them, in training order, with the columns of ``docs``.

    A document appears once per pass that reaches it, always with its whole text.
    The copy in which its source's target is met is taken or left out, whichever
    comes nearer to the target; a source's only copy is always taken. Every row
    needs a doc_id of its own.
    """
    part = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))
    mixed, position = (free_name(name, docs.columns) for name in ("mixed_id", "mix_position"))
    plan = (training_plan(docs, weights).where("taken > 0")
            .select("doc_id", "size", "taken", F.posexplode("positions").alias("copy", "position"))
            .where((2 * part >= F.col("size")) | (F.col("position") == 0))
            .select(F.col("doc_id").alias(mixed), F.col("position").alias(position)))
    return (docs.join(plan, F.col("doc_id").eqNullSafe(F.col(mixed))).sort(position, "doc_id").select(columns_of(docs)))


def document_mix(spark, data_dir: str) -> DataFrame:
    """All documents with what the mix takes of them, in the order of their first use."""
    plan = training_plan(read_table(spark, data_dir, "documents"))
    return plan.withColumn("position", F.get("positions", F.lit(0))).orderBy(F.asc_nulls_last("position"), "doc_id")
