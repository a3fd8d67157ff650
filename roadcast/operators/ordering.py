"""Order-dependent operators that stay parallel when one group is huge.

* ``prefix_max_before``: the largest value among earlier rows of the same
  sequence (a topic partition ordered by offset). The sequence is cut into
  blocks of consecutive order values; block maxima, prefixed the same way one
  level up, give the maximum over earlier blocks, and a window inside each
  block gives the rest, so no task holds more than one block.
* ``top_k``: the k first rows per group. Rows are spread over salted
  sub-groups, each keeps its own k first, and the final pick runs over at
  most k x salts rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(df: DataFrame, seq_col: str, order_col: str, value_col: str,
                      out_col: str = "prev_max", block_size: int = 100_000, levels: int = 2) -> DataFrame:
    """Add ``out_col``: max(value) over rows of the same sequence with a smaller order value.

    Null when there is no earlier row. Order values must be unique per
    sequence. Rows are cut into blocks of ``block_size`` consecutive order
    values; the maximum of earlier blocks comes from the same operator applied
    to the block maxima (``levels`` deep), and a window inside each block
    gives the rest. Every window holds at most ``block_size`` rows, except the
    top level, which holds (rows per sequence) / block_size ** levels.
    """
    block, bmax, prior, within = (f"_block{levels}", f"_bmax{levels}", f"_prior{levels}", f"_within{levels}")
    blocked = df.withColumn(block, F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))
    block_max = blocked.groupBy(seq_col, block).agg(F.max(value_col).alias(bmax))
    if levels > 1:
        earlier = prefix_max_before(block_max, seq_col, block, bmax, prior, block_size, levels - 1).drop(bmax)
    else:
        earlier_blocks = Window.partitionBy(seq_col).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        earlier = block_max.select(seq_col, block, F.max(bmax).over(earlier_blocks).alias(prior))
    earlier_rows = Window.partitionBy(seq_col, block).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = blocked.withColumn(within, F.max(value_col).over(earlier_rows))
    joined = inside.join(earlier, [seq_col, block], "left")
    return joined.withColumn(out_col, F.greatest(prior, within)).drop(block, prior, within)


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int, rank_col: str = "rank",
          salt_col: str | None = None, salts: int = 32) -> DataFrame:
    """Keep the ``k`` first rows of each group by ``order_cols``, numbered from 1."""
    salt = F.pmod(F.xxhash64(F.col(salt_col) if salt_col else F.monotonically_increasing_id()), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    firsts = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return firsts.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
