"""Seeded, repeatable train/test split by a hash of target and minute.

A sample is a training row when the first eight hex digits of
MD5('<seed>|<target_id>|<minute slot>'), read as an unsigned integer, are
below ``train_share * 100`` modulo 100. The rule depends on nothing but the
key, so the split is the same on any number of cores or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.timefmt import minute_slot


def split_hash(target_id: Column, bucket_ts: Column, seed: int = 11) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), target_id, minute_slot(bucket_ts).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def is_train(target_id: Column, bucket_ts: Column, seed: int = 11, train_share: float = 0.6) -> Column:
    threshold = int(round(train_share * 100))
    return (split_hash(target_id, bucket_ts, seed) % 100) < threshold
