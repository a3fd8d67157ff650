import os

import pytest
from pyspark.sql import types as T

from roadcast.sources.hashstore import FolderHashStore

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_hash_store_keeps_the_later_write_of_two_writers(spark, scratch):
    store = FolderHashStore(os.path.join(scratch, "store"))
    entry = lambda value: spark.createDataFrame([("k", "f", value)], "hash_key string, field string, value string")
    store.write(entry("9"))
    store.write(entry("1"))
    store.compact(spark)
    assert [r.value for r in store.read(spark).collect()] == ["1"]
