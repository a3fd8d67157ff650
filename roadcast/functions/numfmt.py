"""Plain decimal text of doubles for the human-readable training report.

Each number is written as the shortest decimal that reads back as the same
double, with at least one digit after the point and never an exponent
(5.0, -59.0, 33.333333333333336). numpy's positional formatter produces the
exact shortest form, which the JVM's string cast does not always do, so this
runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain(x: float) -> str:
    """Shortest round-trip decimal text without exponent."""
    return np.format_float_positional(float(x), unique=True, trim="0")


@F.pandas_udf(T.StringType())
def _plain_number(values: pd.Series) -> pd.Series:
    return values.map(lambda x: None if pd.isna(x) else plain(x))


@F.pandas_udf(T.StringType())
def _plain_list(values: pd.Series) -> pd.Series:
    return values.map(lambda xs: None if xs is None else ",".join(plain(x) for x in xs))


def plain_number(col: Column) -> Column:
    return _plain_number(col.cast("double"))


def plain_list(col: Column) -> Column:
    """Comma-joined plain text of an array of doubles."""
    return _plain_list(col)
