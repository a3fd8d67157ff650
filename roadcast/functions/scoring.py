"""Linear scoring of feature arrays with per-class weights, inside the JVM.

margin[c] = intercepts[c] + sum_j weights[c][j] * features[j], summed left to
right. The class is the smallest c with the largest margin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def margins(weights: Column, intercepts: Column, features: Column) -> Column:
    def class_margin(w: Column, c: Column) -> Column:
        dot = F.aggregate(F.zip_with(w, features, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        return F.get(intercepts, c) + dot

    return F.transform(weights, class_margin)


def best_class(m: Column) -> Column:
    """Smallest index of the largest margin."""
    return (F.array_position(m, F.array_max(m)) - 1).cast("int")


def log_loss(m: Column, label: Column) -> Column:
    """-ln softmax(m)[label], computed stably."""
    top = F.array_max(m)
    total = F.aggregate(F.transform(m, lambda x: F.exp(x - top)), F.lit(0.0), lambda acc, x: acc + x)
    return F.log(total) + top - F.get(m, label)
