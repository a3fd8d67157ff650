"""Telling apart rows of a stored table whose ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadcast.sources.workspace import written

ROWS_PER_FILE = 40  # bits of a row's number that count the rows of its file


def free_name(name: str, columns: list[str]) -> str:
    """The name, with underscores added until no column has it; case is ignored, as Spark does."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def columns_of(docs: DataFrame) -> list[Column]:
    """All columns, whatever characters their names have."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


class NumberedRows:
    """Documents read from files, with a number of its own for every row in place of its doc_id.

    The number follows from the row's place in its file, so it is the same each
    time the files are read, for equal rows and rows without doc_id as well.
    ``rows`` goes to an operator; ``restored`` gives the result its doc_ids back.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._id, path, row, file = (free_name(name, docs.columns) for name in ("own_id", "in_file", "in_row", "file_number"))
        placed = docs.select(*columns_of(docs), F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(row))
        files = written(placed.select(path).distinct().select(
            path, F.row_number().over(Window.orderBy(path)).cast("long").alias(file)), "file-numbers")
        number = F.shiftleft(F.col(file), ROWS_PER_FILE) + F.col(row)
        self.rows = (placed.join(files, path).withColumn(self._id, F.col("doc_id")).withColumn("doc_id", number)
                     .drop(path, row, file))

    def restored(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("doc_id", F.col(self._id)).select(columns_of(self._docs))

    def kept(self, ids: DataFrame) -> DataFrame:
        """The documents whose rows have one of the numbers in ``ids``."""
        return self.restored(self.rows.join(ids.select("doc_id"), "doc_id", "left_semi"))
