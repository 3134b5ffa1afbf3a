"""Timestamp validation: quarantine every raw value that does not parse.

A value is bad when it is present but is not a valid calendar time written
exactly 'yyyy-MM-dd HH:mm:ss' (the empty string is bad, null is not).  The
fact build reads bad values as null; this report keeps them for follow-up.
One narrow pass per table: the checked columns are unpivoted into
(column, value) pairs and filtered, so the scan reads only those columns
and the row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.relational import union_all
from orderlens.sources.readers import Sources
from orderlens.sources.schemas import TIMESTAMP_COLUMNS


def bad_timestamps(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per bad timestamp value: table, column, row key (first column), raw text."""
    key = df.columns[0]
    pairs = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias(
            "x"
        ),
    )
    return pairs.filter(C.is_bad_timestamp(F.col("x.raw_value"))).select(
        F.lit(table_name).alias("table_name"),
        F.col("x.column_name").alias("column_name"),
        "row_key",
        F.col("x.raw_value").alias("raw_value"),
    )


def timestamp_quarantine(src: Sources) -> DataFrame:
    """Bad timestamp values of order headers, order items and reviews."""
    return union_all([bad_timestamps(src.table(t), t, cols) for t, cols in TIMESTAMP_COLUMNS.items()])
