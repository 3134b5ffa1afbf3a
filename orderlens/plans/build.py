"""Write-side jobs: build and store the fact with its stage counts, export it as CSV.

The fact is written once; the sixteen stage row counts are recorded beside
it from a narrow pass over key columns, and callers get the stored copy
read back, so later work reads the written table instead of rebuilding it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.relational import select_available
from orderlens.plans import fact as B
from orderlens.sources.readers import Sources, load_sources
from orderlens.sources.schemas import FACT_COLUMNS, ORDER_FACT
from orderlens.sources.sinks import read_table, write_table

# Stands for a quoted empty field while reading CSV back (a control character
# that never occurs in exported text).
EMPTY_MARK = "\u0001"



@dataclass
class BuildResult:
    fact: DataFrame
    stage_counts: DataFrame
    path: str


# The exports that the fact is built from.
FACT_SOURCES = ["order_headers", "order_items", "products", "category_translation", "order_reviews", "order_payments", "sellers", "customers"]


def write_order_fact(src: Sources, path: str, fmt: str = "parquet", replace: bool = False) -> BuildResult:
    """Build the fact, write it to ``path`` and record the stage counts beside it.

    ``replace`` allows replacing an earlier copy at ``path``.

    The stored table has the fact's columns in their order.

    The stage counts come from key multiplicities (see
    :func:`orderlens.plans.fact.fact_stage_counts`), a pass over the key
    columns only, so recording them costs far less than the build itself.
    Returns the stored fact read back from ``path`` and the stored counts.
    """
    spark: SparkSession = src.spark
    write_table(B.order_fact(src), path, fmt, replace=replace)
    counts_path = f"{path}_stage_counts"
    write_table(B.fact_stage_counts(src).coalesce(1), counts_path, "parquet", replace=replace)
    stored = read_table(spark, path, ORDER_FACT, fmt).select(*FACT_COLUMNS)
    return BuildResult(stored, spark.read.parquet(counts_path), path)


def order_fact_through_csv(src: Sources, exports: str, path: str, replace: bool = False) -> DataFrame:
    """Write the sources as CSV exports below ``exports``, build the fact from those files and store it at ``path``."""
    for name in FACT_SOURCES:
        write_table(src.table(name), f"{exports}/{name}.csv", "csv", replace=replace)
    built = B.order_fact(load_sources(src.spark, exports, fmt="csv"))
    write_table(select_available(built, FACT_COLUMNS), path, replace=replace)
    return src.spark.read.schema(built.schema).parquet(path)


def export_fact_csv(fact: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write the fact as a headered CSV folder and return it read back with fact types.

    Null is an empty field and an empty string a quoted ``""``, so both
    survive the round trip; white space and line breaks inside fields are
    kept.  The header is checked against the fact's column names on read.
    Spark's reader would map a quoted empty field to null as well, so it is
    read as a marker character and turned back into the empty string.
    """
    write_table(fact.select(*FACT_COLUMNS), path, "csv", replace=replace)
    raw = (
        fact.sparkSession.read.schema(ORDER_FACT)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    restored = [
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in ORDER_FACT.fields
    ]
    return raw.select(*restored)
