"""Sinks: write tables and reports.

Writes go through Spark's committer, so a job that dies half-way leaves the
previous copy or nothing, never a mix.  A write never replaces an existing
path unless the caller says so with ``replace=True``; the jobs do that only
for the folders they own under the shared job folder, so a path handed in
by a user is never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.readers import read_csv, read_parquet


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    replace: bool = False,
) -> None:
    """Write ``df`` to ``path`` as Parquet or headered CSV.

    Fails if ``path`` exists, unless ``replace`` is set, in which case the
    earlier copy is replaced.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        csv_writer(writer).csv(path)
    else:
        writer.parquet(path)


def csv_writer(writer):
    """CSV options that keep text faithful for spreadsheet and BI tools.

    Fields are quoted only when they hold a comma, quote or line break, and a
    quote inside a field is doubled (RFC 4180).  Leading and trailing white
    space is kept, a null is an empty field and an empty string is written
    as ``""`` so the two stay distinguishable.
    """
    return (
        writer.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
    )


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return read_parquet(spark, path, schema)


def write_report(
    tables: dict[str, DataFrame], folder: str, fmt: str = "parquet", replace: bool = False
) -> dict[str, str]:
    """Write each named result table of a report under ``folder``.

    Returns the path of every table written.  Result tables are small
    summaries, so each is coalesced to a single file.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_table(df.coalesce(1), path, fmt, replace=replace)
        paths[name] = path
    return paths
