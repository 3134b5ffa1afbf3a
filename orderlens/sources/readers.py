"""Readers for the raw marketplace exports.

Every source is read with its declared schema and bound by column name.
Parquet binds by name natively; for CSV exports the header is read as text,
the usual missing-value tokens become null and each declared column is
``try_cast`` by name, so reordered headers and junk values never shift or
fail a column.  A missing table is an error: a build over a partial set of
exports would silently produce wrong facts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.operators.relational import union_all
from orderlens.sources.schemas import SOURCE_SCHEMAS

# Text that CSV exports use for a missing value, compared exactly.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

log = logging.getLogger(__name__)


class MissingSourceError(FileNotFoundError):
    """Raised when a required source table cannot be found."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; columns bind by name."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        raise MissingSourceError(path) from exc
    return df


def csv_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a CSV export by their header line, from one pass over first lines."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    first = lines.filter(F.col("file_block_start") == 0).groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.orderBy("file_path").collect():
        files.setdefault(row["header"].rstrip("\r"), []).append(unquote(row["file_path"]))
    return files


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV export and bind the declared columns by name.

    ``path`` is a file or a folder.  Files are read in groups of equal headers, so each may
    order its columns its own way and have others besides.  Quoted fields may hold
    commas, doubled quotes and line breaks, and a byte-order mark is ignored.  A declared
    column that a file lacks is null there, with a warning.
    """
    try:
        files = csv_headers(spark, path)
    except AnalysisException as exc:
        raise MissingSourceError(path) from exc
    parts = []
    for group in files.values():
        raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "UTF-8").csv(group)
        raw = raw.toDF(*(c.removeprefix("\ufeff") for c in raw.columns))
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            log.warning("columns missing in %s and read as null: %s", group[0], missing)
        parts.append(raw.select(*(F.lit(None).cast(f.dataType).alias(f.name) if f.name in missing else _typed(f) for f in schema.fields)))
    return union_all(parts) if parts else spark.createDataFrame([], schema)


def _typed(field: T.StructField) -> Column:
    """A text column as its declared type; missing-value tokens and junk numbers are null."""
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.when(~text.isin(MISSING_TOKENS), text).alias(field.name)
    number = F.trim(text)
    return F.when(~number.isin(MISSING_TOKENS), number.try_cast(field.dataType)).alias(field.name)


def read_source(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named source table from ``data_dir``."""
    schema = SOURCE_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return read_parquet(spark, path, schema)


@dataclass
class Sources:
    """The raw exports, each a lazy DataFrame.

    Tables are read on first use, so a job that never touches geolocation
    never scans it.
    """

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    def as_stored(self, name: str) -> DataFrame:
        """A source table with every column the file has, as stored (for audits)."""
        path = table_path(self.data_dir, name, self.fmt)
        try:
            if self.fmt == "csv":
                return self.spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            raise MissingSourceError(path) from exc

    def has(self, name: str) -> bool:
        try:
            self.table(name)
            return True
        except MissingSourceError:
            return False

    order_headers = property(lambda self: self.table("order_headers"))
    order_items = property(lambda self: self.table("order_items"))
    order_payments = property(lambda self: self.table("order_payments"))
    order_reviews = property(lambda self: self.table("order_reviews"))
    customers = property(lambda self: self.table("customers"))
    products = property(lambda self: self.table("products"))
    sellers = property(lambda self: self.table("sellers"))
    geolocation = property(lambda self: self.table("geolocation"))
    category_translation = property(lambda self: self.table("category_translation"))
    delivery_quotes = property(lambda self: self.table("delivery_quotes"))


def load_sources(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Sources:
    """All raw exports under ``data_dir`` (``<name>.parquet`` or ``<name>.csv``)."""
    return Sources(spark, data_dir, fmt)


class FrameSources(Sources):
    """Sources backed by DataFrames already in hand (tests, incremental runs)."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        super().__init__(spark, "<frames>")
        self._cache.update(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            raise MissingSourceError(name)
        return self._cache[name]

    def as_stored(self, name: str) -> DataFrame:
        return self.table(name)
