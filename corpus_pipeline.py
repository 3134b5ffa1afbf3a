"""From raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes the documents that the one before
it kept, and ``run`` writes them as Parquet in between, so a lost executor never
costs more than the current stage.  All stages but the last return the
columns of the documents; the last one returns the documents in training order,
once for each use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.curriculum import training_order
from orderlens.llm.decontamination import drop_contaminated
from orderlens.llm.exact_duplicates import drop_equal_texts
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.toxicity import drop_toxic, fit_classifier
from orderlens.llm.work import WorkTables


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a classifier trained on the ``labels`` table rates toxic."""
    return drop_toxic(docs, fit_classifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each distinct text."""
    return drop_equal_texts(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of an item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents by their source's target weight and puts them in training order."""
    return training_order(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``data_dir``."""
    work = WorkTables(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, data_dir), f"stage-{k}")
    return docs
