"""Entry points that apply the corpus operators to whole tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.credentials import find_secrets
from orderlens.llm.curriculum import mix_sources
from orderlens.llm.decontamination import benchmark_overlap
from orderlens.llm.exact_duplicates import equal_text_groups
from orderlens.llm.language import identify_languages, learn_profiles
from orderlens.llm.main_text import extract_main_text
from orderlens.llm.near_duplicates import near_duplicate_classes
from orderlens.llm.piece_encoding import decoded, encode_texts, load_model
from orderlens.llm.repeated_text import remove_repeats
from orderlens.llm.token_alignment import align_tokenizers
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.toxicity import fit_classifier, score_texts
from orderlens.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of them."""
    return benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each group stays."""
    return equal_text_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the training mix takes, and when."""
    return mix_sources(_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents, told apart by how many sources hold the same value."""
    return find_secrets(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of web pages, without menus, adverts and other boilerplate."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def _fold(id_col: str, folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a classifier that never saw the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    net = fit_classifier(*(table.where(_fold("doc_id", 5) != 0) for table in (docs, labels)))
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return score_texts(docs, net).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document in a word-level BPE vocabulary, and which documents exceed a context of 2,048."""
    return count_tokens(_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document in a SentencePiece vocabulary and the text they decode to, as digests to compare encodings by."""
    model = load_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(_table(spark, data_dir, "documents"), model)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(decoded("ids", model)).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece BPE line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, data_dir, "documents"), *(os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest components of all embeddings, each with unit variance."""
    return whiten(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from profiles that never saw the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(_fold("doc_id", 4) != 2))
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that differ in a few words, and which one of each class stays."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that also begin elsewhere."""
    return remove_repeats(_table(spark, data_dir, "documents")).drop("kept")
