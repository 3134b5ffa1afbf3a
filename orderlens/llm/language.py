"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent one- to three-letter sequences of a language
by rank.  A document's own most frequent sequences are ranked in the same way;
the distance to a language is the sum of how far each is out of place in its
profile, and the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.words import blocks, mix, utf8

PROFILE = 300
#: Labelled documents per language that the profiles are learned from at most.
MAX_DOCS = 500
BLOCK_BYTES = 2 << 20
#: Letters all lie below this code point.
CODE_POINTS = 0x33480
GRAM_BITS = np.uint64(40)
GRAM = np.uint64((1 << 40) - 1)


def letters() -> np.ndarray:
    """The lower-case code point of each letter, 0 for all other characters."""
    table = np.zeros(CODE_POINTS + 1, np.uint32)
    for c in range(CODE_POINTS):
        if (x := chr(c)).isalpha():
            low = x.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def ranked_grams(texts: list[str], table: np.ndarray, top: int | None = PROFILE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, n-gram, count and rank of the ``top`` n-grams of each text, most frequent first.

    Sequences may begin or end with one word break but hold none inside; ties go by n-gram.
    """
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) + 1 for t in texts])
    code = table[np.minimum(chars, CODE_POINTS)]
    keep = (code > 0) | np.append(False, code[:-1] > 0)  # one break after each word
    code, text = code[keep].astype(np.uint64), text[keep]
    seed = np.uint64(0x9E3779B97F4A7C15)
    before = np.append(np.uint64(0), code[:-1])
    two = mix(before * seed + code + np.uint64(1))
    three = mix(np.append(two[:1], two[:-1]) * seed + code)
    word, inner = code > 0, before > 0
    keys = [(text << GRAM_BITS) | (g & GRAM) for g in (mix(code), two, three)]
    third = inner & np.append(False, text[1:] == text[:-1])
    keys = np.sort(np.concatenate([keys[0][word], keys[1][(word | inner)], keys[2][third]]))
    if not len(keys):
        return (np.zeros(0, np.int64),) * 4
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    count = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    of = (keys >> GRAM_BITS).astype(np.int64)
    order = np.argsort((of << 40) + ((1 << 39) - count), kind="stable")
    of, keys, count = of[order], keys[order], count[order]
    rank = np.arange(len(of)) - np.searchsorted(of, np.arange(len(texts)))[of]
    if top is not None:
        keep = rank < top
        of, keys, count, rank = of[keep], keys[keep], count[keep], rank[keep]
    return of, (keys & GRAM).astype(np.int64), count, rank


@dataclass
class Profiles:
    """Rank of each known n-gram in each language; absent ones have the largest rank."""

    names: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    table: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 where there is no letter or no profile."""
        of, gram, _, rank = ranked_grams(texts, self.table)
        n = np.bincount(of, minlength=len(texts))
        if not self.names:
            return ["und"] * len(texts), np.zeros(len(texts))
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        known = self.grams[at] == gram
        away = np.empty((len(texts), len(self.names)))
        for k in range(len(self.names)):
            place = self.ranks[at, k]
            out = np.where(known & (place < PROFILE), np.abs(place - rank), PROFILE)
            away[:, k] = np.bincount(of, out, minlength=len(texts)) / np.maximum(n, 1) / PROFILE
        best = away.argmin(1)
        near = np.sort(away, 1)
        score = 1 - near[:, 0] / np.maximum(near[:, 1], 1e-9) if len(self.names) > 1 else 1 - near[:, 0]
        return [self.names[b] if m else "und" for b, m in zip(best, n)], np.where(n > 0, np.clip(score, 0, 1), 0.0)


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = MAX_DOCS) -> Profiles:
    """Profiles from up to ``max_docs`` documents of each language, chosen by a hash of their id.

    Rows without text or language are not used.  The n-grams are counted in Spark;
    the driver gets ``PROFILE`` rows per language.
    """
    table = letters()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("id is not null and text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = rows.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= max_docs).select("id").distinct()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                texts = batch.column(0).filter(pa.array(langs == lang)).to_pylist()
                _, gram, count, _ = ranked_grams(["\n".join(texts)], table, None)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram, pa.int64()), pa.array(count, pa.int64())], ["lang", "gram", "n"])

    counts = rows.join(F.broadcast(picked), "id").select("text", "lang").mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("rank", rank).where(F.col("rank") < PROFILE).select("lang", "gram", "rank").toArrow()
    langs, gram = top["lang"].to_pylist(), top["gram"].to_numpy()
    names = sorted(set(langs))
    known = np.unique(gram)
    ranks = np.full((max(1, len(known)), len(names)), PROFILE)
    ranks[np.searchsorted(known, gram), [names.index(x) for x in langs]] = top["rank"].to_numpy()
    return Profiles(names, known, ranks, table)


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``, the lead of the nearest language over the next.

    Texts that are null or have no letter get ``und`` and 0.
    """

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            parts = [profiles.nearest([t or "" for t in texts[i:j].to_pylist()]) for i, j, _, _ in blocks(*utf8(texts), BLOCK_BYTES)]
            names = [x for p in parts for x in p[0]]
            scores = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(nearest, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)
