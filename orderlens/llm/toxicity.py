"""Toxicity scores from a convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so unseen words of a known stem count as well.  Filters of several
widths slide over the words, each keeps its largest response in the text, and a
linear layer turns these into a score.  One entry of each vector starts as the evidence
that the word is typical of toxic texts, so that few examples suffice.

All labelled documents take part in training.  They are spread at random over
shards.  In each round every shard trains the network on its own documents, and
the mean of the shards' weights starts the next round.  Word counts and thresholds
are sums over the shards.  Scoring runs on all words of all texts.

Languages differ in how strong a response a harmless text gives.  The text's
language is guessed from its words, and each language has its own threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import Words, blocks, utf8

#: Bytes of documents per shard; each shard sends the weights of the whole network in every round.
SHARD_BYTES = 64 << 20
BUCKETS = 1 << 16
PREFIXES = (4, 6)
SIZE = 8
WIDTHS = (1, 2, 4, 8)
FILTERS = 8
PAD = max(WIDTHS) - 1
#: Times that the shards train and their weights are averaged.
ROUNDS = 3
#: Steps of a shard in a round at least; a small shard goes over its documents again.
STEPS = 40
RATE = 0.01
#: Characters of the documents in one training step.
BATCH_CHARS = 250_000
#: Logits are counted in bins of this width to find thresholds, from -LIMIT to LIMIT.
BIN, LIMIT = 1 / 128, 30
#: Labelled documents that hold a bucket before it gets a vector of its own.
MIN_DOCS = 3
#: Standard errors from which on a bucket counts as typical of toxic texts before training.
SURE = 3


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Embedding buckets of the words (words x features; bucket 0 is padding) with ``PAD`` rows after each text, and where texts begin."""
    first = words.first + PAD * np.arange(len(words.first))
    ids = np.zeros((first[-1], 1 + len(PREFIXES)), dtype=np.int32)
    text = np.repeat(np.arange(len(first) - 1), np.diff(words.first))
    at = np.arange(len(text)) + PAD * text
    for k, h in enumerate(words.hashes(PREFIXES)):
        ids[at, k] = (h + np.uint64(k)) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return ids, first


@dataclass
class Classifier:
    """Weights of the network, a language mark per bucket and a threshold per language."""

    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    marks: np.ndarray
    thresholds: np.ndarray

    def respond(self, ids: np.ndarray, first: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Largest response of each filter per text (and the window that gave it), and the word vectors."""
        v = self.vectors[ids[:, 0]]
        for k in range(1, ids.shape[1]):
            v += self.vectors[ids[:, k]]
        top, where = [], []
        for w, f in self.filters.items():
            r = v @ f[0]
            for j in range(1, w):
                r[:-j] += v[j:] @ f[j]
            best = np.maximum.reduceat(r, first[:-1], axis=0)
            if places:
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                row, col = np.nonzero(r == best[text])
                at = np.zeros(best.shape, dtype=np.int64)
                at[text[row[::-1]], col[::-1]] = row[::-1]
                where.append(at)
            top.append(best)
        return np.hstack(top), where, v

    def logits(self, top: np.ndarray) -> np.ndarray:
        return np.maximum(top + self.bias, 0) @ self.out[:-1] + self.out[-1]

    def language(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The language whose typical words are most frequent in each text; the last entry stands for none."""
        n = len(self.thresholds)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        votes = np.bincount(text * n + self.marks[ids[:, 0]], minlength=(len(first) - 1) * n).reshape(-1, n)[:, : n - 1]
        return np.where(votes.sum(1) > 0, votes.argmax(1), n - 1) if n > 1 else np.zeros(len(first) - 1, int)

    def score(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        z = self.logits(self.respond(ids, first)[0]) - self.thresholds[self.language(ids, first)]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Batch:
    """Labelled texts as embedding buckets; ``judge`` marks those that set the thresholds instead of the weights."""

    ids: np.ndarray
    first: np.ndarray
    toxic: np.ndarray
    langs: list[str | None]
    judge: np.ndarray


#: A labelled document: text, label, language and whether it sets thresholds.
Labelled = tuple[str | None, int, str | None, bool]
#: Runs a function on the documents of every shard and adds up the named results.
Summed = Callable[[Callable[[Iterable[Labelled]], dict]], dict]


def _batches(rows: Iterable[Labelled]) -> Iterator[Batch]:
    part, chars = [], 0

    def batch() -> Batch:
        texts, toxic, langs, judge = zip(*part)
        return Batch(*word_features(Words(*utf8(pa.array(texts, pa.large_string())))), np.array(toxic, np.float32), list(langs), np.array(judge, bool))

    for row in rows:
        part.append(row)
        chars += len(row[0] or "") + 1
        if chars >= BATCH_CHARS:
            yield batch()
            part, chars = [], 0
    if part:
        yield batch()


def _add(a: dict, b: dict) -> dict:
    """Sums of the entries of two results; an entry may be missing in one."""
    return a | {k: a[k] + v if k in a else v for k, v in b.items()}


def _count(rows: Iterable[Labelled]) -> dict:
    """Documents per label, and those that hold each bucket, by what they are for; words per language and bucket."""
    total: dict = {}
    for b in _batches(rows):
        text = np.repeat(np.arange(len(b.toxic)), np.diff(b.first))
        held = np.unique((text[:, None] * BUCKETS + b.ids).ravel())
        for judge in (False, True):
            for y in (0, 1):
                chosen = (b.judge == judge) & (b.toxic == y)
                n = np.bincount(held[chosen[held // BUCKETS]] % BUCKETS, minlength=BUCKETS)
                total = _add(total, {("rows", judge, y): int(chosen.sum()), ("docs", judge, y): n})
        for lang in {x for x in b.langs if x}:
            own = np.array([x == lang for x in b.langs])
            total = _add(total, {("words", lang): np.bincount(b.ids[own[text], 0], minlength=BUCKETS)})
    return total


def _language_marks(words: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """For each bucket the language that it is typical of, or the number of languages."""
    names = sorted(words)
    marks = np.full(BUCKETS, len(names))
    total = sum((words[x] / words[x].sum() for x in names), np.zeros(BUCKETS))
    for k, x in enumerate(names):
        share = words[x] / words[x].sum()
        marks[(share > 1e-3) & (share > 0.8 * total)] = k
    marks[0] = len(names)
    return names, marks


def _evidence(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """How surely each bucket is more frequent in toxic texts: log odds in standard errors, about 1 where chance is ruled out."""
    counts = np.array([clean, toxic]) + 0.5
    odds = np.log(counts[1] / (n_toxic + 1)) - np.log(counts[0] / (n_clean + 1))
    sure = np.maximum(odds, 0) / np.sqrt((1 / counts).sum(0))
    return np.minimum((sure / SURE) ** 3, 2)


def _best_threshold(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best F1 for label 1, in the middle of the gap it lies in, from texts per bin of logits."""
    bins = np.flatnonzero(clean + toxic)[::-1]
    hits = np.cumsum(toxic[bins])
    k = int(np.argmax(2 * hits / (np.cumsum((clean + toxic)[bins]) + toxic.sum())))
    low = bins[k + 1] if k + 1 < len(bins) else bins[k] - 1 / BIN
    return float((bins[k] + low) / 2 * BIN - LIMIT)


def _params(net: Classifier) -> dict:
    return {"vectors": net.vectors, "bias": net.bias, "out": net.out} | net.filters


def _practice(rows: Iterable[Labelled], rng: np.random.Generator) -> Iterator[Batch]:
    """All batches once; if these are less than ``STEPS``, again until there are as many."""
    kept, n = [], 0
    for n, batch in enumerate(_batches(r for r in rows if not r[3]), 1):
        if n < STEPS:
            kept.append(batch)
        yield batch
    while 0 < n < STEPS:
        for k in rng.permutation(len(kept)):
            n += 1
            yield kept[k]


def _improve(net: Classifier, known: np.ndarray, rows: Iterable[Labelled], seed: int) -> dict:
    """Trains a copy of the network by Adam and returns its weights, times the documents or words that they were trained on."""
    net = Classifier(net.vectors.copy(), {w: f.copy() for w, f in net.filters.items()}, net.bias.copy(), net.out.copy(), net.marks, net.thresholds)
    params = _params(net)
    moments = {k: (np.zeros_like(p), np.zeros_like(p)) for k, p in params.items()}
    held, n = np.zeros(BUCKETS, np.float32), 0
    for step, b in enumerate(_practice(rows, np.random.default_rng(seed)), 1):
        held += np.bincount(b.ids.ravel(), minlength=BUCKETS).astype(np.float32)
        n += len(b.toxic)
        top, where, v = net.respond(b.ids, b.first, places=True)
        hidden = np.maximum(top + net.bias, 0)
        p = 1 / (1 + np.exp(-np.clip(hidden @ net.out[:-1] + net.out[-1], -30, 30)))
        error = ((p - b.toxic) * np.where(b.toxic > 0, 3, 1) / len(b.toxic)).astype(np.float32)
        back = error[:, None] * net.out[:-1] * (hidden > 0)
        grads = {"bias": back.sum(0), "out": np.append(hidden.T @ error, error.sum()), "vectors": np.zeros_like(net.vectors)}
        for k, (w, f) in enumerate(net.filters.items()):
            g = back[:, k * FILTERS : (k + 1) * FILTERS]
            grads[w] = np.zeros_like(f)
            for j in range(w):
                at = np.minimum(where[k] + j, len(b.ids) - 1)
                grads[w][j] = np.einsum("tfs,tf->sf", v[at], g)
                to_words = (g[:, :, None] * f[j].T[None]).reshape(-1, SIZE)
                for c in range(b.ids.shape[1]):
                    np.add.at(grads["vectors"], b.ids[at.ravel(), c], to_words)
        grads["vectors"][~known] = 0
        for k, param in params.items():
            m, s = moments[k]
            m += 0.1 * (grads[k] - m)
            s += 0.01 * (grads[k] ** 2 - s)
            param -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    if not n:
        return {}
    # a word's vector comes from the shards that have the word
    return {k: p * (held[:, None] if k == "vectors" else np.float32(n)) for k, p in params.items()} | {"held": held, "n": n}


def _judge(net: Classifier, rows: Iterable[Labelled]) -> dict:
    """Texts per bin of logits, by what they are for, label and language."""
    total: dict = {}
    for b in _batches(rows):
        logits = np.clip(net.logits(net.respond(b.ids, b.first)[0]), -LIMIT, LIMIT)
        bins = np.rint((logits + LIMIT) / BIN).astype(int)
        own = net.language(b.ids, b.first)
        for key in {*zip(b.judge.tolist(), b.toxic.astype(int).tolist(), own.tolist())}:
            chosen = (b.judge == key[0]) & (b.toxic == key[1]) & (own == key[2])
            total = _add(total, {key: np.bincount(bins[chosen], minlength=int(2 * LIMIT / BIN) + 1)})
    return total


def fit_shards(summed: Summed, seed: int = 7) -> Classifier:
    """Fits the network on the documents of all shards; those marked for it set the thresholds.

    Without rows of both labels the scores are constant.
    """
    rng = np.random.default_rng(seed)
    counts = {(kind, judge, y): 0 for kind in ("rows", "docs") for judge in (False, True) for y in (0, 1)} | summed(_count)
    names, marks = _language_marks({k[1]: n for k, n in counts.items() if k[0] == "words"})
    n_clean, n_toxic = (counts["rows", False, y] + counts["rows", True, y] for y in (0, 1))
    known = np.broadcast_to(sum(counts["docs", judge, y] for judge in (False, True) for y in (0, 1)) >= MIN_DOCS, BUCKETS).copy()
    known[0] = False
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[known] = rng.normal(0, 0.1, (known.sum(), SIZE))
    n_top = FILTERS * len(WIDTHS)
    net = Classifier(
        vectors,
        {w: rng.normal(0, 0.5 / np.sqrt(w), (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(n_top, np.float32),
        np.append(rng.normal(0, 0.3, n_top), -1).astype(np.float32),
        marks,
        np.zeros(len(names) + 1),
    )
    if not n_clean or not n_toxic:
        net.thresholds[:] = 1.0 if not n_toxic else -1.0
        net.out[:] = 0
        return net
    vectors[known, 0] = _evidence(*(counts[kind, False, y] for kind in ("docs", "rows") for y in (0, 1)))[known]
    for k, f in enumerate(net.filters.values()):  # one filter of each width begins as a search for the typical words
        f[0, 0, 0] = net.out[k * FILTERS] = 1
    for r in range(ROUNDS):
        total = summed(lambda rows, r=r: _improve(net, known, rows, seed + r))
        for k, param in _params(net).items() if total else ():
            if k == "vectors":
                seen = total["held"] > 0
                param[seen] = total[k][seen] / total["held"][seen, None]
            else:
                param[:] = total[k] / total["n"]
    bins = summed(lambda rows: _judge(net, rows))
    apart = counts["rows", True, 0] and counts["rows", True, 1]

    def texts(y: int, langs: Iterable[int]) -> np.ndarray:
        found = [n for (judge, label, lang), n in bins.items() if label == y and lang in langs and (judge or not apart)]
        return sum(found, np.zeros(int(2 * LIMIT / BIN) + 1, int))

    every = range(len(names) + 1)
    net.thresholds[:] = _best_threshold(texts(0, every), texts(1, every))
    for k in range(len(names)):
        if texts(1, [k]).sum() >= 10:
            net.thresholds[k] = _best_threshold(texts(0, [k]), texts(1, [k]))
    return net


def train(texts: pa.Array, toxic: np.ndarray, langs: list[str | None], seed: int = 7) -> Classifier:
    """Fits the network on texts in memory, as one shard; a quarter of them sets the thresholds."""
    judge = np.random.default_rng(seed).random(len(texts)) >= 0.75
    rows = list(zip(texts.to_pylist(), np.asarray(toxic).astype(int).tolist(), langs, judge.tolist()))
    return fit_shards(lambda task: task(rows), seed)


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang") -> Classifier:
    """Trains on all labelled documents; a quarter of them, chosen by a hash of their id, sets the thresholds."""
    rated = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("id is not null")
    shards = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // SHARD_BYTES)
    rows = (
        texts.join(rated.hint("shuffle_hash"), "id")
        .coalesce(shards)
        .sortWithinPartitions(F.xxhash64("id"), "id", "text", "toxic")
        .select("text", "toxic", "lang", (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("judge"))
        .rdd  # all passes read the texts that were shuffled for the first one
    )
    return fit_shards(lambda task: rows.mapPartitions(lambda part: [task(part)]).treeAggregate({}, _add, _add))


def score_texts(docs: DataFrame, net: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    A null text scores as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            parts = [net.score(*word_features(Words(d, o))) for _, _, d, o in blocks(data, offsets)]
            s = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(s, pa.float64()), pa.array(s >= 0.5).cast(pa.int32())], ["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double, predicted int").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, net: Classifier, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(place))
            for i, j, d, o in blocks(data, offsets):
                yield batch.slice(i, j - i).filter(pa.array(net.score(*word_features(Words(d, o))) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
