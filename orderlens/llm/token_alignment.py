"""Which tokens of two tokenizers cover the same text, and how firmly ids belong together.

Both tokenizers cut a text into tokens with byte ranges.  Places where tokens of both
end cut the text into groups.  To find them, every token points to the token of
the other side that overlaps it farthest to the right, and the last of a group
to itself.  Doubling these pointers, for all tokens of a block of texts at once,
takes each token to the last of its group in a logarithm of the group's length.

No token of either side reaches over a space that follows a visible character, so
texts are cut there, and each distinct word of a block of texts is aligned once.
Pairs of linked ids are counted a block at a time, summed over the corpus, and
brought back to the blocks that hold them, so shuffles carry a row for each pair
and block and not for each link.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.piece_encoding import SPACE, PieceEncoder, PieceModel, in_parts, load_model
from orderlens.llm.words import utf8
from orderlens.llm.work import WorkTables

#: Bytes of text that are aligned together, and words that the first tokenizer takes at once.
PART_BYTES, TOGETHER = 6 << 20, 4096
#: Columns of a document that the first pass knows.
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def group_of_tokens(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides, numbered from the left, from the tokens' ends over one text."""
    n = len(end_a)
    to_a, to_b = np.searchsorted(end_a, end_b), np.searchsorted(end_b, end_a)
    ends_too = end_a[to_a] == end_b
    points_to = np.append(n + to_b, np.where(ends_too, n + np.arange(len(end_b)), to_a))
    while not np.array_equal(farther := points_to[points_to], points_to):
        points_to = farther
    number = np.cumsum(ends_too) - 1
    return number[points_to[:n] - n], number[points_to[n:] - n]


def links(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, as indexes into both sides, in the order of the first."""
    begin_a = np.append(0, end_a[:-1])
    low, high = np.searchsorted(end_b, begin_a, "right"), np.searchsorted(end_b, end_a) + 1
    size = high - low
    return np.repeat(np.arange(len(end_a)), size), np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def packed(values: np.ndarray) -> bytes:
    raw = values.astype(np.int32).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True), np.int32)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of runs of ``values``; a run may be empty."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


class Aligner:
    """Aligns blocks of texts; lives in one task."""

    def __init__(self, spec: str, model: PieceModel):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given each core a task already
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(spec), PieceEncoder(model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        vocab = self.a.get_vocab()
        self.length_a = np.ones(max(vocab.values()) + 1, np.int64)
        self.length_a[list(vocab.values())] = [len(t) for t in vocab]  # one character stands for each byte
        self.length_b = np.array([len(s) for s in model.surfaces])
        self.n_b = len(model.surfaces)
        shown = lambda n, mark: np.array([f"{i}{mark}" for i in range(n)], "S8")
        self.shown_a, self.last_a = shown(len(self.length_a), ","), shown(len(self.length_a), "|")
        self.shown_b, self.last_b = shown(self.n_b, ","), shown(self.n_b, ";")

    @staticmethod
    def words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct words of the texts, each with the space before it; their order in the texts; and each text's first."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        data, offsets = utf8(pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space)))
        # bytes that may end a white-space character: a cut that is left out there changes nothing
        white = np.isin(data, [*range(9, 14), *range(28, 33), 0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])
        after = np.isin(data, [0x80, 0x81, 0x9A, 0xC2])
        white[1:] &= (data[1:] < 0x80) | after[:-1]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (data[1:] == 32) & ~white[:-1]
        begins[offsets] = True
        bounds = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(bounds, offsets)

    def ids_a(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first tokenizer's ids of all words as one array, and how many each has."""
        ids, size = array("i"), array("i")
        for k in range(0, len(words), TOGETHER):
            for encoding in self.a.encode_batch_fast(words[k : k + TOGETHER], add_special_tokens=False):
                found = encoding.ids
                ids.extend(found)
                size.append(len(found))
        return np.array(ids, np.int64), np.array(size, np.int64)

    def align(self, texts: pa.Array) -> dict[str, object]:
        """Counts and the group digest of each text, and the pairs of ids that the block links."""
        words, order, first = self.words(texts)
        a, size_a = self.ids_a(words)
        b, size_b = self.b.word_ids([w.replace(" ", SPACE) for w in words])
        # a side that doesn't give back a word's bytes has no tokens there
        length = np.array([len(w.encode()) for w in words], np.int64)
        bounds = lambda size: np.append(0, np.cumsum(size))
        bad = (sums(self.length_a[a], bounds(size_a)) != length) | (sums(self.length_b[b], bounds(size_b)) != length)
        a, b = a[~np.repeat(bad, size_a)], b[~np.repeat(bad, size_b)].astype(np.int64)
        size_a, size_b = np.where(bad, 0, size_a), np.where(bad, 0, size_b)
        lost = sums(bad[order].astype(np.int64), first) > 0
        kept = np.where(np.repeat(lost, np.diff(first)), 0, 1)

        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        group_a, group_b = group_of_tokens(end_a, end_b)
        from_a, to_b = links(end_a, end_b)
        word_a = np.repeat(np.arange(len(words)), size_a)
        size_link = np.bincount(word_a[from_a], minlength=len(words))
        pairs, link = np.unique(a[from_a] * self.n_b + b[to_b], return_inverse=True)
        uses = np.bincount(order, kept, len(words))
        count = np.bincount(link, np.repeat(uses, size_link), len(pairs)).astype(np.int64)

        last_a, last_b = np.append(np.diff(group_a) > 0, True), np.append(np.diff(group_b) > 0, True)
        shown = np.empty(len(a) + len(b), "S8")
        shown[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = np.where(last_a[: len(a)], self.last_a[a], self.shown_a[a])
        shown[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = np.where(last_b[: len(b)], self.last_b[b], self.shown_b[b])
        cuts = bounds(size_a + size_b).tolist()
        text = [shown[i:j].tobytes().replace(b"\0", b"") for i, j in zip(cuts, cuts[1:])]
        digests, places, at = [], order.tolist(), first.tolist()
        for i, j, gone in zip(at, at[1:], lost.tolist()):
            whole = b"".join(map(text.__getitem__, places[i:j])) if not gone else b""
            digests.append(hashlib.sha256(whole[:-1]).hexdigest() if whole else "")
        n_groups = np.bincount(np.repeat(np.arange(len(words)), size_b)[last_b[: len(b)]], minlength=len(words))
        counts = [sums(n[order] * kept, first) for n in (size_a, size_b, n_groups, size_link)]
        order = np.where(kept, order, len(words))  # a word of no links
        return {"counts": np.stack(counts, 1), "digests": digests, "pairs": pairs, "pair_counts": count, "first": first, "words": order, "link_sizes": np.append(size_link, 0), "links": link}


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, tokens of both sides, groups, links, and how well its links agree with the corpus.

    ``file_a`` is a byte-level BPE for ``tokenizers``, ``file_b`` a SentencePiece BPE; only the
    caller reads them.  A link joins two tokens whose bytes overlap, and a pair of ids counts as
    often as the corpus links it.  ``n_best`` counts links whose pair is the most frequent one of
    its B id, ties included, and ``count_sum`` adds up the counts of all links.
    ``groups_sha256`` is the digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that one side doesn't give back byte by byte, have
    zeros and an empty digest, and link nothing.  Repeated rows count again.
    """
    from tokenizers import Tokenizer

    spec, model = Tokenizer.from_file(file_a).to_str(), load_model(file_b)
    n_b = len(model.surfaces)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(spec, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in in_parts(batch, 1, PART_BYTES):
                found = aligner.align(part.column(1))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                columns = [pa.array([block], pa.int64()), one(part.column(0)), one(pa.array(found["digests"], pa.string()))]
                columns += [one(pa.array(found[c].ravel(), pa.int64())) for c in ("counts", "pairs", "pair_counts")]
                columns += [pa.array([packed(found[c])], pa.binary()) for c in ("first", "words", "link_sizes", "links")]
                yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "digests", "counts", "pairs", "pair_counts", "first", "words", "link_sizes", "links"])
                block += 1

    blocks = rows.mapInArrow(align, f"block long, ids array<{kind}>, digests array<string>, counts array<long>, pairs array<long>, pair_counts array<long>, first binary, words binary, link_sizes binary, links binary")
    blocks = WorkTables(docs.sparkSession, "token-alignment").save(blocks, "blocks")

    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_counts")).alias("place", "held"))
    held = held.select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.pair_counts").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % n_b)
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # no more rows than the vocabulary has ids
    totals = totals.join(F.broadcast(most), "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = held.join(totals, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("totals"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                first, order, size, link = (unpacked(row[c].as_py()) for c in ("first", "words", "link_sizes", "links"))
                value = np.zeros((2, int(link.max(initial=-1)) + 1), np.int64)
                if row["totals"].is_valid:
                    place, total, best = (row["totals"].values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    value[:, place] = total, best
                bounds = np.append(0, np.cumsum(size))
                total, best = (sums(sums(v[link], bounds)[order], first) for v in value)
                counts = row["counts"].values.to_numpy().reshape(-1, 4)
                columns = [row["ids"].values, *(pa.array(c) for c in counts.T), pa.array(best), pa.array(total), row["digests"].values]
                yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    schema = f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string"
    return blocks.drop("pairs", "pair_counts").join(known, "block", "left").mapInArrow(finish, schema).withColumnRenamed("id", id_col)
