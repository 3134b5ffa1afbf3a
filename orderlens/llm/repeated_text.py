"""Removal of long repeated passages by threshold-bounded interval expansion.

A byte goes when a string of ``MATCH`` bytes over it also starts elsewhere.  Such
strings are found on Burrows-Wheeler transforms: an interval of the sorted
suffixes holds all places where one string occurs, and extending every interval of two
or more places by the byte before them gives the common strings of one more byte.  Sorting
itself gives those of ``KNOWN`` bytes, where the search starts.  It stops at ``MATCH`` bytes; what
is left repeats.

One transform over a corpus does not fit a machine, so the corpus is cut by
content first.  Each string of ``MATCH`` bytes belongs to the smallest hash among
the short strings in it.  Neighbouring strings mostly share theirs and form a segment,
and equal strings always meet under the same hash.  Segments whose hash occurs once
can only repeat inside themselves, as a line written over and over does.  Equal segments are searched once, and repeat throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import blocks, mix, utf8
from orderlens.llm.work import WorkTables, same

MATCH = 200
ANCHOR = 32
#: Bytes of segments that are searched in one transform, about.
SEARCH_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20
#: Length of the common strings that the search starts from.
KNOWN = 128
BETWEEN = 255  # a byte that UTF-8 never has


def _doubled(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the strings of twice the size that begin at each byte, from those of ``size``."""
    return h[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + (h[size:] ^ (h[size:] >> np.uint64(29)))


def cut_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of a run of texts: text, first string, number of strings, smallest hash, print of the content, and whether a string repeats inside."""
    starts = np.diff(offsets) - MATCH + 1
    long = np.flatnonzero(starts > 0)
    if not len(long):
        return (*(np.zeros(0, np.int64),) * 5, np.zeros(0, bool))
    h = mix(data.astype(np.uint64) + np.uint64(1))
    size, part = 1, {}
    while size < 128:
        h, size = _doubled(h, size), size * 2
        part[size] = h
    # the whole string: 128 + 64 + 8 bytes
    n = len(data) - MATCH + 1
    whole = mix(part[128][:n] + mix(part[64][128 : 128 + n] + mix(part[8][192 : 192 + n])))
    short = mix(part[ANCHOR])
    low, width, span = short, 1, MATCH - ANCHOR + 1
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:n], low[span - width : span - width + n])
    text = np.repeat(long, starts[long])
    at = np.arange(len(text)) - np.repeat(np.cumsum(starts[long]) - starts[long], starts[long])
    place = at + offsets[text]
    low = low[place]
    first = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(first, len(low)))
    within = np.arange(len(low)) - np.repeat(first, count)
    prints = np.add.reduceat(mix(whole[place] + within.astype(np.uint64)), first)
    # a string that repeats inside a segment has the smallest hash at two places there: one
    # where a string of the segment begins, and a later one where a string ends
    begins = np.minimum.reduceat(np.where(short[place] == low, place, len(data)), first)
    ends = np.maximum.reduceat(np.where(short[place + span - 1] == low, place + span - 1, -1), first)
    segment = np.repeat(np.arange(len(first)), np.where(begins < ends, count, 0))
    own = mix(whole[place[np.repeat(begins < ends, count)]] ^ mix(segment.astype(np.uint64)))
    ranked = np.sort(own)
    inner = np.zeros(len(first), bool)
    if len(twice := ranked[1:][ranked[1:] == ranked[:-1]]):
        inner[segment[np.isin(own, twice)]] = True
    return text[first], at[first], count, low[first].view(np.int64), prints.view(np.int64), inner


def suffix_order(data: np.ndarray, depth: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text sorted by the ``depth`` bytes that follow, by doubling, and numbers that tell their first ``known`` bytes apart.

    ``known`` is 8 times a power of two, and ``depth`` no less.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    size = 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        if size <= known:
            first = rank
        if size >= depth or rank[order[-1]] == n - 1:
            return order, first[order]
        shift = min(size, depth - size)
        further = np.append(rank[shift:] + 1, np.zeros(min(shift, n), np.int64))[:n]
        key = (rank * (n + 2) + further).astype(np.uint64)
        size += shift


def repeated_places(data: np.ndarray, length: int = MATCH) -> np.ndarray:
    """Places where a string of ``length`` bytes begins that begins elsewhere too and has no ``BETWEEN``."""
    n = len(data)
    known = min(KNOWN, 8 << (length // 8).bit_length() - 1)
    order, first = suffix_order(data, length, known)
    before = data[order - 1]  # the Burrows-Wheeler transform
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)  # where each place goes when its string grows by the byte before
    step[by_byte] = np.arange(n)
    changes = np.append(np.flatnonzero(before[1:] != before[:-1]) + 1, n)
    run_end = np.repeat(changes, np.diff(np.append(0, changes)))
    # sorting has found the common strings of ``known`` bytes
    bounds = np.append(np.flatnonzero(np.append(True, first[1:] != first[:-1])), n)
    breaks = np.append(0, np.cumsum(data == BETWEEN))
    at = order[bounds[:-1]]
    whole = (at + known <= n) & (breaks[np.minimum(at + known, n)] == breaks[at])
    common = np.flatnonzero((np.diff(bounds) > 1) & whole)
    low, high = bounds[common], bounds[common + 1]
    for _ in range(length - known):
        if not len(low):
            break
        even = run_end[low] >= high
        keep = even & (before[low] != BETWEEN)
        new_low = step[low[keep]]
        grown = [(new_low, new_low + (high - low)[keep])]
        if len(odd := np.flatnonzero(~even)):
            sizes = (high - low)[odd]
            ends = np.cumsum(sizes)
            place = np.arange(ends[-1]) + np.repeat(low[odd] - ends + sizes, sizes)
            group = np.repeat(np.arange(len(odd)), sizes) * 256 + before[place]
            sort = np.argsort(group, kind="stable")
            ranked = group[sort]
            first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
            count = np.diff(np.append(first, len(ranked)))
            more = (count > 1) & (ranked[first] % 256 != BETWEEN)
            new_low = step[place[sort[first[more]]]]
            grown.append((new_low, new_low + count[more]))
        low, high = (np.concatenate(x) for x in zip(*grown))
    if not len(low):
        return np.zeros(0, np.int64)
    sizes = high - low
    ends = np.cumsum(sizes)
    return np.sort(order[np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = batch.column(0), batch.column(1)
        for i, _, data, offsets in blocks(*utf8(batch.column(2)), BLOCK_BYTES):
            text, at, count, anchor, prints, inner = cut_segments(data, offsets)
            rows = pa.array(text + i)
            yield pa.RecordBatch.from_arrays(
                [ids.take(rows), keys.take(rows), pa.array(at, pa.int64()), pa.array(count, pa.int64()), pa.array(anchor), pa.array(prints), pa.array(inner)],
                ["id", "key", "at", "n", "anchor", "print", "inner"],
            )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        parts = batch.column(1)
        flat = parts.flatten()
        of = np.repeat(np.arange(batch.num_rows), np.asarray(parts.value_lengths()))
        at, n = flat.field("at").to_numpy(), flat.field("n").to_numpy()
        begin = offsets[of] + at
        content = [data[b:e].tobytes() for b, e in zip(begin, begin + n + MATCH - 1)]
        yield pa.RecordBatch.from_arrays([flat.field("anchor"), flat.field("print"), flat.field("n"), flat.field("times"), pa.array(content, pa.binary())], ["anchor", "print", "n", "times", "content"])


def _search(table: pa.Table) -> pa.Table:
    content = table["content"].combine_chunks() if table.num_rows else pa.array([], pa.binary())
    n = table["n"].to_numpy()
    joined = np.frombuffer(b"\xff".join([b"", *content.to_pylist(), b""]), np.uint8)
    begins = np.append(0, np.cumsum(n + MATCH))[:-1] + 1
    found = repeated_places(joined)
    again = np.zeros(len(joined) + 1, bool)
    again[found] = True
    for k in np.flatnonzero(table["times"].to_numpy() > 1):
        again[begins[k] : begins[k] + n[k]] = True
    edges = np.flatnonzero(again[1:] != again[:-1]) + 1
    first, end = edges[::2], edges[1::2]
    of = np.searchsorted(begins, first, "right") - 1
    row = pa.array(of)
    return pa.table({"anchor": table["anchor"].take(row), "print": table["print"].take(row), "n": table["n"].take(row), "first": first - begins[of], "end": end - begins[of]})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gone, spans, prints, kept_bytes = [], [], [], [], []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2)):
            data = (text or "").encode()
            kept, end, removed, count = [], 0, 0, 0
            if ranges.is_valid:
                r = ranges.values
                first, last = r.field("first").to_numpy(), r.field("end").to_numpy()
                order = np.argsort(first, kind="stable")
                first, reach = first[order], np.maximum.accumulate(last[order])
                new = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
                for a, b in zip(first[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist()):
                    kept.append(data[end:a])
                    end, removed, count = b, removed + b - a, count + 1
            rest = b"".join([*kept, data[end:]])
            sizes.append(len(data))
            gone.append(removed)
            spans.append(count)
            prints.append(hashlib.sha256(rest).hexdigest())
            kept_bytes.append(rest)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, gone, spans)), pa.array(prints, pa.string()), pa.array(kept_bytes, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the remaining bytes.

    All texts are judged as they came, not by what is left of others, and strings do
    not cross documents.  A cut may fall inside a character, so ``kept`` is
    binary.  Null texts are empty; texts under ``MATCH`` bytes stay whole.  Rows that
    repeat id and text are separate documents, and so remove each other.
    """
    work = WorkTables(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    segments = work.save(texts.mapInArrow(_cut, f"id {kind}, key long, at long, n long, anchor long, print long, inner boolean"), "segments")
    anchors = work.save(segments.groupBy("anchor").agg(F.count("*").alias("uses"), F.max("inner").alias("inner")).where("uses > 1 or inner").select("anchor"), "anchors")
    shared = work.save(segments.join(anchors.hint("merge"), "anchor"), "shared")

    # equal segments are searched once; one that has no other under its anchor needs no search
    distinct = work.save(shared.groupBy("anchor", "print", "n").agg(F.count("*").alias("times"), F.min(F.struct("id", "key", "at")).alias("one"), F.max("inner").alias("inner")), "distinct")
    mixed = work.save(distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("inner").alias("inner")).where("kinds > 1 or inner").select("anchor"), "mixed")
    searched = distinct.drop("inner").join(mixed.hint("merge"), "anchor")
    wanted = searched.groupBy(F.col("one.id").alias("of"), F.col("one.key").alias("of_key")).agg(F.collect_list(F.struct(F.col("one.at").alias("at"), "n", "anchor", "print", "times")).alias("parts"))
    wanted = work.save(wanted, "wanted")
    here = lambda: (F.col("key") == F.col("of_key")) & same(F.col("id"), F.col("of"))
    content = work.save(
        texts.join(wanted.hint("merge"), here()).dropDuplicates(["key", "id"]).select("text", "parts").mapInArrow(_fetch, "anchor long, print long, n long, times long, content binary"), "content"
    )
    size = content.agg(F.sum(F.length("content"))).first()[0] or 0
    groups = max(1, int(size) // SEARCH_BYTES)
    found = content.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group")).applyInArrow(_search, "anchor long, print long, n long, first long, end long")
    alone = distinct.join(mixed.hint("merge"), "anchor", "left_anti").where("times > 1").select("anchor", "print", "n", F.lit(0).cast("long").alias("first"), F.col("n").alias("end"))
    repeats = work.save(found.unionByName(alone), "repeats")

    removed = (
        shared.join(repeats.hint("merge"), ["anchor", "print", "n"])
        .select("id", "key", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("end") + MATCH - 1).alias("end"))
        .groupBy(F.col("id").alias("of"), F.col("key").alias("of_key"))
        .agg(F.collect_set(F.struct("first", "end")).alias("ranges"))
    )
    removed = work.save(removed, "removed")
    return (
        texts.join(removed.hint("merge"), here(), "left")
        .select("id", "text", "ranges")
        .mapInArrow(_remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("id", id_col)
    )
