"""Words of whole Arrow batches as numpy arrays, without a Python loop per word.

A word is a run of letters A-Z in either case, digits and characters outside
ASCII.  All of the latter are bytes of 128 and more in UTF-8, so a table over
the 256 byte values finds the words of a batch at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[65:91] = IN_WORD[128:] = True

#: Bytes of text that are worked on at once, unless one document is longer.
BLOCK_BYTES = 4 << 20
#: Entries of a run that are hashed in step with all other runs; the rest of a longer run is hashed by itself.
STEP = 64
PRIME = np.uint64(0x100000001B3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array and where each text begins, with the end; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first text, end, their bytes and offsets."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """64-bit hashes of the runs ``data[start:end]``; after them, those of each run's first so many entries."""
    length = np.minimum(end - start, STEP + 1).astype(np.int16)
    order = np.argsort(-length, kind="stable")
    start, longest, out = start[order], -length[order], {}

    def back(h: np.ndarray) -> np.ndarray:
        placed = np.empty_like(h)
        placed[order] = mix(h)
        return placed

    h = np.full(len(start), 0xCBF29CE484222325, dtype=np.uint64)
    for k in range(STEP + 1):
        if k in prefixes:
            out[k] = back(h)
        if not (n := int(np.searchsorted(longest, -k - 1, "right"))):
            break
        if k < STEP:
            h[:n] = (h[:n] ^ data[start[:n] + k]) * PRIME
        else:
            for i in range(n):
                rest = data[start[i] + STEP : end[order[i]]].tobytes()
                h[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(rest, digest_size=8).digest(), "little"))
    whole = back(h)
    return [whole, *(out.get(p, whole) for p in prefixes)]


class Words:
    """Lower-cased words of a run of texts: ``start`` and ``end`` bytes, and ``first[i]``, the first word of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        inside = IN_WORD[data]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        begins[cuts] = inside[cuts]
        cuts = cuts[cuts > 0]
        ends[cuts - 1] = inside[cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
        """Hashes of the words; after them, those of their first so many bytes."""
        return run_hashes(self.data, self.start, self.end, prefixes)
