"""Token counts from a tokenizer compiled into finite-state transducers.

A byte-pair tokenizer that works word by word is compiled into two transducers.

The first reads character classes and marks where words begin, contractions
such as ``'re`` included.  It has seven states.  A text is cut into chunks; each
chunk maps every state it could begin in to the state it ends in, and these maps
are composed by a parallel prefix scan, which gives every chunk's true first
state.  All chunks are then read at once.

The second maps a word to the number of tokens it emits.  Its transitions are
whole words, compiled when a block first uses them by applying the vocabulary's
merges to all new words together.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import run_hashes

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Character classes.
SPACE, LETTER, NUMBER, MARK, QUOTE, ENDS, R, V, L, E = range(10)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters and numbers all lie below this code point.
CODE_POINTS = 0x33480

#: States: no word open; in letters; in marks; after a quote that opened a word, and after the quote and r, v or l.
FREE, IN_LETTERS, IN_MARKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(7)
#: What a transition marks: a word begins here, or began one character before.
HERE, BEFORE = 1, 2

CHUNK = 256
BLOCK_CHARS = 2 << 20


def character_classes() -> np.ndarray:
    classes = np.full(CODE_POINTS + 1, MARK, dtype=np.uint8)
    for c in range(CODE_POINTS):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            classes[c] = LETTER if kind == "L" else NUMBER
    classes[WHITE_SPACE] = SPACE
    classes[ord("'")] = QUOTE
    for chars, kind in (("stmd", ENDS), ("r", R), ("v", V), ("l", L), ("e", E)):
        classes[[ord(c) for c in chars]] = kind
    return classes


def word_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks by class and state."""
    step, marks = np.zeros((10, 7), np.uint8), np.zeros((10, 7), np.uint8)
    letters = (LETTER, ENDS, R, V, L, E)
    for kind in range(10):
        fresh = IN_LETTERS if kind in letters else {SPACE: FREE, NUMBER: FREE, MARK: IN_MARKS, QUOTE: QUOTED}[kind]
        begins = 0 if kind == SPACE else HERE
        for state in range(7):
            step[kind, state], marks[kind, state] = fresh, begins
        if kind in letters:
            marks[kind, IN_LETTERS] = 0
            for state in (QUOTED_R, QUOTED_V, QUOTED_L):
                marks[kind, state] = BEFORE
        else:
            for state in (QUOTED_R, QUOTED_V, QUOTED_L):
                marks[kind, state] |= BEFORE
        if kind in (MARK, QUOTE):
            for state in (IN_MARKS, QUOTED):
                step[kind, state], marks[kind, state] = IN_MARKS, 0
    for kind, state, to in ((ENDS, QUOTED, FREE), (R, QUOTED, QUOTED_R), (V, QUOTED, QUOTED_V), (L, QUOTED, QUOTED_L), (E, QUOTED_R, FREE), (E, QUOTED_V, FREE), (L, QUOTED_L, FREE)):
        step[kind, state], marks[kind, state] = to, 0
    return step, marks


@dataclass
class Transducer:
    """A compiled tokenizer: plain arrays that are sent to every task."""

    classes: np.ndarray
    step: np.ndarray
    marks: np.ndarray
    symbols: np.ndarray  # first symbol of each byte, inside a word and at its end
    pairs: np.ndarray  # sorted pairs of symbols that merge
    ranks: np.ndarray
    merged: np.ndarray
    special: tuple[str, ...]
    n_symbols: int

    def marked(self, kinds: np.ndarray) -> np.ndarray:
        """Whether a word begins at each character, from their classes."""
        n = len(kinds)
        chunks = np.zeros((-(-n // CHUNK), CHUNK), np.uint8)
        chunks.ravel()[:n] = kinds
        columns = np.ascontiguousarray(chunks.T)
        maps = np.tile(np.arange(7, dtype=np.uint8), (len(chunks), 1))
        for kind in columns:
            maps = self.step[kind[:, None], maps]
        distance = 1
        while distance < len(maps):  # prefix scan: each map becomes that of all chunks up to its own
            maps[distance:] = np.take_along_axis(maps[distance:], maps[:-distance], axis=1)
            distance *= 2
        state = np.append(np.uint8(FREE), maps[:-1, FREE])
        out = np.empty_like(columns)
        for k, kind in enumerate(columns):
            out[k] = self.marks[kind, state]
            state = self.step[kind, state]
        out = np.ascontiguousarray(out.T).ravel()[:n]
        begins = (out & HERE) > 0
        begins[:-1] |= (out[1:] & BEFORE) > 0
        return begins

    def emitted(self, words: list[str]) -> np.ndarray:
        """Tokens that each word gives: merges of lowest rank first, for all words in step."""
        raw = [w.encode() for w in words]
        size = np.array([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        last = np.zeros(len(data), np.int64)
        last[np.cumsum(size) - 1] = 1
        sym, word = self.symbols[last, data], np.repeat(np.arange(len(words)), size)
        counts = np.zeros(len(words), np.int64)
        none = np.iinfo(np.int32).max
        while len(sym):
            pair = sym[:-1] * self.n_symbols + sym[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.append(np.where((self.pairs[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], none), none)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(sym)))
            low = np.minimum.reduceat(rank, first)
            counts[word[first]] = length
            lowest = np.repeat(low, length)
            pick = (rank == lowest) & (rank < none)
            if not pick.any():
                break
            # of overlapping pairs, as in a run of one letter, every other one merges
            begin = pick & ~np.append(False, pick[:-1])
            place = np.arange(len(sym))
            run = np.maximum.accumulate(np.where(begin, place, 0))
            pick &= (place - run) % 2 == 0
            sym[pick] = self.merged[at[pick[:-1]]]
            keep = ~np.append(False, pick[:-1]) & (lowest < none)
            sym, word = sym[keep], word[keep]
        return counts

    def count(self, texts: list[str], known: dict[int, int]) -> np.ndarray:
        """Tokens of each text; ``known`` keeps the words compiled so far."""
        extra = np.zeros(len(texts), np.int64)
        plain = []
        for i, text in enumerate(texts):
            if "<|" in text:
                for s in self.special:
                    extra[i] += text.count(s)
                    text = text.replace(s, " ")
            # lower case is taken character by character, so a final sigma is not special
            plain.append(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        joined = " ".join(plain)
        begin_of = np.cumsum([0, *(len(t) + 1 for t in plain)])
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.classes[np.minimum(chars, CODE_POINTS)]
        begins = self.marked(kinds)
        bounds = np.append(np.flatnonzero(begins | (kinds == SPACE)), len(chars))
        is_word = begins[bounds[:-1]]
        start, end = bounds[:-1][is_word], bounds[1:][is_word]
        if not len(start):
            return extra
        distinct, where, back = np.unique(run_hashes(chars, start, end)[0], return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in known]
        if new:
            words = [joined[start[where[i]] : end[where[i]]] for i in new]
            known.update(zip([keys[i] for i in new], self.emitted(words).tolist()))
        totals = np.append(0, np.cumsum(np.array([known[k] for k in keys])[back]))
        return extra + np.diff(totals[np.searchsorted(start, begin_of)])


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def compile_tokenizer(path: str) -> Transducer:
    """Compiles a ``tokenizers`` JSON file of a lower-casing word BPE.

    Other splitting patterns or normalizers are refused, since their counts would be wrong.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
    steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
    if steps != ["NFC", "Replace", "Lowercase"] or spec["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex") != SPLIT:
        raise ValueError(f"{path} splits or normalizes texts in a way that this compiler does not know")
    vocab, n = model["vocab"], len(model["vocab"])
    symbols = np.array([[vocab[c] for c in _byte_letters()], [vocab[c + suffix] for c in _byte_letters()]], np.int64)
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    pairs = np.array([vocab[a] * n + vocab[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    merged = np.array([vocab[a + b] for a, b in merges], np.int64)
    special = tuple(t["content"] for t in spec["added_tokens"])
    return Transducer(character_classes(), *word_automaton(), symbols, pairs[order], order.astype(np.int32), merged[order], special, n)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is a file that only the driver reads.  Strings of special
    tokens inside a text count as these tokens.  A null text is empty.
    """
    compiled = compile_tokenizer(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            counts = np.concatenate([compiled.count(texts[i:j], known) for i, j in zip(cuts, cuts[1:])]) if texts else np.zeros(0, np.int64)
            if len(known) > 1_000_000:
                known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(counts > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), size.alias("n_bytes"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
