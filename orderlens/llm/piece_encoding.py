"""Exact encoding and decoding with a SentencePiece BPE model, without running its merges over texts.

Byte-pair encoding merges the best-scored neighbours again and again.  The same
pieces are found from left to right:

* an Aho-Corasick automaton over the reversed vocabulary reads a word from its
  end and so gives the longest piece that begins at each character;
* a piece may follow another only if merging the characters of both
  ends with just these two pieces.  Merges inside two neighbours don't depend on
  what surrounds them, so a row of pieces is the model's own encoding exactly
  when all neighbours pass this check;
* where no piece fits, the last one is taken back for its next shorter prefix, and
  a bitfield remembers the position as failed.  Each position fails once at most, so
  the time grows with the length of the word.

No piece of such vocabularies has a space after another character, so texts are
cut there, and each distinct word of a block of texts is encoded once.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import blocks, utf8

#: Stands for a space inside pieces.
SPACE = "▁"
#: What an unknown id decodes to.
UNKNOWN = " ⁇ "
#: Bytes of text that are encoded together.
PART_BYTES = 4 << 20
#: Keeps words apart; a code point that is no character.
APART = "\U0010ffff"
#: Pairs of pieces that a task remembers before it starts over.
REMEMBERED, SLOTS = 1_000_000, 1 << 20
#: So few words are faster encoded one by one.
FEW = 8
#: Score of what is no piece.
NEVER = float("-inf")


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a model file as plain tables, which are sent to the tasks."""

    scores: dict[str, float]  # pieces that merges can make
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]  # text of each id, a space as a space
    cuts: bool  # whether no piece has a space after another character
    alone: bytes  # white space that no longer piece holds
    opening: frozenset[int]  # ids of pieces that begin with a space
    end_id: int


def load_model(path: str) -> PieceModel:
    """Reads a SentencePiece BPE model with byte fallback; only the caller needs the file and the library.

    Models that rewrite texts before encoding, or lack bytes for unknown characters, are refused.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    reserved = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)]
    byte_ids = tuple(i for i in range(size) if model.is_byte(i))
    if len(byte_ids) != 256 or any(model.is_unused(i) for i in range(size)) or model.normalize(" Ａ  ﬁ\t ") != f"{SPACE * 2}Ａ{SPACE * 2}ﬁ\t{SPACE}":
        raise ValueError(f"{path} is not a model that keeps texts as they are and falls back to bytes")
    ids = {p: i for i, p in enumerate(pieces) if not reserved[i]}
    scores = {p: model.get_score(i) for p, i in ids.items() if len(p) > 1}
    surfaces = [p.replace(SPACE, " ").encode() for p in pieces]
    for i in range(size):
        if reserved[i]:
            surfaces[i] = UNKNOWN.encode() if model.is_unknown(i) else b""
    for value, i in enumerate(byte_ids):
        surfaces[i] = bytes([value])
    opening = frozenset(i for p, i in ids.items() if p[0] == SPACE)
    joined = "".join(scores)
    alone = "".join(c for c in "\n\t" if c not in joined).encode()
    cuts = not any(SPACE in p.lstrip(SPACE) for p in scores)
    return PieceModel(scores, ids, byte_ids, tuple(surfaces), cuts, alone, opening, model.eos_id())


class Neighbours(dict):
    """Whether two pieces stay apart, by a key of both; worked out when first asked for."""

    def __init__(self, check: Callable[[int], bool]):
        self.check = check
        self.recent, self.answer = np.full(SLOTS, -1), np.zeros(SLOTS, bool)

    def __missing__(self, key: int) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.check(key)
        return value

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The answers for many keys; most are found in a table of recent ones."""
        slot = (keys * 0x9E3779B97F4A7C1 >> 20) % SLOTS
        new = np.flatnonzero(self.recent[slot] != keys)
        out = self.answer[slot]
        if len(new):
            out[new] = np.fromiter(map(self.__getitem__, keys[new].tolist()), bool, len(new))
            # of keys that share a slot one stays, with its own answer
            self.recent[slot[new]] = keys[new]
            kept = new[self.recent[slot[new]] == keys[new]]
            self.answer[slot[kept]] = out[kept]
        return out


class PieceEncoder:
    """Encodes texts with a model.

    Inside, a piece is its id, a character without a piece is its code point after all
    ids, and ``nothing`` stands before a word's first piece.
    """

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model, self.n = model, len(model.surfaces)
        self.nothing = self.n + 0x110000
        self.texts = dict(zip(model.ids.values(), model.ids))
        self.length, self.shorter = np.ones(self.n + 1, np.int64), np.full(self.n + 1, -1)
        self.longest = ahocorasick.Automaton()
        for piece in model.scores:
            i, size = model.ids[piece], len(piece)
            self.longest.add_word(piece[::-1], size << 32 | i)
            self.length[i] = size
            prefix = next((piece[:k] for k in range(size - 1, 1, -1) if piece[:k] in model.scores), piece[0])
            self.shorter[i] = self.code(prefix)
        self.longest.make_automaton()
        self.single = np.arange(self.n, self.nothing, dtype=np.int32)
        for piece, i in model.ids.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        self.fits = Neighbours(self.stay_apart)

    def code(self, piece: str) -> int:
        return self.model.ids.get(piece, self.n + ord(piece[0]))

    def text(self, code: int) -> str:
        return self.texts[code] if code < self.n else chr(code - self.n) if code < self.nothing else ""

    def stay_apart(self, key: int) -> bool:
        """Whether merging the characters of two neighbours ends with just these two."""
        both = [t for t in map(self.text, divmod(key, self.nothing + 1)) if t]
        return self.merged("".join(both)) == both

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, leftmost of equals."""
        parts, score = list(text), self.model.scores.get
        found = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while found and (best := max(found)) > NEVER:
            i = found.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i:
                found[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(found):
                found[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def longest_pieces(self, text: str) -> np.ndarray:
        """The longest piece that begins at each character, from one pass over the text from its end."""
        found = np.fromiter(chain.from_iterable(self.longest.iter(text[::-1])), np.int64).reshape(-1, 2)
        best = np.zeros(len(text), np.int64)
        np.maximum.at(best, len(text) - 1 - found[:, 0], found[:, 1])
        return np.where(best > 0, best & 0xFFFFFFFF, self.single[np.frombuffer(text.encode("utf-32-le"), np.uint32)])

    def word_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words as one array, and how many each word has.

        All words take their steps together, until only a few long ones are left.
        """
        text = APART.join(["", *words, ""])
        best = self.longest_pieces(text)
        wall = np.flatnonzero(best == self.n + ord(APART))
        first, stop = wall[:-1] + 1, wall[1:]
        last = np.full(len(text) + 1, -1)  # the piece that ends before each character, on the way that is being tried
        last[first] = self.nothing
        failed = np.zeros(len(text) + 1, bool)
        word = np.flatnonzero(first < stop)
        at, size_of, shorter, n = first[word], self.length, self.shorter, self.n
        piece = best[at]
        while len(word) > FEW:
            left = last[at]
            end = at + size_of[np.minimum(piece, n)]
            good = (piece >= 0) & ~failed[end]
            good[good] = self.fits.of((left * (self.nothing + 1) + piece)[good])
            back = ~good & (piece >= 0)
            piece[back] = shorter[np.minimum(piece[back], n)]
            back = ~good & (piece < 0)
            if back.any():  # no piece fits here: take the last one back
                failed[at[back]], last[at[back]] = True, -1
                gone = np.minimum(left[back], n)
                at[back] -= size_of[gone]
                piece[back] = shorter[gone]
            last[end[good]] = piece[good]
            at[good] = end[good]
            piece[good] = best[at[good]]
            going = at < stop[word]
            word, at, piece = word[going], at[going], piece[going]
        for w in word.tolist():
            i, j = first[w], stop[w]
            last[i + 1 : j + 1] = self.one_word(best[i:j].tolist())
        last[first] = -1
        there = last >= 0
        counts = np.append(0, np.cumsum(there))
        return last[there], counts[stop + 1] - counts[first]

    def one_word(self, best: list[int]) -> list[int]:
        """For each character of a word the piece that ends with it, or -1; takes time in proportion to the length."""
        n, size_of, shorter, fits, base = self.n, self.length.tolist(), self.shorter.tolist(), self.fits, self.nothing + 1
        stop = len(best)
        last, failed = [-1] * stop + [self.nothing], bytearray(stop // 8 + 1)  # index -1 is the word's start
        at, piece = 0, best[0]
        while at < stop:
            left = last[at - 1]
            while piece >= 0:
                end = at + size_of[min(piece, n)]
                if not failed[end >> 3] >> (end & 7) & 1 and fits[left * base + piece]:
                    break
                piece = shorter[min(piece, n)]
            if piece >= 0:
                last[end - 1] = piece
                at = end
                piece = best[at] if at < stop else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last[at - 1] = -1
                at -= size_of[min(left, n)]
                piece = shorter[min(left, n)]
        return last[:stop]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words as one array, and how many each has; a character without a piece gives its bytes."""
        ids, count = self.word_pieces(words)
        unknown = ids >= self.n
        if unknown.any():
            chars = [chr(c - self.n).encode() for c in ids[unknown].tolist()]
            size = np.ones(len(ids), np.int64)
            size[unknown] = [len(c) for c in chars]
            total = np.append(0, np.cumsum(size))
            bounds = np.append(0, np.cumsum(count))
            ids, unknown = np.repeat(ids, size), np.repeat(unknown, size)
            ids[unknown] = np.array(self.model.byte_ids)[np.frombuffer(b"".join(chars), np.uint8)]
            count = np.diff(total[bounds])
        return ids.astype(np.int32), count

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The texts' bytes as words that no piece reaches across, each with the spaces before it; and each text's first word."""
        space, begins = data == 32, np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        if self.model.cuts:
            begins[1:-1] |= space[1:] & ~space[:-1]
            alone = np.isin(data, np.frombuffer(self.model.alone, np.uint8))
            begins[:-1] |= alone
            begins[1:] |= alone
        bounds = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        return words.dictionary_encode(), np.searchsorted(bounds, offsets)

    def encode(self, texts: pa.Array, end: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as one array, and where each text's ids begin, with the end."""
        filled = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        data, offsets = utf8(pc.if_else(pc.equal(filled, none), none, pc.binary_join_element_wise(none, filled, space)))
        words, first = self.cut(data, offsets)
        found, size = self.word_ids(pc.replace_substring(words.dictionary, " ", SPACE).to_pylist())
        ids, bounds = gathered(found, size, words.indices.to_numpy())
        bounds = bounds[first]
        if end:
            return np.insert(ids, bounds[1:], self.model.end_id), bounds + np.arange(len(bounds))
        return ids, bounds


def gathered(values: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values``, of the given sizes, put together in the order ``which``; and where each begins, with the end."""
    begin, size = (np.cumsum(size) - size)[which], size[which]
    bounds = np.append(0, np.cumsum(size))
    return values[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)], bounds


def in_parts(batch: pa.RecordBatch, column: int, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each, unless one text is longer."""
    for i, j, _, _ in blocks(*utf8(batch.column(column)), limit):
        yield batch.slice(i, j - i)


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    """Every byte that begins no character becomes a replacement character of its own."""
    return "�", error.start + 1


def decode_ids(ids: list[int], model: PieceModel) -> str:
    """The text of ids; the space that encoding puts in front is taken off again."""
    surfaces = list(map(model.surfaces.__getitem__, ids))
    first = next((i for i, s in zip(ids, surfaces) if s), None)
    codecs.register_error("one by one", _one_by_one)
    return b"".join(surfaces)[first in model.opening :].decode("utf-8", "one by one")


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``ids``, an array of the text's piece ids with an end id.

    A null text is empty and has the end id alone.  Repeated rows are each encoded, and
    other columns play no part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for part in in_parts(batch, 1):
                ids, bounds = encoder.encode(part.column(1), end=True)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decoded(ids: str | Column, model: PieceModel) -> Column:
    """The text of a column of id arrays, as the model's own decoder gives it."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        # one text's ids at a time become Python numbers
        return pa.array([decode_ids(i.values.to_numpy().tolist(), model) if i.is_valid else None for i in column], pa.string())

    return decode(ids)
