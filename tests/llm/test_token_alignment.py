"""Alignment of two tokenizers against a plain version over the libraries, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.token_alignment import align_tokenizers, group_of_tokens, links

ODD = list("aaabcdeeetos   \n\t'.,é梦ゼ🙂<>/s01\r­   　…")


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ends(lengths: list[int]) -> np.ndarray:
    return np.cumsum(np.array(lengths, np.int64))


def test_groups_end_where_both_sides_end():
    a, b = group_of_tokens(ends([1, 3, 1, 2, 5]), ends([2, 1, 1, 3, 1, 1, 3]))
    assert a.tolist() == [0, 0, 1, 1, 2] and b.tolist() == [0, 0, 0, 1, 2, 2, 2]
    a, b = group_of_tokens(ends([1] + [2] * 5000 + [1]), ends([2] * 5001))  # one long chain
    assert set(a.tolist()) == set(b.tolist()) == {0}


def test_links_are_all_overlaps():
    assert [x.tolist() for x in links(ends([2, 3]), ends([1, 2, 2]))] == [[0, 0, 1, 1], [0, 1, 1, 2]]


def plainly(texts: list[str | None], files: list[str]) -> list[tuple]:
    """Every link of every text, one at a time."""
    a_side, b_side = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    found, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
        if not text or b"".join(t for _, t in a) != (" " + text).encode() or b"".join(t for _, t in b) != (" " + text).encode():
            found.append(([], [], [], []))
            continue
        spans = []
        for side in (a, b):
            at, out = 0, []
            for i, t in side:
                out.append((i, at, at + len(t)))
                at += len(t)
            spans.append(out)
        pairs = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        counts.update(pairs)
        groups, low = [], 0
        for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if low <= s < cut) for side in spans))
            low = cut
        found.append((a, b, groups, pairs))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(len(a), len(b), len(g), len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p), digest(g)) for a, b, g, p in found]


def test_documents(spark, files):
    rng = random.Random(6)
    words = ["Made-up", "words", "for", "alignment,", "señor", "Straße", "<|endoftext|>", "梦梦", "don't", "12345"]
    texts = [None, "", " ", "a ▁ sign that decodes to a space", "x" * 3000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += ["".join(rng.choice(ODD) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, block int, pairs string")
    got = sorted(map(tuple, align_tokenizers(docs.repartition(3), *files).collect()))
    assert got == [(i, *row) for i, row in enumerate(plainly(texts, files))]


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, *files).collect() == []
    assert [tuple(r) for r in align_tokenizers(spark.createDataFrame([(None, None)], docs.schema), *files).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]
