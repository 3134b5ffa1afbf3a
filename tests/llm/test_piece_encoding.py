"""SentencePiece encoding and decoding against the library, on made-up texts with odd cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from orderlens.llm.piece_encoding import PieceEncoder, decode_ids, decoded, encode_texts, load_model

ODD = list("aaabcdeeetos  ▁\n\t'.,é梦ゼ🙂<>/s0x1A\x00\r­​﻿")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return load_model(path)


@pytest.fixture(scope="module")
def texts(model):
    rng = random.Random(3)
    pieces = list(model.ids)
    made = ["".join(rng.choice(ODD) for _ in range(rng.randrange(30))) for _ in range(3000)]
    made += ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 7))) for _ in range(3000)]
    return ["", " ", "   ", "<s></s><unk>", "<0x0A>", *made]


def test_ids_equal_those_of_the_library(model, library, texts):
    ids, bounds = PieceEncoder(model).encode(pa.array(texts))
    for text, i, j, expected in zip(texts, bounds, bounds[1:], library.encode(texts)):
        assert ids[i:j].tolist() == expected, repr(text)


def test_pieces_are_those_that_merging_gives(model):
    rng, encoder = random.Random(4), PieceEncoder(model)
    words = ["".join(rng.choice("abdeinorst") for _ in range(rng.randrange(1, 25))) for _ in range(2000)]
    for some in (words, words[:3]):  # many words go in step, a few one by one
        pieces, counts = encoder.word_pieces(some)
        assert [encoder.text(p) for p in pieces.tolist()] == [p for w in some for p in encoder.merged(w)]
        assert counts.tolist() == [len(encoder.merged(w)) for w in some]


@pytest.mark.parametrize("unit", ["a", "abcdefgh", " ", "梦🙂", "ththe"])
def test_very_long_words(model, library, unit):
    text = unit * (200_000 // len(unit))
    assert PieceEncoder(model).encode(pa.array([text]))[0].tolist() == library.encode(text)


def test_any_ids_decode_as_the_library_decodes_them(model, library):
    rng = random.Random(5)
    for _ in range(5000):
        ids = [rng.randrange(32_000 if rng.random() < 0.5 else 262) for _ in range(rng.randrange(9))]
        assert decode_ids(ids, model) == library.decode(ids), ids


def test_documents(spark, model, library):
    rows = [(1, "Made-up text, twice.", 7), (1, "Made-up text, twice.", 7), (2, None, 7), (None, "", 7), (4, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    encoded = encode_texts(docs, model)
    got = encoded.select("doc_id", "ids", decoded("ids", model).alias("text")).collect()
    expected = [(i, [*library.encode(t or ""), 2], library.decode([*library.encode(t or ""), 2])) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert encode_texts(docs.limit(0), model).collect() == []


def test_other_kinds_of_models_are_refused(tmp_path):
    other = tmp_path / "no.model"
    other.write_bytes(b"not a model")
    with pytest.raises((ValueError, RuntimeError)):
        load_model(str(other))


def test_empty_batch(model):
    ids, bounds = PieceEncoder(model).encode(pa.array([], pa.string()), end=True)
    assert len(ids) == 0 and np.array_equal(bounds, [0])
