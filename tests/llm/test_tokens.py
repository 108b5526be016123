from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from glucose_engine.llm.encoding import TrieEncoder, encode_documents
from glucose_engine.llm.token_counts import count_tokens
from glucose_engine.llm.vocabulary import Vocabulary, pieces

from .corpus import frame, texts

ODD = ["<|endoftext|>a<|endoftext|>", "it's  we'LL\n\n x²½", "▁😀 \x1c\x1d", "aaaaaaaaaaaa", "꟎՘ b", "한국어 日本語", "x" * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_documents_encode_as_the_library_does(spark, vocabulary, library):
    rows = [*texts(), *((300 + i, t) for i, t in enumerate(ODD))]
    got = encode_documents(frame(spark, rows), vocabulary, decoded=True).collect()
    counts = count_tokens(frame(spark, rows), vocabulary).collect()
    for (_, text), row, counted in zip(rows, got, counts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert counted.n_tokens == len(ids)
    assert encode_documents(frame(spark, rows).limit(0), vocabulary).count() == 0


def test_the_pipeline_decodes_its_tokens(spark, library):
    rows = [(i, t) for i, t in enumerate(ODD)]
    for row in corpus_pipeline.tokens(spark, frame(spark, rows), "").collect():
        assert row.decoded == library.decode(row.tokens, skip_special_tokens=False) == row.text


def test_a_very_long_piece_merges_in_time_with_its_length(vocabulary, library):
    piece = "".join(random.Random(3).choices("etaoinshrdlu", k=300_000))
    began = time.perf_counter()
    assert vocabulary.merge(piece[:40_000].encode()) == library.encode(piece[:40_000], add_special_tokens=False).ids
    short, began = time.perf_counter() - began, time.perf_counter()
    vocabulary.merge(piece.encode())
    assert time.perf_counter() - began < 40 * short


def test_whole_tokens_and_neighbours(vocabulary):
    encoder = TrieEncoder(vocabulary)
    some = list(vocabulary.ids)[::97]
    for a, b in zip(some, reversed(some)):
        assert (vocabulary.merge(a) == [vocabulary.ids[a]]) == (a in vocabulary.whole)
        assert (vocabulary.merge(a + b) == [vocabulary.ids[a], vocabulary.ids[b]]) == vocabulary.side_by_side(a, b)
    assert dict(encoder.encode_words(a + b for a, b in zip(some, reversed(some)))) == {a + b: vocabulary.merge(a + b) for a, b in zip(some, reversed(some))}


def test_pieces_of_every_kind_of_character(library):
    for c in [*range(0xD800), *range(0xE000, 0x110000, 101)][::7]:
        text = f"a{chr(c)}b1{chr(c)}{chr(c)} {chr(c)}"
        assert len(pieces(text)) == len(library.pre_tokenizer.pre_tokenize_str(text)), hex(c)
