"""Ids and texts against SentencePiece itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from made import documents
from sentencepiece import SentencePieceProcessor

from custos.llm.piece_codec import PieceDecoder, PieceEncoder, decode_ids, encode_texts
from custos.llm.token_store import tokenizer_path
from custos.llm.word_memory import WordMemory


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(path):
    with open(path, "rb") as f:
        data = f.read()
    model, encoder, decoder = SentencePieceProcessor(model_proto=data), PieceEncoder(data), PieceDecoder(data)
    draw = random.Random(4)
    parts = [*"abceinorst é中▁\n\0\U0001f600", "  ", " the", "</s>", "tion", "<0x41>", " " * 9]  # made-up mixtures
    texts = ["", " ", "x" * 3000, *("".join(draw.choices(parts, k=draw.randrange(80))) for _ in range(800))]
    ids, sizes = encoder(texts)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    assert [x.tolist() for x in own] == model.encode(texts)
    assert [decoder(x.tolist()) for x in own] == [model.decode(x.tolist()) for x in own]


def test_documents_come_back(docs, path):
    model = SentencePieceProcessor(model_file=path)
    texts = {k: t or "" for k, t, *_ in documents()}
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == model.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert r.decoded == texts[r.doc_id]
    assert encode_texts(docs.limit(0), path).count() == 0


def test_a_full_memory_forgets_old_words_only():
    seen = []

    def encode(words):
        seen.extend(words)
        return words, np.array([int(w) for w in words]), np.ones(len(words), np.int64)

    memory = WordMemory(encode, limit=4)
    for text in (["1", "2", "3"], ["4", "5", "6", "1"], ["6", "2", "6"], []):
        ids, sizes = memory([text, []])
        assert ids.tolist() == [int(w) for w in text] and sizes.tolist() == [len(text), 0]
    assert seen.count("1") == 1 and seen.count("2") == 2 and len(memory.number) <= 5
