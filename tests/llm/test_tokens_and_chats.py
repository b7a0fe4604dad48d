"""Token ids, token counts and chats: exact round trips and the libraries' own results."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from made import documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from custos.llm.chat_tree import format_chats, read_chats, write_chats
from custos.llm.token_counts import TokenCounter, count_tokens
from custos.llm.token_store import Codes, pack, read_tokens, tokenizer_path, write_tokens


def test_codes_give_every_token_back():
    ids = np.random.default_rng(3).choice([0, 1, 255, 256, 65_535, 65_536, 2**32 - 1], 3000).astype(np.uint32)
    codes = Codes(pack(ids))
    assert (codes.all() == ids).all() and [codes[k] for k in range(len(ids))] == ids.tolist()
    assert len(Codes(pack(ids[:0])).all()) == 0
    with pytest.raises(IndexError):
        codes[3000]


def test_stored_tokens_equal_the_tokenizers(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    write_tokens(docs, f"{scratch}/tokens", path, segment_tokens=500)
    tokenizer = Tokenizer.from_file(path)
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t, *_ in documents()}
    rows = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r[0] for r in documents())
    start = 0
    for r in rows:
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id]
        start += r.n_tokens


def test_spliced_counts_equal_whole_counts(docs):
    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = count_tokens(docs, path, limit=100).collect()
    assert len(found) == docs.count()
    assert all(r.n_tokens == len(model.encode(r.text or "")) and r.over_limit == (r.n_tokens > 100) for r in found)
    with open(path, "rb") as f:
        counter = TokenCounter(f.read(), chunk=40, overlap=4)
    draw = random.Random(4)
    for k in range(300):  # made-up texts, many without any place to join chunks
        text = "".join(draw.choices([*"abc é中▁\n.", "  ", " the", "</s>"], k=200)).replace(" " if k % 5 == 0 else "\0", "")
        assert counter.count([text.encode()]) == [len(model.encode(text))]


def test_chats_come_back_whole_and_shared_turns_are_stored_once(spark, scratch):
    odd = r"\### a: </turn> \h\b ####"  # made up to look like control strings
    chats = {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "yes"), ("user", odd)], 3: [("user", "hi"), ("assistant", odd)],
             4: [("user", "hi"), ("assistant", "yes")], 5: [("sys: ###", None), ("assistant", ""), (None, "x")], None: [("assistant", "lone")]}
    rows = [(c, k, role, text, "extra") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, run string")
    write_chats(frame, f"{scratch}/chats")
    back = {r.conv_id: r for r in read_chats(spark, f"{scratch}/chats").collect()}
    for c, turns in chats.items():
        assert [tuple(t) for t in back[c].turns] == [(role or "", text or "") for role, text in turns]
        assert back[c].loss_text == "".join(text or "" for role, text in turns if role == "assistant")
    runs = spark.read.parquet(f"{scratch}/chats/runs").collect()
    assert sum(r.text.count("### user: hi </turn>") for r in runs) == 1
    assert all(r.position == sum(p.chars for p in r.context) for r in runs)
    assert format_chats(frame.limit(0)).count() == 0
