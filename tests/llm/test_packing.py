"""Tokenization against the tokenizers library, and packing by its limits and round trip."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm.packing import Limits, Packer, pack_texts
from adlens.llm.token_ids import ByteLevelIds, WordCounts, read_tokenizer

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", " ", "  ", "\n", "\t", "The", "don't", "'", "é", "ΣΑΣ", "İ", "é", "𝄞", "12", "²", ".", "...", "\x1c", "　", "\xa0",
         "<|endoftext|>", "<|startoftext|>", " word", " x\n", "_", "\x00", "́", "ß"]


@pytest.fixture(scope="module")
def tools():
    return [(Tokenizer.from_file(f), kind(read_tokenizer(f))) for f, kind in ((BYTES, ByteLevelIds), (WORDS, WordCounts))]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS) | st.text(max_size=4), max_size=12).map("".join), max_size=5))
def test_tokens_are_those_of_the_library(tools, texts):
    (official, ids), (words, counts) = tools
    want = [official.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids(texts)] == want
    assert counts(texts) == [len(words.encode(t, add_special_tokens=False).ids) for t in texts]


def test_packer_keeps_every_limit():
    r = random.Random(1)
    limits = Limits(tokens=64, segments=4, loss_tokens=40)
    examples = [(i, n, r.randint(0, n)) for i, n in enumerate(r.choices(range(1, 150), k=3000))]
    packer = Packer(limits)
    pieces = [*packer.add(examples[:1700]), *packer.add(examples[1700:]), *packer.finish()]
    used, covered = {}, {}
    for number, start, length, sequence, offset in pieces:
        tokens, segments, loss = used.get(sequence, (0, 0, 0))
        assert offset == tokens and length > 0
        bearing = max(0, start + length - max(start, examples[number][2]))
        used[sequence] = (tokens + length, segments + 1, loss + bearing)
        covered.setdefault(number, []).append((start, length))
    assert all(t <= 64 and s <= 4 and loss <= 40 for t, s, loss in used.values())
    for number, length, _ in examples:
        at = 0
        for start, n in sorted(covered[number]):
            assert start == at
            at += n
        assert at == length


def test_packed_sequences_give_the_texts_back(spark):
    r = random.Random(2)
    official = Tokenizer.from_file(BYTES)
    texts = [" ".join(r.choices(["the", "Stone", "é,", "x\ny"], k=r.choice([1, 5, 300, 4000]))) for _ in range(80)]
    texts += [None, "", " ", "two  spaces", "same", "same"]
    rows = [(i if i else None, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)
    pieces = pack_texts(docs, BYTES).collect()
    got, filled = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        got[p.doc_id] = got.get(p.doc_id, b"") + p.ids
        assert len(p.ids) == 4 * p.length
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, t, *_ in rows:
        assert np.frombuffer(got[i], "<u4").tolist() == official.encode(t or "", add_special_tokens=False).ids + [1]
    total = 0
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        total += at if at & (at - 1) == 0 else 2048
    assert total <= 1.01 * sum(p.length for p in pieces)
    assert pack_texts(docs.limit(0), BYTES).count() == 0


def test_prompts_bear_no_loss_but_are_packed(spark):
    docs = spark.createDataFrame([(1, "answer", "question here")], "doc_id long, text string, ask string")
    pieces = pack_texts(docs, BYTES, prompt_col="ask", limits=Limits(loss_tokens=1)).collect()
    assert sum(p.length for p in pieces) == pieces[0].doc_tokens
    assert len({p.sequence_id for p in pieces}) >= 2
