"""Token counts against encoding each text whole."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from wakeline.llm.token_counts import spliced_ids, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
BITS = ["the", " ", "  ", "\n", " \n ", "\t", "don't", "'re", "'", "Ä", "中文", " ", "　 ", "12345", "!!", "<|endoftext|>", "<|endo", "word", " of", "\x1c ", "🙂"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def made_up_text(rnd, n):
    return "".join(rnd.choice(BITS) for _ in range(n))


def test_splices_equal_the_whole(tokenizer):
    rnd = random.Random(2)
    texts = [made_up_text(rnd, rnd.randrange(1, 400)) for _ in range(300)]
    texts += ["x" * 3000 + " end", " " * 2000 + "a b", "ab " * 900, "", "a", "\n" * 700, "word " + "é" * 1500 + " of " * 50]
    for text in texts:
        assert spliced_ids(tokenizer, text, chunk=64, overlap=16) == whole(tokenizer, text)


def test_counts(spark, tokenizer):
    rnd = random.Random(3)
    texts = [made_up_text(rnd, rnd.randrange(0, 200)) for _ in range(300)] + [None, "", " ", "the " * 20_000, "x" * 40_000, "é\n" * 30_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "null id", 1)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts(docs, FILE).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        assert (got[i].n_bytes, got[i].n_tokens) == (len((text or "").encode()), len(whole(tokenizer, text)))
    assert token_counts(docs.limit(0), FILE).collect() == []
