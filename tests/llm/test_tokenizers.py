"""Encoding, decoding and counting against the tokenizer libraries themselves."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinegrain.llm import bpe, token_counts
from cinegrain.llm.tables import tokenizer_file

# Made-up texts with odd white space, contractions, special strings and
# characters of one to four bytes.
ALPHABET = ["a", "s", "ll", "the", "'", "'s", " ", "  ", "\n", "\t", " ", "▁", "1", "23", "!",
            "...", "é", "日本", "\U0001f600", "<|endoftext|>", "<|end", "</s>", "\x1c", "\r\n"]
ODD = ["", " ", "  ", "a ", " a", "a  b", "\n a", "x" * 9000, " " * 5000, "'s" * 3000, "日本語" * 3000]


def random_texts(n, seed, most=40):
    rng = random.Random(seed)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(0, most))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_pieces_encode_and_decode_like_the_library(library):
    codec = bpe.TextCodec(tokenizer_file("byte_bpe_50k.json"))
    texts = ODD + random_texts(3000, 1)
    for text, ids in zip(texts, codec.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == want, text
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False) == text


@pytest.mark.parametrize("leaf", [1, 3, 16])
def test_tree_concatenation_equals_one_pass(library, leaf):
    codec = bpe.TextCodec(tokenizer_file("byte_bpe_50k.json"), leaf_chars=leaf)
    runs = ["ab" * 400, "é" * 300, "!" * 500, "a'" * 90 + "s", " " * 300 + "a"]
    for text in runs + random_texts(1500, leaf, 60):
        assert codec.encode_unsplit(text) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_keep_other_columns(spark, library):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (None, "café au lait", "y")],
                                 "doc_id long, text string, token_ids string")
    rows = bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert [r.decoded_text for r in rows] == ["", "", "café au lait"]
    assert np.frombuffer(rows[2].token_ids, "<u4").tolist() == library.encode("café au lait").ids


def test_counts_equal_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = ODD + random_texts(4000, 7)
    assert token_counts.TokenCounter(path).count(texts) == [len(model.encode(t)) for t in texts]


def test_corpus_queries(spark, odd_dir, library):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    key = lambda r: tuple(map(str, r))
    counts = token_counts.document_token_counts(spark, odd_dir).collect()
    want = [(i, len(t.encode()), len(n := model.encode(t)), len(n) > 4096) for i, t in texts]
    assert sorted(map(tuple, counts), key=key) == sorted(want, key=key)
    digests = bpe.document_token_digests(spark, odd_dir).collect()
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for i, t in texts:
        ids = library.encode(t, add_special_tokens=False).ids
        want.append((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(t.encode())))
    assert sorted(map(tuple, digests), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string").where(F.lit(True))
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert bpe.encode_and_decode(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
