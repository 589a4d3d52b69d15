"""Tree reduction against encoding in one go, and exact round trips."""

import hashlib
import os
import random

import pytest

from cinegrain.llm import rank_bpe
from cinegrain.llm.tables import tokenizer_file

from tests.llm.test_tokenizers import ALPHABET, ODD, random_texts

RANKS = "byte_bpe_50k.tiktoken"


@pytest.mark.parametrize("leaf", [1, 2, 5, 40])
def test_halves_join_to_the_encoding_of_the_whole(leaf):
    encoder = rank_bpe.RankEncoder(tokenizer_file(RANKS), leaf_chars=leaf)
    rng = random.Random(leaf)
    # Texts over few symbols have long runs and many ways to merge them.
    runs = ["".join(rng.choices(rng.sample(ALPHABET, 3), k=50)) for _ in range(1500)]
    for text in runs + random_texts(1500, leaf, 60) + [t[:2000] for t in ODD]:
        ids = encoder.encode(text)
        assert ids.tolist() == encoder.library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_very_long_unsplit_texts():
    encoder = rank_bpe.encoder(tokenizer_file(RANKS))
    for text in ["ab" * 300_000, "日本語" * 50_000, " " * 1_000_000 + "x"]:
        assert encoder.decode(encoder.encode(text)) == text.encode()
    assert encoder.encode("ab" * 50_000).tolist() == encoder.library.encode_ordinary("ab" * 50_000)


def test_documents(spark, odd_dir):
    library = rank_bpe.encoder(tokenizer_file(RANKS)).library
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for row in docs:
        ids = library.encode_ordinary(row.text or "")
        want.append((row.doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((row.text or "").encode())))
    found = [tuple(r) for r in rank_bpe.document_rank_digests(spark, odd_dir).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", None)], "doc_id long, text string, token_ids int")
    rows = rank_bpe.encode_by_ranks(docs, tokenizer_file(RANKS)).collect()
    assert [bytes(r.decoded) for r in rows] == [b"", b"a b"] and rows[0].token_ids == []
    assert rank_bpe.encode_by_ranks(docs.where("doc_id > 5"), tokenizer_file(RANKS)).count() == 0
