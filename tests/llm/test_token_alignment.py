"""Alignment against a plain version that encodes whole texts with the libraries."""

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinegrain.llm import token_alignment
from cinegrain.llm.bpe import TextCodec
from cinegrain.llm.tables import tokenizer_file

from tests.llm.test_tokenizers import ODD, random_texts

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_alignment(texts):
    """The measures of each text from whole encodings, links found by comparing ranges."""
    library = Tokenizer.from_file(tokenizer_file(A))
    library.encode_special_tokens = True
    a_bytes = TextCodec(tokenizer_file(A)).token_bytes
    model = SentencePieceProcessor(model_file=tokenizer_file(B))

    def ranges(tokens):
        start, found = 0, []
        for token, data in tokens:
            found.append((token, start, start + len(data)))
            start += len(data)
        return found, b"".join(data for _, data in tokens)

    aligned = []
    for text in texts:
        spelt = (" " + (text or "")).encode()
        a, a_text = ranges([(i, a_bytes[i]) for i in library.encode(" " + (text or ""), add_special_tokens=False).ids])
        pieces = [(i, model.id_to_piece(i)) for i in model.encode(text or "")]
        b, b_text = ranges([(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6
                             else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or a_text != spelt or b_text != spelt:
            aligned.append(None)
            continue
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(t) for t, s, e in a if low <= s and e <= high) + "|"
                  + ",".join(str(t) for t, s, e in b if low <= s and e <= high)
                  for low, high in zip([0, *ends], ends)]
        links = [(t, u) for t, s, e in a for u, v, w in b if s < w and v < e]
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(pair for found in aligned if found for pair in set(found[3]))
    best = {}
    for (t, _), n in counts.items():
        best[t] = max(n, best.get(t, 0))
    return [(0, 0, 0, 0, 0, 0, "") if found is None else
            (found[0], found[1], len(found[2]), len(found[3]), sum(counts[p] == best[p[0]] for p in found[3]),
             sum(counts[p] for p in found[3]), hashlib.sha256(";".join(found[2]).encode()).hexdigest())
            for found in aligned]


NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_equals_the_plain_version(spark):
    # Made-up texts, some of them repeated, with odd white space and special strings.
    texts = [None, *[t[:300] for t in ODD], *random_texts(400, 3), *random_texts(20, 3), *["the same text"] * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    found = token_alignment.align_documents(docs, tokenizer_file(A), tokenizer_file(B))
    rows = {r.doc_id: tuple(r[c] for c in NUMBERS) for r in found.collect()}
    assert rows == dict(enumerate(plain_alignment(texts)))


def test_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    short = [(r.doc_id, r.text) for r in docs if len(r.text or "") < 800]
    found = token_alignment.document_token_alignment(spark, odd_dir).collect()
    assert len(found) == len(docs)
    rows = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) for r in found)
    want = Counter((i, *w[:4], w[6]) for (i, _), w in zip(short, plain_alignment([t for _, t in short])))
    assert want and not want - rows


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(none, tokenizer_file(A), tokenizer_file(B)).count() == 0
