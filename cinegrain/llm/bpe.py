"""Byte-level BPE encoding and decoding of whole texts, however long.

A text is first cut where the tokenizer always starts afresh: before a space
that follows a character other than white space. The pieces between such
cuts are encoded in batches and remembered, since most are words that come
again.

A long piece without any such cut (a base64 blob, a text in a script without
spaces) is encoded by tree concatenation: its leaves are encoded side by
side, then neighbours are joined pairwise. A join re-encodes a window around
the seam and doubles it until the window's outer tokens equal the ones that
both sides had there, so the result equals encoding the piece in one go.

Null texts count as empty. An empty text has no tokens.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cinegrain.llm.tables import table, tokenizer_file

#: Characters of an unsplit piece that are encoded in one go.
LEAF_CHARS = 4096
#: Outer tokens of a window that must equal the tokens found before the join.
AGREE = 3
#: Bytes of remembered pieces, their ids and their entries per Python worker.
CACHE_BYTES = 50_000_000
#: Characters of text that are looked up together.
GROUP_CHARS = 250_000

_PIECE = re.compile(r" *[^ ]+| +")
_SPACE_AFTER_OTHER_SPACE = re.compile(r"[^\S ] ")
_FRESH_START = re.compile(r"(?= )(?<=\S)")


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as the characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TextCodec:
    """Encoder and decoder for one byte-level tokenizer file."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = _byte_of_char()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = (token.encode() if token in self.special
                                   else bytes(byte_of[c] for c in token))
        self.known: dict[str, array] = {}
        self.held = 0

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, text: str) -> list[str]:
        """The text cut before each space that follows a non-space."""
        if _SPACE_AFTER_OTHER_SPACE.search(text):
            return _FRESH_START.split(text)
        return _PIECE.findall(text)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        cut = [self.pieces(text) for text in texts]
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.held = 0
        new = list({p for pieces in cut for p in pieces}.difference(self.known))
        long = [p for p in new if len(p) > self.leaf_chars]
        short = [p for p in new if len(p) <= self.leaf_chars]
        found = {p: array("I", self.encode_unsplit(p)) for p in long}
        known = self.known
        for p, ids in zip(short, self._encode_all(short)):
            known[p] = array("I", ids)
            self.held += len(p) + 4 * len(ids) + 200
        for pieces in cut:
            joined = array("I")
            for p in pieces:
                joined += known[p] if p in known else found[p]
            yield joined.tolist()

    def _leaves(self, text: str) -> list[str]:
        """Leaves of ``leaf_chars`` characters; no special token is cut."""
        leaves, start = [], 0
        while start < len(text):
            end = min(start + self.leaf_chars, len(text))
            for token in self.special:
                at = text.find(token, max(start, end - len(token) + 1), end + len(token) - 1)
                if start <= at < end < at + len(token):
                    end = at if at > start else at + len(token)
            leaves.append(text[start:end])
            start = end
        return leaves

    def encode_unsplit(self, text: str) -> list[int]:
        """Token ids of a text by tree concatenation."""
        parts = self._encode_all(self._leaves(text))
        while len(parts) > 1:
            joined = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return parts[0] if parts else []

    def _inside_character(self, token: int) -> bool:
        return 0x80 <= self.token_bytes[token][0] < 0xC0

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 4 * AGREE
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            while i > 0 and self._inside_character(left[i]):
                i -= 1
            while j < len(right) and self._inside_character(right[j]):
                j += 1
            window = b"".join(map(self.token_bytes.__getitem__, left[i:] + right[:j])).decode()
            fresh = self._encode_all([window])[0]
            if ((i == 0 or fresh[:AGREE] == left[i:i + AGREE])
                    and (j == len(right) or fresh[-AGREE:] == right[j - AGREE:j])):
                return left[:i] + fresh + right[j:]
            width *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> TextCodec:
    return TextCodec(path)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group: list[str] = []
    chars = 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text",
                      ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with the token ids of each text and the text decoded from them.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers (four
    bytes a token, a quarter of an array column's cost), ``decoded`` the
    decoded text. Columns of these names in ``docs`` are replaced.
    """
    kept = docs.drop(ids, decoded)
    schema = StructType([*kept.schema.fields, StructField(ids, BinaryType()),
                         StructField(decoded, StringType())])
    position = kept.columns.index(text)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        own = codec(tokenizer_path)
        for batch in batches:
            start = 0
            texts = [t or "" for t in batch.column(position).to_pylist()]
            for group in _groups(texts):
                packed, plain = [], []
                for found in own.encode(group):
                    packed.append(np.array(found, dtype="<u4").tobytes())
                    plain.append(own.decode(found))
                part = batch.slice(start, len(group))
                start += len(group)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(packed, pa.binary()), pa.array(plain, pa.string())],
                    names=[*batch.schema.names, ids, decoded])

    return kept.mapInArrow(encode_batches, schema)


def document_token_digests(spark: SparkSession, root: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: token count and SHA-256 digests of its token ids and of
    the text decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
