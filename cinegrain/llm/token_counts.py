"""Token counts of whole texts under a SentencePiece model.

Only lengths leave the Python workers. A long text is split at safe
boundaries: before a space that follows a non-space. No vocabulary entry
holds a space after another character, so no merge can cross such a
boundary and the counts of the parts add up to the count of the text. Parts
that come again are counted once per worker, and the rest are encoded in
batches of about equal bytes.

Null texts count as empty; an empty text has no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinegrain.llm.tables import table, tokenizer_file

#: Tokens that fit the context window of the model to be trained.
CONTEXT_TOKENS = 4096
#: Bytes of text that are counted together.
BATCH_BYTES = 2_000_000
#: Bytes of remembered parts and their entries per Python worker.
CACHE_BYTES = 80_000_000

# The model writes a space as U+2581, so a text may hold either.
_PART = re.compile("[ ▁]*[^ ▁]+|[ ▁]+")


class TokenCounter:
    """Counts tokens without begin, end or other added tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has tokens that reach over a space; texts can't be split")
        self.known: dict[str, int] = {}
        self.held = 0

    def _count_new(self, parts: list[str]) -> None:
        for part, ids in zip(parts, self.model.encode(parts, num_threads=1)):
            self.known[part] = len(ids)
            self.held += len(part) + 150

    def count(self, texts: list[str]) -> list[int]:
        # The model puts one space before every text it encodes. That stands
        # for the first space of each part but the text's first.
        firsts, rests = [], []
        for text in texts:
            parts = _PART.findall(text)
            firsts.append(parts[0] if parts else None)
            rests.append([p[1:] for p in parts[1:]])
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.held = 0
        self.known[""] = 1  # a single space at the end
        new = {p for parts in rests for p in parts} | {p for p in firsts if p is not None}
        self._count_new(list(new.difference(self.known)))
        get = self.known.__getitem__
        return [0 if first is None else get(first) + sum(map(get, rest))
                for first, rest in zip(firsts, rests)]


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _by_bytes(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that hold about ``BATCH_BYTES`` each."""
    start = total = 0
    for i, n in enumerate(sizes):
        total += n
        if total >= BATCH_BYTES:
            yield start, i + 1 - start
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes) - start


def count_tokens(docs: DataFrame, model_path: str, text: str = "text",
                 n_tokens: str = "n_tokens") -> DataFrame:
    """The columns of ``docs`` but ``text``, and the token count of each text."""
    kept = docs.drop(n_tokens)
    others = [f for f in kept.schema.fields if f.name != text]
    schema = StructType([*others, StructField(n_tokens, LongType())])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(model_path)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
            counts: list[int] = []
            for start, length in _by_bytes(sizes):
                counts += own.count([t or "" for t in texts.slice(start, length).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(f.name)) for f in others),
                 pa.array(counts, pa.int64())], names=[*(f.name for f in others), n_tokens])

    return kept.mapInArrow(count_batches, schema)


def document_token_counts(spark: SparkSession, root: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds the context window."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
