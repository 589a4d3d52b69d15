"""Byte-level BPE from a file of token ranks, by tree reduction.

Encodings of neighbouring texts can be joined, and the join is associative, so
a text of any length is encoded by halves: each half on its own, then the two
joined. A join encodes a window around the seam anew and doubles it until the
tokens outside are proven to stay. That is so at each end of the window when

* the split pattern cuts there whatever surrounds it, or
* the pattern never cuts there and merging the two tokens on either side gives
  just these two. A sequence in which every two neighbours pass this test is
  the encoding of its bytes.

Decoding concatenates the bytes of the halves in the same way.

Null texts count as empty; an empty text has no tokens. Special tokens are not
known: their strings are ordinary text. Repeated rows are encoded each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from cinegrain.llm.tables import by_size, table, tokenizer_file

#: Cuts a text into the pieces that are merged on their own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that are encoded in one go.
LEAF_CHARS = 16_384
#: Tokens on each side of a seam that are encoded anew at first.
WINDOW_TOKENS = 8
#: Bytes of text that leave a Python worker together.
BATCH_BYTES = 2_000_000

_SPACE, _MARK = r"\p{White_Space}", r"[^\p{White_Space}\p{L}\p{N}]"
# Where the pattern always cuts: before white space, and between letters,
# digits and marks, unless an apostrophe may open a contraction.
_CUT = regex.compile(
    rf"(?<=\P{{White_Space}})(?={_SPACE})|(?<=\p{{L}})(?=\p{{N}}|{_MARK})|(?<=\p{{N}})(?=\p{{L}}|{_MARK})"
    rf"|(?<={_MARK})(?=\p{{N}})|(?<={_MARK})(?<!')(?=\p{{L}})")
# Where it never cuts: inside runs of one kind, away from contractions and
# from the last white space of a run.
_WHOLE = regex.compile(
    rf"(?<=\p{{N}})(?=\p{{N}})|(?<=\p{{L}})(?<!'.?.?)(?=\p{{L}})|(?<={_MARK})(?={_MARK})(?!')"
    rf"|(?<={_SPACE})(?={_SPACE}{_SPACE})", regex.DOTALL)


class RankEncoder:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.library = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text."""
        if len(text) <= self.leaf_chars:
            return self.library.encode_to_numpy(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids."""
        if len(ids) <= self.leaf_chars:
            return self.library.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _text_of(self, ids: np.ndarray) -> str | None:
        """The text of the ids; None if they begin or end inside a character."""
        try:
            return self.library.decode_bytes(ids.tolist()).decode()
        except UnicodeDecodeError:
            return None

    def _merged(self, piece: bytes) -> list[int]:
        """The ranks left when the pair of lowest rank merges first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            pairs = [(self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(pairs)
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _stays(self, text: str, at: int, before: int, after: int) -> bool:
        """Whether tokens ``before`` and ``after`` position ``at`` may stand
        next to each other whatever else the text holds."""
        if _CUT.match(text, at):
            return True
        pair = self.token_bytes[before] + self.token_bytes[after]
        return bool(_WHOLE.match(text, at)) and self._merged(pair) == [before, after]

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of ``text`` from those of its parts before and after ``middle``."""
        width = WINDOW_TOKENS
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            while (head := self._text_of(left[i:])) is None:
                i -= 1
            while (tail := self._text_of(right[:j])) is None:
                j += 1
            fresh = self.library.encode_to_numpy(head + tail)
            if ((i == 0 or self._stays(text, middle - len(head), int(left[i - 1]), int(fresh[0])))
                    and (j == len(right) or self._stays(text, middle + len(tail), int(fresh[-1]), int(right[j])))):
                return np.concatenate([left[:i], fresh, right[j:]])
            width *= 2


@lru_cache(maxsize=2)
def encoder(path: str) -> RankEncoder:
    return RankEncoder(path)


def encode_by_ranks(docs: DataFrame, ranks_path: str, text: str = "text",
                    ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each text and the bytes decoded from
    them. Columns of these names in ``docs`` are replaced."""
    kept = docs.drop(ids, decoded)
    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType())),
                         StructField(decoded, BinaryType())])
    position = kept.columns.index(text)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks_path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(position)), 0).to_pylist()
            for start, length in by_size(sizes, BATCH_BYTES):
                part = batch.slice(start, length)
                found = [own.encode(t or "") for t in part.column(position).to_pylist()]
                ends = np.cumsum([0, *map(len, found)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.concatenate(found).astype(np.int32)))
                plain = pa.array([own.decode(x) for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, plain],
                                                 names=[*part.schema.names, ids, decoded])

    return kept.mapInArrow(encode_batches, schema)


def document_rank_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: token count and SHA-256 digests of its token ids (as
    decimal numbers between spaces) and of the bytes decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_by_ranks(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    written = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
