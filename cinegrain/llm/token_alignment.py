"""How the tokens of two tokenizers line up over a corpus.

Equal texts are aligned once: the documents are shuffled by their full text,
and each distinct text is encoded by both tokenizers. Token ends that both
share cut the text into groups. Two tokens whose bytes overlap are linked, and
a pair of ids counts as many documents as hold it linked: each distinct text
adds the number of its copies. The measures then go back to all documents.

Tokenizer A is byte-level (a ``tokenizers`` file), B a SentencePiece model. B
puts a space before every text, so A is given one too. No token of either
reaches from a character into a following space, so texts are cut there and a
part that comes again is aligned once per worker.

Special tokens are not used; their strings are ordinary text. A text that is
null, empty or not spelt out in full by both tokenizers has no tokens, groups
or links. Repeated rows are documents of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.llm.bpe import TextCodec
from cinegrain.llm.tables import by_size, cut, small, stored, table, tokenizer_file

#: Bytes of text that are aligned together.
BATCH_BYTES = 1_000_000
#: Bytes of remembered parts and their tokens per Python worker.
CACHE_BYTES = 100_000_000
#: Pairs of token ids whose counts may be broadcast. Their number is bounded
#: by the two vocabularies, not by the corpus.
BROADCAST_PAIRS = 5_000_000

_PART = re.compile(r" *[^ ]+| +")
_SPACE_AFTER_OTHER_SPACE = re.compile(r"[^\S ] ")
_FRESH_START = re.compile(r"(?= )(?<=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligner:
    """Aligns texts and remembers the tokens of the parts it has seen."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        codec = TextCodec(a_path)
        codec.tokenizer.encode_special_tokens = True
        self.a = codec.tokenizer
        self.b = SentencePieceProcessor(model_file=b_path)
        self.bytes = [codec.token_bytes, [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]]
        self.lengths = [np.array(list(map(len, tokens))) for tokens in self.bytes]
        # Each id as it is written inside and at the end of its side of a group.
        self.written = pa.array([f"{i}{mark}" for tokens, end in zip(self.bytes, "|;")
                                 for i in range(len(tokens)) for mark in ("," + end)])
        self.lone_space = [self.b.piece_to_id("▁")]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.held = 0
        self.spelt = np.empty(0, dtype=bool)
        self.ids = [np.empty(0, dtype=np.int64)] * 2
        self.sizes = [np.empty(0, dtype=np.int64)] * 2

    def _learn(self, parts: list[str]) -> None:
        if not parts:
            return
        found_a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        found_b = self.b.encode([part[1:] for part in parts], num_threads=1)
        found_b = [ids if part != " " else self.lone_space for part, ids in zip(parts, found_b)]
        spelt = np.ones(len(parts), dtype=bool)
        for side, found in enumerate((found_a, found_b)):
            flat = list(chain.from_iterable(found))
            join = lambda ids, tokens=self.bytes[side]: b"".join(map(tokens.__getitem__, ids))
            if join(flat) != "".join(parts).encode():
                spelt &= [join(ids) == part.encode() for part, ids in zip(parts, found)]
            self.ids[side] = np.append(self.ids[side], flat)
            self.sizes[side] = np.append(self.sizes[side], list(map(len, found)))
        self.spelt = np.append(self.spelt, spelt)
        self.number.update(zip(parts, range(len(self.number), len(self.spelt))))
        self.held += sum(map(len, parts)) + 150 * len(parts)

    def _tokens(self, side: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered parts in a row, and how many each part has."""
        starts, each = np.cumsum(self.sizes[side]) - self.sizes[side], self.sizes[side][numbers]
        return self.ids[side][np.arange(each.sum()) + np.repeat(starts[numbers] - np.cumsum(each) + each, each)], each

    def _parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all parts of all texts in a row, and each one's text.
        Texts that a tokenizer doesn't spell out have none."""
        parts = []
        for text in texts:
            split = _FRESH_START.split if _SPACE_AFTER_OTHER_SPACE.search(text) else _PART.findall
            parts.append(split(" " + text) if text else [])
        if self.held > CACHE_BYTES:
            self.forget()
        self._learn(list(set(chain.from_iterable(parts)).difference(self.number)))
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(parts)), dtype=np.int64)
        of = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        good = ~np.isin(of, of[~self.spelt[numbers]])
        return numbers[good], of[good]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text: numbers of A tokens, B tokens, groups and links, the
        groups, the distinct links and how often each occurs."""
        numbers, of = self._parts(texts)
        (a, each_a), (b, each_b) = self._tokens(0, numbers), self._tokens(1, numbers)
        n_a, n_b = (np.bincount(of, each, len(texts)).astype(np.int64) for each in (each_a, each_b))
        # Both cover the same bytes, so a token is known by the byte it ends at.
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        size = int(end_a[-1]) + 1 if len(a) else 1
        ends = np.zeros((2, size), dtype=bool)
        ends[0, end_a] = ends[1, end_b] = True
        until_a, until_b = np.cumsum(ends, axis=1, dtype=np.int32)
        shared = np.flatnonzero(ends[0] & ends[1])
        cuts = np.flatnonzero(ends[0] | ends[1])
        text_of_a = np.repeat(of, each_a)

        in_a, in_b = until_a[cuts] - ends[0, cuts], until_b[cuts] - ends[1, cuts]
        n_pairs = len(self.bytes[0]) * len(self.bytes[1])
        link, occurs = np.unique(text_of_a[in_a] * n_pairs + a[in_a] * len(self.bytes[1]) + b[in_b], return_counts=True)
        each_link = pa.array(np.searchsorted(link, np.arange(len(texts) + 1) * n_pairs), pa.int32())

        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.append(0, until_b[shared])[group_a]] = 2 * a + ends[1, end_a]
        order[np.arange(len(b)) + until_a[shared][group_b]] = 2 * (len(self.bytes[0]) + b) + ends[0, end_b]
        _, offsets, data = self.written.take(pa.array(order)).buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[np.append(0, np.cumsum(n_a + n_b))] if len(order) else [0] * (len(texts) + 1)
        data = memoryview(data) if len(order) else b""
        groups = [bytes(data[low:max(low, high - 1)]) for low, high in zip(offsets, offsets[1:])]
        return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text_of_a[until_a[shared] - 1], minlength=len(texts))),
                pa.array(np.bincount(text_of_a[in_a], minlength=len(texts))), pa.array(groups, pa.binary()).cast(pa.string()),
                pa.ListArray.from_arrays(each_link, pa.array(link % n_pairs)), pa.ListArray.from_arrays(each_link, pa.array(occurs))]


def _piece_bytes(piece: str) -> bytes:
    byte = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def align_texts(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align each row's ``text``, given with its number of ``copies``.

    Returns both with ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the
    ``groups`` (``a1,a2|b1;a3|b2``: ids of A and B), the distinct linked
    ``pairs`` (A id times the size of B's vocabulary, plus B id) and how often
    each ``occurs``."""
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(a_path, b_path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
            for start, length in by_size(sizes, BATCH_BYTES):
                part = batch.slice(start, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text"), part.column("copies"),
                     *own.align([t or "" for t in part.column("text").to_pylist()])],
                    names=["text", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "occurs"])

    return texts.select("text", "copies").mapInArrow(
        align_batches, "text string, copies long, n_a long, n_b long, n_groups long, n_links long, "
                       "groups string, pairs array<long>, occurs array<long>")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Per linked ``pair``: the documents that hold it (``count``), and
    whether no other pair of its A id has more (``best``)."""
    counts = cut(aligned.select("copies", F.explode("pairs").alias("pair"))
                 .groupBy("pair").agg(F.sum("copies").alias("count"))
                 .withColumn("a", F.floor(F.col("pair") / b_size)))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return cut(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))


def align_documents(docs: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the measures of its alignment: ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    commonest of its A id), ``count_sum`` (the counts of all links' pairs) and
    ``groups_sha256`` (empty without tokens). Columns of these names in
    ``docs`` are replaced."""
    from sentencepiece import SentencePieceProcessor

    texts = docs.where(F.length(text) > 0).groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = stored(align_texts(texts, a_path, b_path).select(
        F.sha2("text", 256).alias("_text_key"), "copies", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "pairs", "occurs"))
    counts = pair_counts(aligned, SentencePieceProcessor(model_file=b_path).get_piece_size())
    links = aligned.select("_text_key", F.explode(F.arrays_zip("pairs", "occurs")).alias("link")).select(
        "_text_key", F.col("link.pairs").alias("pair"), F.col("link.occurs").alias("occurs"))
    sums = links.join(small(counts, BROADCAST_PAIRS), "pair").groupBy("_text_key").agg(
        F.sum(F.when(F.col("best"), F.col("occurs")).otherwise(0)).alias("n_best"),
        F.sum(F.col("occurs") * F.col("count")).alias("count_sum"))
    measures = aligned.drop("copies", "pairs", "occurs").join(sums, "_text_key", "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kept = docs.withColumn("_text_key", F.sha2(text, 256)).drop(text, *numbers, "groups_sha256")
    return kept.join(measures, "_text_key", "left").drop("_text_key").fillna(0, numbers).fillna("", ["groups_sha256"])


def document_token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how its tokens under a byte-level and a SentencePiece
    tokenizer line up, and how common its links are in the corpus."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return align_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                           tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
