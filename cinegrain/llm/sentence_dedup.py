"""Remove passages that repeat anywhere in the corpus, by sliding runs of
sentences.

Every run of several consecutive sentences is hashed and brought together over
all documents. Sentences covered by a run that has occurred before (in a document
with a smaller id, or earlier in the same one) are removed; the first
occurrence stays.

A sentence ends at a line's end or after a word that ends in ``. ! ? , ; :``
or their full-width forms. One of over 16 words is cut into pieces of up to 8,
at places that depend only on the words around them, so every copy of a
passage is cut alike wherever it begins. A run starts at each sentence and
takes in at least three sentences and twelve words, so stock phrases are no
repeats, while any repeated passage of 70 words holds whole runs. Case and the
kind of white space make no difference. In scripts written without spaces,
such as Chinese, Japanese and Thai, each letter counts as a word.

Null and empty texts have no sentences and stay as they are. A text that is
removed whole becomes empty. Repeated rows (same id and text) are one
document. Texts that share an id, or have none, are told apart by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cinegrain.llm.shingles import run_hashes, words
from cinegrain.llm.tables import cut, small, table

RUN_SENTENCES = 3
RUN_WORDS = 12
LONGEST_SENTENCE = 16
LONGEST_PIECE = 8
#: The most frequent runs, whose occurrences are dealt over many tasks.
FREQUENT_RUNS = 1000

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?,;:"))
_WIDE_ENDS = np.isin(np.arange(1 << 16), [ord(c) for c in "。．！？，、；：｡､"])
#: Thai to Tibetan, Burmese, Khmer, Tai scripts, kana and ideographs, half-width kana.
_UNSPACED = [(0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x1950, 0x1A00), (0x1A20, 0x1AB0),
             (0x2E80, 0x3130), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xA9E0, 0xAA00),
             (0xAA60, 0xAAE0), (0xF900, 0xFB00), (0xFF61, 0xFFA0)]
_LETTER, _MARK = 1, 2
#: Letters of these scripts, and the marks that belong to the letter before.
_KINDS = np.zeros(1 << 16, dtype=np.uint8)
for _first, _end in _UNSPACED:
    _KINDS[_first:_end] = [_MARK if category(chr(c))[0] in "MPZ" else _LETTER for c in range(_first, _end)]
_KINDS[_WIDE_ENDS] = _MARK
_RUNS = "row_id long, first int, last int, run long"


def _unspaced(data: np.ndarray) -> tuple[np.ndarray | None, np.ndarray | None]:
    """The bytes at which a letter of a script without spaces, or other text
    after one, starts, and those at which a full-width sentence end ends."""
    leads = np.flatnonzero(data >= 0xE0)
    leads = leads[leads < len(data) - 2]
    if not len(leads):
        return None, None
    first, second, third = (data[leads + k].astype(np.int64) for k in range(3))
    long = first >= 0xF0
    points = np.where(long, 0, (first & 0xF) << 12 | (second & 0x3F) << 6 | third & 0x3F)
    kinds = np.where(long & (first == 0xF0) & (second >= 0xA0), _LETTER, _KINDS[points])
    if not kinds.any():
        return None, None
    opens, closes = np.zeros(len(data) + 4, dtype=bool), np.zeros(len(data) + 4, dtype=bool)
    opens[(leads + 3 + long)[kinds > 0]] = True
    opens[leads[kinds == _MARK]] = False
    opens[leads[kinds == _LETTER]] = True
    closes[leads[_WIDE_ENDS[points]] + 3] = True
    return opens, closes


def _places(hashes: np.ndarray) -> np.ndarray:
    """Marks words at which a long sentence is cut: those whose hash, taken
    with the word before, is the least of any ``LONGEST_PIECE`` in a row.
    Where one word is repeated, only the first pair counts."""
    keys = hashes.copy()
    keys[1:] += hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    none = np.uint64(2**64 - 1)
    keys[1:][keys[1:] == keys[:-1]] = none
    padded = np.full(len(keys) + 2 * (LONGEST_PIECE - 1), none)
    padded[LONGEST_PIECE - 1:1 - LONGEST_PIECE] = keys
    return (_sliding(np.maximum, _sliding(np.minimum, padded)) == keys) & (keys < none)


def _sliding(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of any ``LONGEST_PIECE`` values in a row."""
    width = 1
    while width < LONGEST_PIECE:
        step = min(width, LONGEST_PIECE - width)
        values, width = pick(values[:-step], values[step:]), width + step
    return values


def sentences(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's word hashes, the first word of each sentence, and the first
    byte of each word."""
    data = np.frombuffer(text, dtype=np.uint8)
    letters, wide_ends = _unspaced(data)
    hashes, starts, ends = words(text, letters)
    if not len(hashes):
        return hashes, starts, starts
    lines = np.cumsum(data == ord("\n"))[starts]
    opens = np.ones(len(hashes), dtype=bool)
    opens[1:] = _ENDS_SENTENCE[data[ends[:-1] - 1]] | (lines[1:] != lines[:-1])
    if wide_ends is not None:
        opens[1:] |= wide_ends[ends[:-1]]
    first = np.flatnonzero(opens)
    lengths = np.diff(first, append=len(hashes))
    if lengths.max() > LONGEST_SENTENCE:
        long = np.repeat(lengths > LONGEST_SENTENCE, lengths)
        opens |= long & _places(hashes)
        position = np.arange(len(hashes))
        since = position - np.maximum.accumulate(np.where(opens, position, 0))
        first = np.flatnonzero(opens | long & (since % LONGEST_PIECE == 0))
    return hashes, first, starts


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last sentence and hash of each run."""
    hashes, first_word, _ = sentences(text)
    end_word = np.append(first_word[1:], len(hashes))
    first = np.arange(len(first_word))
    last = np.maximum(first + RUN_SENTENCES - 1, np.searchsorted(end_word, first_word + RUN_WORDS))
    first, last = first[last < len(first_word)], last[last < len(first_word)]
    found = run_hashes(hashes, first_word[first], end_word[last])
    return first.astype(np.int32), last.astype(np.int32), found.view(np.int64)


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for start in range(0, len(batch), 500):
            found = [runs(t or b"") for t in texts.slice(start, 500).to_pylist()]
            ids = batch.column("row_id").slice(start, 500).to_numpy(zero_copy_only=False)
            first, last, run = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(f) for f, _, _ in found])), pa.array(first), pa.array(last),
                 pa.array(run)], names=["row_id", "first", "last", "run"])


def without_sentences(text: bytes, covered: list[dict]) -> tuple[bytes, int]:
    """The text without the sentences of the covered runs, and their number."""
    _, first_word, starts = sentences(text)
    change = np.zeros(len(first_word) + 1, dtype=np.int64)
    np.add.at(change, [c["first"] for c in covered], 1)
    np.add.at(change, [c["last"] + 1 for c in covered], -1)
    removed = np.cumsum(change)[:-1] > 0
    bounds = np.append(starts[first_word], len(text))
    kept = [text[:bounds[0]], *(text[bounds[i]:bounds[i + 1]] for i in np.flatnonzero(~removed))]
    return b"".join(kept), int(removed.sum())


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``: the id, or the text's hash where the id is
    null or stands for several texts."""
    digest = F.xxhash64("text")
    shared = (docs.groupBy(F.col("doc_id").alias("_id")).agg(F.min(digest).alias("a"), F.max(digest).alias("b"))
              .where("a < b or _id is null").select("_id"))
    marked = docs.join(small(cut(shared)).withColumn("_shared", F.lit(True)),
                       F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return marked.withColumn("row_id", F.when(F.col("_shared"), digest).otherwise(F.col("doc_id"))).drop(
        "_id", "_shared")


def _later_runs(found: DataFrame) -> DataFrame:
    """All runs but the first occurrence of each.

    Occurrences are ordered within each run. Those of very frequent runs are
    dealt over many parts, and the first ones of all parts are then ordered
    once more. A sketch of all runs tells which are frequent; it only decides
    how the work is spread."""
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top, total = found.agg(F.expr(f"approx_top_k(run, {FREQUENT_RUNS})"), F.count(F.lit(1))).first()
    frequent = [t["item"] for t in top or [] if t["count"] * parts * 10 > total]
    part = F.when(F.col("run").isin(frequent), F.pmod(F.xxhash64("row_id", "first"), F.lit(parts)))
    place = F.rank().over(Window.partitionBy("run", "part").orderBy("row_id", "first"))
    later = cut(found.withColumn("part", part).withColumn("place", place).where("place > 1 OR part IS NOT NULL"))
    again = F.rank().over(Window.partitionBy("run").orderBy("row_id", "first"))
    firsts = later.where("place = 1").withColumn("place", again)
    return later.unionByName(firsts).where("place > 1").select("row_id", "first", "last")


def remove_repeated_passages(docs: DataFrame, removed: str = "n_removed") -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with repeated passages
    removed from ``text``, and the number of sentences removed."""
    named = _with_row_ids(docs.select([F.col(c) for c in docs.columns if c not in ("row_id", removed)]))
    found = named.select("row_id", "text").mapInArrow(_run_rows, _RUNS)
    covered = _later_runs(found).groupBy("row_id").agg(F.collect_set(F.struct("first", "last")).alias("_covered"))
    joined = named.join(covered, "row_id", "left").drop("row_id")

    others = [f for f in joined.schema.fields if f.name != "_covered"]
    schema = StructType([*others, StructField(removed, IntegerType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column("text").cast(pa.binary()).to_pylist(), []
            for i, runs_of_row in enumerate(batch.column("_covered").to_pylist()):
                count = 0
                if runs_of_row:
                    texts[i], count = without_sentences(texts[i], runs_of_row)
                counts.append(count)
            columns = {f.name: batch.column(f.name) for f in others}
            columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            columns[removed] = pa.array(counts, pa.int32())
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without repeated passages and the number of
    sentences removed."""
    return remove_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, with their columns unchanged."""
    found = remove_repeated_passages(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text"))
    return found.select([F.col("text") if c == "text" else F.col(f"_row.{c}").alias(c) for c in docs.columns])
