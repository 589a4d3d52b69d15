"""Host-level quality rules in DataFrame functions only.

Every text gets a few counts and a base verdict of its own. The failures are
then added up by host (a domain, or any column naming where a document comes
from). A host's failure rate is shrunk towards the overall rate by a beta
prior that is fitted to the spread between hosts, so that a host with few
documents is not condemned by one bad page. A host whose shrunk rate is above
the limit loses its other documents too.

Words are runs of characters other than space and U+0009 to U+000D. A null
text has no words and fails. Documents without a host form one host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.functions.literals import let
from cinegrain.llm.tables import cut, small, table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: A host is rejected above this shrunk share of failing documents.
MAX_HOST_FAILURES = 0.5

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def _windows(words: Column) -> Column:
    """A hash for each run of ``REPEAT_WINDOW`` words, by its first word."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(
        word, *[F.get(words, i + k) for k in range(1, REPEAT_WINDOW)]))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur more than once."""
    def starts(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, i: (
            (w["hash"] == F.get(ordered, i - 1)["hash"]) | (w["hash"] == F.get(ordered, i + 1)["hash"])))
        return F.array_sort(F.transform(repeated, lambda w: w["at"]))

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda start, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, i + 1) - start, F.lit(REPEAT_WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda sum_, step: sum_ + step)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return let(let(ordered, starts), total)


def _written_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                    lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _counts(text: Column) -> Column:
    """The counts and base verdict of a text as one struct. Each step is bound
    to a name, so it runs once wherever the optimizer moves the expression."""
    def with_windows(words: Column) -> Column:
        return let(_windows(words), lambda windows: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
            .otherwise(_covered(windows)).cast("bigint").alias("n_repeat_words")))

    def with_lines(of_words: Column, lines: Column) -> Column:
        return F.struct(
            of_words["n_words"].alias("n_words"), of_words["word_chars"].alias("word_chars"),
            F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            of_words["n_repeat_words"].alias("n_repeat_words"),
            ((of_words["n_words"] < MIN_WORDS)
             | (100 * of_words["n_repeat_words"] > MAX_REPEATED_PERCENT * of_words["n_words"])
             ).alias("base_failed"))

    return let(let(words_of(text), with_windows),
               lambda of_words: let(_written_lines(text), lambda lines: with_lines(of_words, lines)))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def with_base_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each text and ``base_failed``."""
    own = [c for c in docs.columns if c not in COUNTS]
    counted = docs.select(*own, _counts(F.col(text)).alias("_counts"))
    return counted.select(*own, *[F.col(f"_counts.{c}").alias(c) for c in COUNTS])


def rejected_hosts(rated: DataFrame, host: str, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Hosts (column ``_host``) whose shrunk failure rate is above the limit,
    from rows holding a host and ``base_failed``."""
    hosts = cut(rated.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.col("base_failed").cast("int")).alias("failed")))
    overall = hosts.agg(F.sum("docs").alias("docs"), F.sum("failed").alias("failed"),
                        F.count(F.lit(1)).alias("hosts")).first()
    if not overall["docs"]:
        return hosts.select("_host")
    rate = overall["failed"] / overall["docs"]
    spread = hosts.agg((F.sum(F.col("docs") * F.pow(F.col("failed") / F.col("docs") - rate, 2))
                        / overall["docs"]).alias("v")).first()["v"]
    noise = rate * (1 - rate)
    between = max(spread - noise * (overall["hosts"] - 1) / overall["docs"], noise * 1e-4, 1e-9)
    strength = max(noise / between - 1, 1.0)
    shrunk = (F.col("failed") + rate * strength) / (F.col("docs") + strength)
    return hosts.where(shrunk > max_failures).select("_host")


def with_verdict(rated: DataFrame, host: str, rejected: DataFrame) -> DataFrame:
    """``rated`` with ``kept``: neither the document nor its host failed."""
    bad = small(rejected.withColumn("_bad", F.lit(True)))
    joined = rated.join(bad, F.col(host).eqNullSafe(F.col("_host")), "left")
    return (joined.withColumn("kept", ~F.col("base_failed") & F.col("_bad").isNull())
            .drop("_host", "_bad"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts behind the rules, the base verdict and the
    final one."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    rated = cut(with_base_rules(docs).drop("text"))
    return with_verdict(rated, "source", rejected_hosts(rated, "source")).drop("source")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    rated = docs.select("*", _counts(F.col("text"))["base_failed"].alias("_failed"))
    hosts = rated.select(F.col(host).alias("_of"), F.col("_failed").alias("base_failed"))
    rejected = small(rejected_hosts(hosts, "_of"))
    good = rated.where(~F.col("_failed"))
    return good.join(rejected, F.col(host).eqNullSafe(F.col("_host")), "left_anti").select(*docs.columns)
