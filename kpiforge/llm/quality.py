"""Quality rules: reject texts that are too short or repeat themselves, and texts that consist of lines common on
their host.

The second rule looks across documents. Lines are normalised and hashed, and for each host the distinct documents
with each line are counted. Lines above the limit are removed, and a document left with too few of its words is
rejected. Exact copies of a text count as one document, and the first document with a common line keeps it, so a
text never goes merely because it was copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import WORD, let, table, words

WINDOW = 8
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in runs of ``WINDOW`` words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        # Equal windows become neighbours when sorted with their places; a window then covers the words up to
        # the next such window, at most its own length.
        def places(ordered: Column) -> Column:
            return F.sort_array(F.transform(
                F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"])
                         .eqNullSafe(True)),
                lambda x: x["i"],
            ))

        def total(starts: Column) -> Column:
            gaps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(placed, places), total))

    starts = F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(windows, covered))


def text_measures(text: Column) -> Column:
    """Counts over a whole text: words, characters in words, symbols, repeated lines and repeated words. A null
    text has none of them."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    return let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        _repeated_words(tokens).cast("long").alias("n_repeat_words"),
    ))


def fails_alone(measures: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Whether a text fails by its own measures: too few words, or too many of them in repeated runs."""
    return (measures["n_words"] < min_words) | (100 * measures["n_repeat_words"] > max_repeat_percent * measures["n_words"])


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per line of every document that is not blank, with the hash of its normalised form and its number of words.

    Lines are compared in lower case, without digits and with outer blanks removed."""
    plain = F.trim(F.translate(F.lower("line"), "0123456789\t\x0b\x0c\r", ""))
    return (
        docs.select("doc_id", F.coalesce(F.concat(F.lit("/"), F.col(host)), F.lit("")).alias("host"),
                    F.xxhash64("text").alias("content"), F.explode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line"))
        .select("doc_id", "host", "content", plain.alias("plain"), F.regexp_count("line", F.lit(WORD)).alias("words"))
        .where(F.col("plain") != "")
        .select("doc_id", "host", "content", F.xxhash64("plain").alias("line"), "words")
    )


def common_line_words(docs: DataFrame, host: str = "source", min_documents: int = 20, max_share: float = 0.1) -> DataFrame:
    """``doc_id, removed``: how many words each document loses with the common lines of its host; only documents that
    lose some.

    A line is common if more than ``min_documents`` distinct documents of the host have it, and more than
    ``max_share`` of them. The document with the smallest id among those with a common line keeps it. A null host
    is a host of its own; documents without an id are never returned.
    """
    lines = _lines(docs, host)
    sizes = (
        docs.select(F.coalesce(F.concat(F.lit("/"), F.col(host)), F.lit("")).alias("host"), F.xxhash64("text").alias("content"))
        .distinct().groupBy("host").agg(F.count("*").alias("documents"))
    )
    common = (
        lines.groupBy("host", "line", "content").agg(F.min("doc_id").alias("first_id"))
        .groupBy("host", "line").agg(F.count("*").alias("n"), F.min("first_id").alias("first_id"))
        .where(F.col("n") > min_documents)
        .join(sizes, "host")
        .where(F.col("n") > max_share * F.col("documents"))
        .select("host", "line", "first_id")
    )
    return (
        lines.join(common, ["host", "line"]).where(F.col("doc_id") != F.col("first_id"))
        .groupBy("doc_id").agg(F.sum("words").alias("removed"))
    )


def is_depleted(n_words: Column, removed: Column, min_left: float = 1 / 3) -> Column:
    """Whether less than ``min_left`` of a document's words remain without the common lines; ``removed`` may be null."""
    return F.coalesce(n_words - removed < min_left * n_words, F.lit(False))


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document: ``base_failed`` by its own measures, ``kept`` if neither these nor
    the common lines of its host speak against it."""
    measured = docs.select("doc_id", text_measures(F.col("text")).alias("m"))
    failed = fails_alone(F.col("m"))
    return measured.join(common_line_words(docs, host), "doc_id", "left").select(
        "doc_id", "m.*", failed.alias("base_failed"), (~failed & ~is_depleted(F.col("m.n_words"), F.col("removed"))).alias("kept")
    )


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass both rules, with all their columns."""
    good = docs.where(let(text_measures(F.col("text")), lambda measures: ~fails_alone(measures)))
    losses = common_line_words(docs, host).select("doc_id", F.col("removed").alias("_removed"))
    n_words = F.regexp_count("text", F.lit(WORD))
    return (
        good.join(losses, "doc_id", "left")
        .where(F.col("_removed").isNull() | ~is_depleted(n_words, F.col("_removed")))
        .select(*[good[c] for c in docs.columns])
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    return quality_verdicts(table(spark, tables_dir, "documents"))
