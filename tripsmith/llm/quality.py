"""Quality rules for documents as a short-circuit cascade of native column expressions."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.storage import materialize

#: Rows on which the rules' costs and rejections are estimated.
SAMPLE_ROWS = 500
SPACE = r"[\x20\x09-\x0D]+"

FEWEST_WORDS = 50
MOST_REPEATED_WORDS = 0.5
MOST_SYMBOLS_PER_WORD = 0.1
MOST_DUPLICATE_LINES = 0.4
MOST_CAPITALS = 0.3


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use).getItem(0)


def rest(values: Column) -> Column:
    """An array without its first value, to pair each value with the next."""
    return F.slice(values, 2, F.greatest(F.size(values), F.lit(1)))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines that equal an earlier one."""
    return bound(lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(found: Column) -> Column:
    """Words that stand in a three-word window found twice or more.

    Most texts repeat no window, which the number of different window hashes tells. For
    the others, hashes are sorted with their positions, so that equal windows are
    neighbours. Overlapping windows share words, so each adds at most its distance to the
    next.
    """

    def windows(w: Column) -> Column:
        pairs = F.zip_with(w, rest(w), lambda a, b: F.xxhash64(a, b))
        hashes = F.zip_with(pairs, F.slice(w, 3, F.size(w)), lambda a, b: F.xxhash64(a, b))
        return F.slice(hashes, 1, F.size(w) - 2)

    def starts(placed: Column) -> Column:
        """Where the windows found twice start, given the sorted hashes with positions."""
        twice = F.zip_with(
            placed, rest(placed), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))
        )
        return F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))

    def covered(at: Column) -> Column:
        window = F.lit(3).cast("long")
        each = F.zip_with(at, rest(at), lambda a, b: F.least(window, F.coalesce(b - a, window)))
        return F.aggregate(each, F.lit(0).cast("long"), lambda a, b: a + b)

    def repeats(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")))
        return bound(F.sort_array(placed), lambda p: bound(starts(p), covered))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeats(hashes)).otherwise(none)

    none = F.lit(0).cast("long")
    return bound(found, lambda w: F.when(F.size(w) > 3, bound(windows(w), count)).otherwise(none))


def symbols(text: Column) -> Column:
    """Characters that code, tables and markup are full of."""
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]"))


def capitals(text: Column) -> Column:
    """Capital letters."""
    return F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text.

    ``rejects`` gets the text, its words, and a function that gives a statistic by name:
    the column where it is already known, or else the expression passed along.
    """

    name: str
    rejects: Callable[[Column, Column, Callable[[str, Callable[[], Column]], Column]], Column]


RULES = (
    Rule("short", lambda t, w, known: F.size(w) < FEWEST_WORDS),
    Rule(
        "repeated words",
        lambda t, w, known: known("n_repeat_words", lambda: repeated_words(w)) > MOST_REPEATED_WORDS * F.size(w),
    ),
    Rule(
        "symbols",
        lambda t, w, known: known("n_symbols", lambda: symbols(t)) > MOST_SYMBOLS_PER_WORD * F.size(w),
    ),
    Rule(
        "duplicate lines",
        lambda t, w, known: known("n_dup_lines", lambda: duplicate_lines(t))
        > MOST_DUPLICATE_LINES * F.size(lines(t)),
    ),
    Rule("capitals", lambda t, w, known: capitals(t) > MOST_CAPITALS * F.length(t)),
)


def ordered_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """The rules by rejections per second on a sample, the best first.

    Only the order depends on the sample, never which documents are kept.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    sample = materialize(docs.select(value.alias("t"), words(value).alias("w")).limit(rows))
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(~passes([rule], F.col("t"), F.col("w")))).first()[0]
        gain[rule.name] = (rejected + 1) / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def passes(rules: list[Rule], text: Column, found: Column, columns: tuple[str, ...] = ()) -> Column:
    """Whether no rule rejects a text with the words ``found``.

    Later rules are computed only if earlier ones pass. ``columns`` names the statistics
    that are already there as columns.
    """

    def known(name: str, value: Callable[[], Column]) -> Column:
        return F.col(name) if name in columns else value()

    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text, found, known), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, columns unchanged. Null texts count as empty."""
    value, order = F.coalesce(F.col(text), F.lit("")), ordered_rules(docs, rules, text)
    return docs.where(bound(words(value), lambda w: passes(order, value, w)))


def quality_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, kept) of every row."""
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(id).alias("doc_id"), value.alias("t"), words(value).alias("w"))
    counts = split.select(
        "*",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        symbols(F.col("t")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("t")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("w")).alias("n_repeat_words"),
    )
    known = ("n_symbols", "n_dup_lines", "n_repeat_words")
    kept = passes(ordered_rules(docs, text=text), F.col("t"), F.col("w"), known)
    return counts.withColumn("kept", kept).drop("t", "w")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document of a folder."""
    found = quality_statistics(spark.read.parquet(f"{folder}/documents.parquet"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
    )
