"""Grouping words with their spelling variants: near words found by scanning sorted lists."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsmith.llm.runs import run_starts, whole_runs
from tripsmith.llm.storage import materialize

#: A run of Latin letters, accented ones included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST_WORD = 5
MIN_COUNT = 3
#: A form must be this many times as frequent as its variant.
LEAD = 2
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1_000_000
#: Words of one list that a task scans for; a longer list is scanned by several tasks.
QUERIES_PER_TASK = 50_000

RUN = ["side", "shorter", "part", "deal"]
NEAR = "word string, n_near long, form_n long, form string"


def letter_runs(text: str) -> Counter:
    """How often each run of letters occurs in a text, A-Z in lower case."""
    return Counter(LETTERS.findall(text.encode().lower().decode()))


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of the words long and frequent enough to be grouped."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            long = {w: n for w, n in total.items() if len(w) >= SHORTEST_WORD}
            return pa.RecordBatch.from_arrays(
                [pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"]
            )

        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    total.update(letter_runs(value.as_py()))
                if len(total) > COUNTED_WORDS:
                    yield rows()
                    total.clear()
        yield rows()

    words = docs.select(text).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def sorted_lists(words: DataFrame, per_task: int = QUERIES_PER_TASK) -> DataFrame:
    """The lists in which near words are sure to meet, sorted.

    If two words are one edit apart and the shorter has m letters, they share their first
    ceil(m / 2) letters or their last floor(m / 2). So each word joins the list of its
    beginning and, spelt backwards, that of its end, as the shorter word (``listed``) and
    as the longer one. A list with more than ``per_task`` words is given to several tasks,
    each of which looks up its own share (``sought``) of the words in the whole list.
    """
    length = F.char_length("word")
    sides = "inline(array(struct(0 as side, word as text), struct(1 as side, reverse(word) as text)))"
    entries = (
        words.select("n", length.alias("letters"), F.expr(sides))
        .select("*", F.explode(F.array(F.col("letters"), F.col("letters") - 1)).alias("shorter"))
        .where(F.col("shorter") >= SHORTEST_WORD)
        .withColumn("part", F.expr("left(text, cast((shorter + 1 - side) / 2 as int))"))
    )
    lists = ["side", "shorter", "part"]
    # at most one row for every per_task entries
    long = entries.groupBy(lists).count().where(F.col("count") > per_task)
    deals = F.coalesce(F.ceil(F.col("count") / per_task), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("text"), F.col("deals"))
    return (
        entries.join(F.broadcast(long), lists, "left")
        .withColumn("deals", deals)
        .withColumn("deal", F.explode(F.expr("sequence(0, deals - 1)")))
        .select(
            *RUN,
            "text",
            "n",
            (F.col("letters") == F.col("shorter")).alias("listed"),
            (own == F.col("deal")).alias("sought"),
        )
        .where("listed or sought")
        .repartition(*RUN)
        .sortWithinPartitions(*RUN, "text")
    )


class SortedWords:
    """Words as one array of code points."""

    def __init__(self, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        self.codes = np.r_[codes, -1]

    def letter(self, word: np.ndarray, at: int) -> np.ndarray:
        """Letter ``at`` of each word; -1 beyond its ends."""
        if at < 0:
            return np.full(len(word), -1)
        inside = at < self.sizes[word]
        return np.where(inside, self.codes[np.where(inside, self.starts[word] + at, 0)], -1)

    def shared_prefixes(self, words: np.ndarray, run: np.ndarray) -> np.ndarray:
        """How many first letters each of ``words`` shares with the one before; -1 at the start of a run."""
        shared = np.full(len(words), -1)
        left = np.flatnonzero(run[1:] == run[:-1]) + 1
        at = 0
        while len(left):
            shared[left] = at
            same = self.letter(words[left], at)
            left = left[(same == self.letter(words[left - 1], at)) & (same >= 0)]
            at += 1
        return shared


def near_words(
    words: SortedWords, run: np.ndarray, listed: np.ndarray, sought: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (sought word, listed word) of the same run that are exactly one edit apart.

    The edit matrix has a row for each letter of a listed word, of which only the three
    fields around the diagonal can hold less than two edits. Listed words that share a
    prefix lie together and share its rows, so a row is computed once for a whole range.
    A range whose row has no field below two is skipped. All sought words advance together,
    letter by letter.
    """
    rows = np.flatnonzero(listed)
    shared = words.shared_prefixes(rows, run[rows])
    q = np.flatnonzero(sought)
    low = np.searchsorted(run[rows], run[q])
    high = np.searchsorted(run[rows], run[q], side="right")
    q, low, high = (a[low < high] for a in (q, low, high))
    # edits between the range's prefix and the sought word's first at - 1, at and at + 1 letters
    before, equal, after = np.full(len(q), 2), np.zeros(len(q), int), np.ones(len(q), int)
    found_q, found = [], []
    at = 0
    while len(q):
        starts = np.flatnonzero(shared <= at)
        first = np.searchsorted(starts, low)
        parts = np.searchsorted(starts, high) - first
        state = np.repeat(np.arange(len(q)), parts)
        child = np.arange(len(state)) - np.repeat(np.cumsum(parts) - parts, parts) + first[state]
        q, before, equal, after = (a[state] for a in (q, before, equal, after))
        low, high = starts[child], np.r_[starts, len(rows)][child + 1]
        letter = words.letter(rows[low], at)
        size = words.sizes[q]
        ended = letter < 0
        edits = np.select([size == at - 1, size == at, size == at + 1], [before, equal, after], 2)
        hit = ended & (edits == 1)
        found_q.append(q[hit])
        found.append(rows[low[hit]])
        new_before = np.minimum(before + (words.letter(q, at - 1) != letter), equal + 1)
        new_equal = np.minimum(np.minimum(equal + (words.letter(q, at) != letter), after + 1), new_before + 1)
        new_after = np.minimum(after + (words.letter(q, at + 1) != letter), new_equal + 1)
        new_equal[size < at + 1] = 2
        new_after[size < at + 2] = 2
        on = ~ended & (np.minimum(np.minimum(new_before, new_equal), new_after) < 2)
        q, low, high, before, equal, after = (a[on] for a in (q, low, high, new_before, new_equal, new_after))
        at += 1
    return np.concatenate([q, *found_q]), np.concatenate([q, *found])


def near_counts(lists: DataFrame) -> DataFrame:
    """For words in ``lists``, how many near words were found there, and the most frequent of them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, RUN):
            text = table.column("text").to_pylist()
            n, side, shorter = (table.column(c).to_numpy() for c in ("n", "side", "shorter"))
            words = SortedWords(text)
            listed, sought = (table.column(c).to_numpy() for c in ("listed", "sought"))
            one, two = near_words(words, np.cumsum(run_starts(table, RUN)), listed, sought)
            spelt = [w[::-1] if s else w for w, s in zip(text, side.tolist(), strict=True)]
            # pairs that share their beginning too were found in its list
            new = np.array(
                [
                    not side[i] or spelt[i][: (shorter[i] + 1) // 2] != spelt[j][: (shorter[i] + 1) // 2]
                    for i, j in zip(one.tolist(), two.tolist(), strict=True)
                ],
                dtype=bool,
            )
            one, two = one[new], two[new]
            # a longer word is never listed, so the shorter one learns of it here
            longer = words.sizes[one] > words.sizes[two]
            one, two = np.r_[one, two[longer]], np.r_[two, one[longer]]
            order = np.lexsort((-n[two], one))
            one, two = one[order], two[order]
            starts = np.flatnonzero(np.r_[True, one[1:] != one[:-1]][: len(one)])
            counts = np.diff(np.r_[starts, len(one)])
            best = n[two[starts]]
            ties = np.add.reduceat(n[two] == np.repeat(best, counts), starts) if len(starts) else starts
            forms = [
                min(spelt[i] for i in two[a : a + k].tolist()) for a, k in zip(starts.tolist(), ties.tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([spelt[i] for i in one[starts].tolist()], pa.string()),
                    pa.array(counts, pa.int64()),
                    pa.array(best, pa.int64()),
                    pa.array(forms, pa.string()),
                ],
                ["word", "n_near", "form_n", "form"],
            )

    found = lists.mapInArrow(scan, NEAR).withColumn("best", F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def followed(links: DataFrame) -> DataFrame:
    """(word, root) for ``links`` (word, form): where following forms from each word ends.

    A form is more frequent than its variant, so there are no circles. Every pass doubles
    the steps taken.
    """
    now = materialize(links.selectExpr("word", "form as root"))
    while True:
        onward = now.selectExpr("word as root", "root as next")
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        now = materialize(now.join(onward, "root", "left").selectExpr("word", "coalesce(next, root) as root"))


def spelling_variants(docs: DataFrame, text: str = "text", lead: int = LEAD) -> DataFrame:
    """The words of ``docs`` with the more common spelling that each is probably a variant of.

    Words are runs of Latin letters, A-Z in lower case, with at least 5 letters and 3
    occurrences in all texts together; null texts have none and repeated rows count each.
    Two words are near if one letter was inserted, deleted or replaced. ``form`` is the
    most frequent near word, of equally frequent ones the first in code-point order, if it
    is ``lead`` times as frequent as the word; else null. Columns: word, form, root (the
    last form, following forms from the word; the word itself if it has none), n, n_near
    (how many near words there are), form_n.
    """
    words = materialize(vocabulary(docs, text))
    near = near_counts(sorted_lists(words))
    known = F.col("best.less") * -1 >= lead * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(known, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(known, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = followed(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
