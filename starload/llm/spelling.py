"""Spelling variants of words, by composing finite-state machines.

The vocabulary is an acceptor, minimised so that common endings are stored once.
Composed with a transducer that makes one edit, and with the acceptor again, it
accepts pairs of words that differ by one inserted, deleted or replaced letter.

The machine is cut at the states reached after half a word: an edit in the second
half leaves the first half equal, and one in the first half leaves the first half of
the reversed words equal.  Each such state starts a small machine of its own, so
that pairs are found without comparing all words, in tasks of bounded size.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROWS = 1 << 14


class Acceptor:
    """Minimised acyclic acceptor of sorted, distinct words; state 0 is the initial one."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final = [False]
        known: dict[tuple, int] = {}
        path, last = [0], ""

        def settle(depth: int) -> None:
            """Let the states of the last word below ``depth`` share equal ones seen before."""
            while len(path) > depth + 1:
                state = path.pop()
                same = known.setdefault((self.final[state], *self.arcs[state].items()), state)
                self.arcs[path[-1]][last[len(path) - 1]] = same

        for word in words:
            shared = len(os.path.commonprefix((last, word)))
            settle(shared)
            for letter in word[shared:]:
                self.arcs.append({})
                self.final.append(False)
                self.arcs[path[-1]][letter] = len(self.arcs) - 1
                path.append(len(self.arcs) - 1)
            self.final[path[-1]] = True
            last = word
        settle(0)


def one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    """Every pair of sorted, distinct words that one edit turns into each other, the shorter or smaller first."""
    machine = Acceptor(words)
    arcs, final = machine.arcs, machine.final
    both: dict[tuple[int, int], list[str]] = {}
    pairs: dict[int, list[tuple[str, str]]] = {}

    def common(p: int, q: int) -> list[str]:
        """Endings accepted from both states: the edit is behind them."""
        found = both.get((p, q))
        if found is None:
            found = [""] if final[p] and final[q] else []
            few, many = (arcs[p], arcs[q]) if len(arcs[p]) <= len(arcs[q]) else (arcs[q], arcs[p])
            for letter, to in few.items():
                other = many.get(letter)
                if other is not None:
                    found += [letter + rest for rest in common(to, other)]
            both[p, q] = found
        return found

    def edited(state: int) -> list[tuple[str, str]]:
        """Pairs of endings from a state at which no edit has been made yet."""
        found = pairs.get(state)
        if found is None:
            found = []
            options = list(arcs[state].items())
            for i, (a, p) in enumerate(options):
                for b, q in options[i + 1:]:
                    found += [(a + rest, b + rest) for rest in common(p, q)]
                # A letter inserted next to equal ones counts once, as the last of them.
                found += [(rest, a + rest) for rest in common(state, p) if rest[:1] != a]
                found += [(a + x, a + y) for x, y in edited(p)]
            pairs[state] = found
        return found

    deepest = 4 * max(map(len, words), default=0) + 1000
    if sys.getrecursionlimit() < deepest:
        sys.setrecursionlimit(deepest)
    return edited(0)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each group of words that start alike; rows come sorted by ``start`` and ``rest``."""
    out: list[tuple[str, str, int]] = []

    def pair_up(start: str, counts: dict[str, int]) -> None:
        turned, start = start[0] == "<", start[1:]
        for x, y in one_edit_pairs(list(counts)):
            half = (len(start) + len(x)) // 2
            if half != len(start):
                continue
            one, two = start + x, start + y
            if turned:
                one, two = one[::-1], two[::-1]
                if one[:half] == two[:half]:
                    continue
            out.append((one, two, counts[y]))
            out.append((two, one, counts[x]))

    def rows() -> pa.RecordBatch:
        columns = zip(*out)
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "near", "near_n"])
        out.clear()
        return batch

    current, counts = None, {}
    for batch in batches:
        for start, rest, n in zip(*(c.to_pylist() for c in batch.columns)):
            if start != current:
                if len(counts) > 1:
                    pair_up(current, counts)
                    if len(out) >= ROWS:
                        yield rows()
                current, counts = start, {}
            counts[rest] = n
    if len(counts) > 1:
        pair_up(current, counts)
    if out:
        yield rows()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, in both directions, with the count of the near word.

    ``vocabulary`` has distinct words ``word`` and counts ``n``.
    """
    halves = F.expr("array_distinct(array(length(word) div 2, (length(word) - 1) div 2))")
    ways = F.expr("explode(array(struct('>' as way, word as text), struct('<' as way, reverse(word) as text)))")
    starts = (vocabulary.withColumn("half", F.explode(halves)).select("n", "half", ways.alias("w"))
              .selectExpr("concat(w.way, left(w.text, half)) as start", "substring(w.text, half + 1) as rest", "n"))
    return (starts.repartition("start").sortWithinPartitions("start", "rest")
            .mapInArrow(_near_words, "word string, near string, near_n bigint"))


def letter_runs(docs: DataFrame, least: int = 7, text_col: str = "text") -> DataFrame:
    """One row per run of at least ``least`` letters in a text, as ``run``, with all columns but the text.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.  Null and empty
    texts have no runs.
    """
    others = [F.col(c) for c in docs.columns if c not in (text_col, "run")]
    found = F.regexp_extract_all(F.col(text_col), F.lit("([A-Za-zÀ-ÿ]{%d,})" % least), F.lit(1))
    return docs.select(*others, F.explode(found).alias("run")).withColumn("run", F.translate("run", UPPER, UPPER.lower()))


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of words by pointing each rare one to a frequent word one edit away.

    ``occurrences`` has one row per occurrence of a word; other columns and null words are
    ignored, and words that occur fewer than ``least`` times are left out.  Returns per word:
    ``n`` (occurrences), ``n_near`` (words one edit away), ``form`` (the near word that
    occurs most, at a tie the smallest, if it occurs at least ``ratio`` times as often, else
    null), ``form_n``, and ``root``, where the forms lead to in the end (the word itself
    without a form).  An empty table gives no rows.
    """
    words = cut_lineage(occurrences.select(F.col(word_col).alias("word")).where("word is not null")
                        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    chosen = -F.col("top.less") >= ratio * F.col("n")
    forms = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(chosen, F.col("top.near")).alias("form"), F.when(chosen, -F.col("top.less")).alias("form_n")))

    # Each round doubles how far a root looks along the forms; counts grow by ``ratio`` with each step.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = cut_lineage(roots.join(onward, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
