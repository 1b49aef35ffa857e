"""Quality rules on repetition, from a suffix array over the words of each text.

Two suffixes that are neighbours in sorted order share their longest common prefix, and the
intervals of that prefix length are exactly the maximal repeated word sequences of the
text. The union of their spans is the repeated part of the text; the deepest interval is
its longest repeat. Both are limited.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import slices, with_names, with_numbered_columns

SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits on repetition. Repeats shorter than ``min_repeat`` words do not count."""

    min_repeat: int = 5
    min_words: int = 10
    max_repeated_words_pct: int = 20
    max_covered_chars: float = 0.25
    max_longest_repeat: int = 50


def suffix_ranks(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and the ranks after 1, 2, 4, ... words.

    A suffix ends with its text. A rank is the sorted position of the first suffix with the
    same prefix, so only suffixes that still tie are sorted again over twice the width.
    """
    n = len(words)
    key = texts.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    place = np.arange(n)
    heads = np.r_[True, key[order[1:]] != key[order[:-1]]] if n else np.zeros(0, bool)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, place, 0))
    ranks, width = [rank.copy()], 1
    tied = order[~(heads & np.r_[heads[1:], True])] if n else order
    while len(tied):
        after = tied + width
        inside = (after < n) & (texts[np.minimum(after, n - 1)] == texts[tied])
        second = np.where(inside, rank[np.minimum(after, n - 1)], -1)
        by = np.lexsort((second, rank[tied]))
        tied, second = tied[by], second[by]
        first = rank[tied]
        index = np.arange(len(tied))
        group = np.r_[True, first[1:] != first[:-1]]
        slot = first + index - np.maximum.accumulate(np.where(group, index, 0))
        heads = group | np.r_[True, second[1:] != second[:-1]]
        order[slot] = tied
        rank[tied] = np.maximum.accumulate(np.where(heads, slot, 0))
        ranks.append(rank.copy())
        tied = tied[~(heads & np.r_[heads[1:], True])]
        width *= 2
    return order, ranks


def repeat_lengths(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest sequence from it that its text repeats.

    ``words`` numbers the words; ``texts`` (ascending) says which text each belongs to. The
    length is the depth of the innermost longest-common-prefix interval around the suffix.
    """
    n = len(words)
    longest = np.zeros(n, dtype=np.int64)
    order, ranks = suffix_ranks(words, texts)
    a, b = order[:-1], order[1:]
    near = ranks[0][a] == ranks[0][b]
    a, b = a[near], b[near]
    common = np.zeros(len(a), dtype=np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < n
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        common += (inside & (ranks[step][i] == ranks[step][j])) << step
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered_words(longest: np.ndarray, min_repeat: int) -> np.ndarray:
    """Which words lie in the union of all repeats of at least ``min_repeat`` words."""
    starts = np.flatnonzero(longest >= min_repeat)
    edges = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def measure_texts(texts: list[str], min_repeat: int) -> dict[str, np.ndarray | list[int]]:
    """Word, symbol, line and repetition figures of each text."""
    numbers: dict[str, int] = {}
    split = [_WORD.findall(t) for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    flat = [numbers.setdefault(w, len(numbers)) for words in split for w in words]
    words = np.array(flat, dtype=np.int64)
    lengths = np.fromiter(map(len, numbers), dtype=np.int64, count=len(numbers))[words]
    owner = np.repeat(np.arange(len(texts)), sizes)
    longest = repeat_lengths(words, owner)
    covered = covered_words(longest, min_repeat)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values, minlength=len(texts)).astype(np.int64)

    deepest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(deepest, owner, longest)
    lines = [[x for x in t.split("\n") if _WORD.search(x)] for t in texts]
    return {
        "n_words": sizes,
        "word_chars": per_text(lengths),
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": per_text(covered),
        "repeat_chars": per_text(lengths * covered),
        "longest_repeat": deepest,
    }


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat"]


def with_repetition(df: DataFrame, text: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """Add the figures of each text, ``base_failed`` and the verdict ``kept``.

    All rows and columns stay; input columns with the names of added ones are replaced. A
    NULL or empty text has no words, so it fails the minimum. Words are whole texts' runs of
    characters other than ASCII white space; a repeat may overlap itself.
    """
    rules = rules or RepetitionRules()
    names = df.columns
    df, text = with_numbered_columns(df, text)
    schema = T.StructType([*df.schema.fields, *(T.StructField(c, T.LongType()) for c in MEASURES)])
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = measure_texts([t or "" for t in batch.column(at).to_pylist()], rules.min_repeat)
            columns = [*batch.columns, *(pa.array(found[c], pa.int64()) for c in MEASURES)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *MEASURES])

    found = df.mapInArrow(run, schema).withColumn("base_failed", base_failed(rules)).withColumn("kept", ~F.col("base_failed") & within_limits(rules))
    return with_names(found, names, [*MEASURES, "base_failed", "kept"])


def base_failed(rules: RepetitionRules) -> Column:
    return (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_words_pct * F.col("n_words"))


def within_limits(rules: RepetitionRules) -> Column:
    """The covered fraction of the text's characters and its longest repeat are small."""
    return (F.col("repeat_chars") <= rules.max_covered_chars * F.col("word_chars")) & (F.col("longest_repeat") <= rules.max_longest_repeat)
