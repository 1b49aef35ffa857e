"""Grouping spelling variants: each word with the much more frequent word that it misspells.

Words one edit apart are found by asymmetric q-chunks. A word is cut into two disjoint chunks,
its halves. One edit leaves a half whole, so any word one edit away holds it as a gram, at the
same place or moved by one. As thousands of words share a half, the rule is applied once more
to the half with the edit: one of its own halves is whole too. So the words are joined on all
but a quarter, and only that quarter is compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import shared_folder, slices, stored

#: Words are runs of these letters.
WORDS = "A-Za-z\xc0-\xff"
QUARTERS = 4


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, held: int = 500_000) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, with A-Z in lower case.

    Tasks add up to ``held`` words before they pass them on.
    """
    word = re.compile(f"[{WORDS}]{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for value in batch.column(0).to_pylist():
                counts.update(word.findall((value or "").encode().lower().decode()))
            if len(counts) >= held:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                counts = Counter()
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def chunks(words: DataFrame, longer: int) -> DataFrame:
    """The words without each of their quarters: ``quarter``, ``size``, ``before``, ``after`` and the ``rest``.

    With ``longer`` = 1, the grams of a word as one with a letter less would be cut: those after
    the quarter are moved by one place, and the rest has a letter more.
    """
    size = F.length("word") - longer
    cut = words.select("*", size.alias("size"), F.explode(F.array(*(F.lit(i) for i in range(QUARTERS)))).alias("quarter"))
    start = F.expr(f"int(quarter * size div {QUARTERS})")
    end = F.expr(f"int((quarter + 1) * size div {QUARTERS})")
    part = lambda first, count: F.substring(F.col("word"), first, count)
    return cut.select("n", "quarter", "size", part(F.lit(1), start).alias("before"), part(end + longer + 1, F.col("size")).alias("after"), part(start + 1, end - start + longer).alias("rest"), F.lit(longer).alias("longer"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all words one edit apart, in both directions.

    ``words`` has different words with their number ``n``. A pair can agree on all but either of
    two quarters, when a letter is added next to its like. It counts for the last one only.
    """
    key = ["quarter", "size", "before", "after"]
    same = chunks(words, 0)
    other = same.unionByName(chunks(words, 1)).withColumnsRenamed({"n": "other_n", "rest": "other_rest"})
    once = F.when(F.col("longer") == 0, F.col("rest") < F.col("other_rest")).otherwise((F.col("quarter") == QUARTERS - 1) | ~F.startswith("other_rest", "rest"))
    pairs = same.drop("longer").join(other, key).where(once & (F.levenshtein("rest", "other_rest", 1) == 1))
    whole = lambda rest: F.concat("before", rest, "after")
    ends = [F.struct(whole(rest).alias("word"), F.col(n).alias("n")) for rest, n in (("rest", "n"), ("other_rest", "other_n"))]
    both = pairs.select(F.explode(F.array(F.struct(ends[0].alias("a"), ends[1].alias("b")), F.struct(ends[1].alias("a"), ends[0].alias("b")))).alias("p"))
    return both.select("p.a.word", "p.a.n", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def follow(forms: DataFrame, longest: int, folder: str) -> DataFrame:
    """``word`` and ``root``, the last word on its path through ``forms`` (word, root).

    Each step joins paths end to end, so their length doubles until it reaches ``longest``.
    """
    paths = stored(forms, folder, "paths-0")
    for step in range(1, math.ceil(math.log2(max(longest, 1))) + 1):
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = stored(paths.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), folder, f"paths-{step}")
    return paths


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of all texts, with the word that it is likely a misspelling of.

    Words are runs of Latin letters, A-Z in lower case, with at least ``shortest`` letters and
    ``fewest`` occurrences ``n``. ``n_near`` counts the words one inserted, deleted or replaced
    letter away. ``form`` is the most frequent of them (the first in code-point order if equal),
    where it occurs ``ratio`` times as often as the word or more, and ``form_n`` its number;
    both are NULL otherwise. ``root`` follows the forms to the last one and is the word itself
    where it has none. NULL and empty texts have no words; repeated rows count each time; other
    columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must occur more often than its variants")
    folder = shared_folder(docs.sparkSession, "spelling")
    words = stored(count_words(docs, text, shortest).where(F.col("n") >= fewest), folder, "words")
    better: Column = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(better).alias("best"))
    near = stored(near.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")), folder, "near")
    # Each form occurs ``ratio`` times as often as the one before, which bounds a path's length.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = follow(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")), int(math.log(most, ratio)) + 1, folder)
    found = near.join(roots, "word", "left")
    return words.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
