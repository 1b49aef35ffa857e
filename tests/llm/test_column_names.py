"""Operators that keep all columns do so whatever the columns are called."""

from collections import Counter

import pytest

from tidemark.llm.content_sort import exact_groups
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import with_repetition
from tidemark.llm.shards import stratified_shards

NAMES = ["_size", "_first", "_sha", "_run", "_text", "_total", "_of_bucket", "_bucket", "_value", "_order", "_for", "_slots", "_source", "a.b", "two words", "back`tick", "c0", "c1"]
OPERATORS = [
    (exact_groups, ["keep_id", "group_size", "kept", "text_sha256"]),
    (lambda df: mix_sources(df, {"a": 2, "b": 1}), ["block", "slot", "place"]),
    (with_repetition, ["n_words", "base_failed", "kept"]),
    (lambda df: stratified_shards(df, 3), ["shard", "slot"]),
]


@pytest.mark.parametrize(("operator", "added"), OPERATORS)
def test_columns_of_any_name_stay(spark, operator, added):
    rows = [(*(f"{name} {i}" for name in NAMES), (i, None), i, f"text {i % 7}", "ab"[i % 2], "old") for i in range(30)]
    quoted = [f"`{name.replace('`', '``')}` string" for name in NAMES]
    df = spark.createDataFrame(rows, ", ".join([*quoted, "pair struct<`a key`:int,`b.c`:string>", "doc_id int", "text string", "source string"]) + f", {added[-1].upper()} string")
    found = operator(df)
    kept = df.columns[:-1]
    assert found.columns[: len(kept)] == kept and set(added) <= set(found.columns)
    assert len({c.lower() for c in found.columns}) == len(found.columns)
    assert found.schema[: len(kept)] == df.schema[: len(kept)]
    assert Counter(tuple(r)[: len(kept)] for r in found.collect()) == Counter(r[:-1] for r in rows)
