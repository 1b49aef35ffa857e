"""Quality rules, mixtures, shards and the pipeline."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from corpus_pipeline import STAGES, drop_near_copies, run
from tests.llm.rows import SCHEMA, empty_frame, odd_documents, odd_frame, prose
from tidemark.llm import mixing, quality, shards


def slow_repeats(words):
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    return longest


def test_repeat_lengths_against_all_pairs():
    r = np.random.default_rng(4)
    for _ in range(150):
        texts = [r.integers(0, r.integers(1, 9), r.integers(0, 30)) for _ in range(r.integers(1, 5))]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        expected = [x for t in texts for x in slow_repeats(list(t))]
        assert quality.repeat_lengths(np.concatenate(texts).astype(np.int64), owner).tolist() == expected


def test_repetition_figures(spark):
    line = "one two three four five six"
    df = spark.createDataFrame([(1, f"{line}\nseven #$\n{line}\n \n{line} x"), (2, None), (3, " \n")], "doc_id int, text string")
    a, b, c = quality.with_repetition(df).orderBy("doc_id").collect()
    assert (a.n_words, a.n_symbols, a.n_dup_lines, a.n_repeat_words, a.longest_repeat) == (21, 2, 1, 18, 6)
    assert a.word_chars == 3 * 22 + 5 + 2 + 1 and a.repeat_chars == 3 * 22
    assert a.base_failed and b.base_failed and c.base_failed and not (a.kept or b.kept or c.kept)
    rows = quality.with_repetition(odd_frame(spark)).collect()
    assert len(rows) == len(odd_documents())
    assert {r.kept for r in rows if r.doc_id in range(3, 40)} == {True}
    assert quality.with_repetition(empty_frame(spark)).count() == 0


UNEVEN = [1 / 3, *(2 / 3 * (i + 0.37) / 187.03 for i in range(1, 20))]


@pytest.mark.parametrize("weights", [[1], [1, 1], [5, 3, 2], [700, 150, 149, 1], [1] * 7 + [13], UNEVEN, [132.3] + [1] * 2000])
def test_every_source_stays_within_a_block_of_its_target(weights):
    slots = 20_000
    order = np.fromiter(islice(mixing.schedule(weights, [slots] * len(weights)), slots), int)
    for i, w in enumerate(weights):
        assert np.abs(np.cumsum(order == i) - w * np.arange(1, slots + 1) / sum(weights)).max() < 1


def test_a_schedule_places_all_blocks():
    blocks = [5, 0, 300, 41]
    assert Counter(mixing.schedule([0.7, 1, 1e-9, 3], blocks)) == {i: n for i, n in enumerate(blocks) if n}


@pytest.mark.parametrize("small_plan", [0, 10**6])
def test_a_long_mixture_keeps_uneven_weights(spark, monkeypatch, small_plan):
    monkeypatch.setattr(mixing, "SMALL_PLAN", small_plan)
    weights = {"a": 1000.4, "b": 1.0, "c": 1.0, None: 0.6}
    df = spark.range(40_000).selectExpr("id as doc_id", "'' as text", "case when id % 100 = 0 then 'b' when id % 100 = 1 then 'c' when id % 100 > 2 then 'a' end as source")
    found = mixing.mix_sources(df, weights, block_bytes=8).orderBy("slot").collect()
    assert [r.slot for r in found] == list(range(40_000))
    last = max(r.slot for r in found if r.source == "a")
    for s, w in weights.items():
        done = np.cumsum([r.source == s for r in found[:last]])
        assert np.abs(done - w * np.arange(1, last + 1) / sum(weights.values())).max() < 1


def test_a_mixture_keeps_all_rows_and_follows_its_weights(spark):
    rows = [(i, "x" * (i % 50), "ab"[i % 4 == 0], "z") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot string")
    weights, block = {"a": 1, "b": 1}, 500
    found = mixing.mix_sources(df, weights, block_bytes=block).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in found) == list(range(4000))
    sums, rest = Counter(), Counter(r.source for r in found)
    for r in found:
        if min(rest.values()) == 0:
            break
        sums[r.source] += len(r.text) + 8
        rest[r.source] -= 1
        assert abs(sums["a"] - sums["b"]) / 2 <= block + 58
    odd = mixing.mix_sources(odd_frame(spark), {"s0": 2.0}).collect()
    assert Counter(r.doc_id for r in odd) == Counter(r[0] for r in odd_documents())
    assert mixing.mix_sources(empty_frame(spark), {}).count() == 0


@pytest.mark.parametrize("buckets", [1, 7])
def test_shards_match_the_mixture(spark, monkeypatch, buckets):
    monkeypatch.setattr(shards, "bucket_count", lambda rows: buckets)
    rows = [(i, "abcd"[min(i % 10, 3)] if i % 97 else None) for i in range(5000)]
    found = shards.stratified_shards(spark.createDataFrame(rows, "doc_id bigint, source string"), 24).collect()
    assert sorted(r.doc_id for r in found) == list(range(5000))
    by = defaultdict(list)
    for r in found:
        by[r.shard].append(r)
    assert sorted(by) == list(range(24)) and len({len(v) for v in by.values()}) <= 2
    whole = Counter(r.source for r in found)
    for members in by.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        here = Counter(r.source for r in members)
        assert all(abs(here[s] - n / 24) <= 2 for s, n in whole.items())


def test_shards_of_odd_tables(spark):
    found = shards.stratified_shards(odd_frame(spark), 24).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in odd_documents())
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(24)) <= 1
    assert shards.stratified_shards(empty_frame(spark), 24).count() == 0
    few = shards.stratified_shards(odd_frame(spark).limit(5), 24).collect()
    assert len({r.shard for r in few}) == 5 and {r.slot for r in few} == {0}


def test_one_near_copy_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(i, 300) for i in range(4))
    rows = [(1, a, "first"), (2, a, "copy"), (2, b, "clean"), (3, c, "twin"), (3, c, "twin"), (None, d, "no id"), (None, d, "no id"), (None, a, "copy")]
    docs = spark.createDataFrame([(i, text, source, None) for i, text, source in rows], SCHEMA)
    assert sorted(r.source for r in drop_near_copies(spark, docs, "").collect()) == ["clean", "first", "no id", "twin"]


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_root):
    for df in (odd_frame(spark), empty_frame(spark)):
        for _, stage in STAGES[:-1]:
            out = stage(spark, df, "")
            assert out.columns == df.columns
            assert out.count() <= df.count()
            df = out
        assert STAGES[-1][1](spark, df, "").count() >= df.count()
    packed = run(spark, f"{data_root}/sf0.001")
    assert 0 < packed.select("doc_id").distinct().count() < 200
