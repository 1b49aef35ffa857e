"""Exact and near duplicates against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same, duck
from tests.llm.rows import SCHEMA, empty_frame, odd_documents, odd_frame, prose
from tidemark.llm import content_sort, golay, simhash
from tidemark.llm.common import shared_folder
from tidemark.llm.components import connected_components
from tidemark.llm.queries import exact_duplicate_documents


def test_exact_groups_match_sql(spark, data_root):
    for name in ("sf0.01", "odd"):
        assert_same(exact_duplicate_documents(spark, f"{data_root}/{name}"), duck(f"{data_root}/{name}"), content_sort.EXACT_GROUPS_SQL)


@pytest.mark.parametrize("split", [1, 200])
def test_exact_groups_keep_one_row(spark, monkeypatch, split):
    monkeypatch.setattr(content_sort, "SPLIT_ROWS", split)
    rows = content_sort.exact_groups(odd_frame(spark)).collect()
    assert len(rows) == len(odd_documents())
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(norm(r.text), []).append(r)
    for members in groups.values():
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {r.keep_id for r in members} == {min(ids, default=None)}
        assert {r.group_size for r in members} == {len(members)}
        assert sum(r.kept for r in members) == 1
    assert content_sort.exact_groups(empty_frame(spark)).count() == 0


def slow_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for _, text, _, _ in odd_documents()[:60]:
        assert simhash.fingerprint(text or "", 3) % (1 << 64) == slow_fingerprint(text or "", 3)
    assert simhash.fingerprint("One TWO É", 3) == simhash.fingerprint("one two É", 3) != simhash.fingerprint("one two é", 3)


def test_golay_code_is_perfect():
    r = np.random.default_rng(1)
    words = r.integers(0, 1 << 23, 20_000)
    codes = golay.nearest_codeword(words)
    codewords = np.unique(words ^ golay._tables()[1][np.bitwise_xor.reduce(np.where(words[:, None] >> np.arange(23) & 1, golay._tables()[0], 0), axis=1)])
    assert len(codewords) <= 4096 and codes.max() < 4096
    gaps = np.array([bin(int(a) ^ int(b)).count("1") for a in codewords[:60] for b in codewords[:60] if a != b])
    assert gaps.min() >= 7


def test_two_flips_always_leave_a_common_key():
    r = random.Random(2)
    for _ in range(3000):
        a = r.getrandbits(64)
        b = a
        for bit in r.sample(range(64), r.randrange(1, 3)):
            b ^= 1 << bit
        bits = np.array([a, b], dtype=np.uint64).view(np.int64)
        rows, keys = simhash.golay_keys(bits)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_links_connect_exactly_what_lies_within_two_bits(spark):
    r = random.Random(3)
    centres = [r.getrandbits(64) for _ in range(12)]
    prints = set()
    for c in centres:
        for _ in range(r.randrange(1, 40)):
            x = c
            for bit in r.sample(range(64), r.randrange(0, 4)):
                x ^= 1 << bit
            prints.add(x)
            c = r.choice([c, x])
    prints = sorted(prints)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    df = spark.createDataFrame([(signed(p),) for p in prints], "bits bigint")
    found = connected_components(simhash.links(simhash.candidates(df)), shared_folder(spark, "t"))
    component = {row.node: row.component for row in found.collect()}
    groups = {}
    for p in prints:
        groups.setdefault(find(p), set()).add(signed(p))
    for members in groups.values():
        assert {component.get(m, m) for m in members} == {min(members)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    df = spark.createDataFrame(edges, "x bigint, y bigint")
    found = {r.node: r.component for r in connected_components(df, shared_folder(spark, "t")).collect()}
    assert found == {i: 0 for i in range(101)} | {i: 500 for i in range(500, 700)}


def test_near_duplicates_against_all_pairs(spark):
    text = prose(5, 400)
    near = [(300 + i, text.replace("river", "RIVER") + f" tail{i}", "s0", None) for i in range(20)]
    rows = odd_documents() + near
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    prints = [(i, slow_fingerprint(t or "", 3)) for i, t, _, _ in rows]
    assert sorted((str(r.doc_id), r.fingerprint) for r in found) == sorted((str(i), f"{p:016x}") for i, p in prints)
    reach = {p: {p} for _, p in prints}
    for p in reach:
        todo = [p]
        while todo:
            a = todo.pop()
            new = {b for b in reach if (a ^ b).bit_count() <= 2} - reach[p]
            reach[p] |= new
            todo += new
    for r in found:
        assert r.component_id == min((i for i, p in prints if p in reach[int(r.fingerprint, 16)] and i is not None), default=None)
    assert simhash.near_duplicates(empty_frame(spark)).count() == 0
