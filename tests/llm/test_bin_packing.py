"""Pieces fill few sequences without gaps, and every token is in one of them."""

import random
from collections import defaultdict
from functools import cache

import numpy as np

from tests.llm.rows import empty_frame, odd_documents, odd_frame
from tests.llm.test_tokens import plain
from tidemark.llm.bin_packing import best_configuration, pack_tightly, plan_packing
from tidemark.llm.queries import tokenizer


def fewest(lengths: list[int], size: int) -> int:
    """The fewest sequences for some pieces, by trying all subsets."""
    total = [sum(n for i, n in enumerate(lengths) if s >> i & 1) for s in range(1 << len(lengths))]

    @cache
    def need(rest: int) -> int:
        if not rest:
            return 0
        first, others, best = rest & -rest, rest & (rest - 1), len(lengths)
        subset = others
        while True:
            if total[subset | first] <= size:
                best = min(best, 1 + need(rest & ~(subset | first)))
            if not subset:
                return best
            subset = (subset - 1) & others

    return need((1 << len(lengths)) - 1)


def check(plan, counts):
    """Every piece has one place, and pieces follow each other from the start of a sequence."""
    held = defaultdict(list)
    for length in np.flatnonzero(counts):
        sequence, offset = plan.place(np.full(counts[length], length), np.arange(counts[length]))
        for s, o in zip(sequence.tolist(), offset.tolist(), strict=True):
            held[s].append((o, int(length)))
    assert sorted(held) == list(range(plan.sequences))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at < len(counts)


def test_plans_against_all_possible_ones():
    r = random.Random(5)
    worse = 0
    for _ in range(60):
        size = r.randrange(5, 14)
        lengths = [r.randrange(1, size) for _ in range(r.randrange(1, 10))]
        counts = np.bincount(lengths, minlength=size + 1)
        plan = plan_packing(counts)
        check(plan, counts)
        best = fewest(lengths, size)
        assert best <= plan.sequences <= best + 1
        worse += plan.sequences > best
    assert worse <= 3


def test_many_pieces_leave_hardly_any_room():
    r = np.random.default_rng(3)
    counts = np.bincount((1 + 127 * r.random(20_000) ** 1.5).astype(int), minlength=129)
    plan = plan_packing(counts)
    check(plan, counts)
    assert plan.sequences <= 1 + 1.0005 * (counts * np.arange(129)).sum() / 128


def test_knapsack_finds_the_highest_price():
    r = np.random.default_rng(4)
    for _ in range(30):
        prices = np.r_[0, r.random(9)]

        @cache
        def best(room, prices=tuple(prices)):
            return max((prices[n] + best(room - n) for n in range(1, room + 1)), default=0)

        copies = best_configuration(prices)
        assert (copies * np.arange(10)).sum() <= 9
        assert np.isclose((copies * prices).sum(), best(9))


def test_every_token_is_packed_once(spark):
    whole, size = plain("byte_bpe_50k.json"), 64
    rows = pack_tightly(odd_frame(spark), tokenizer("byte_bpe_50k.json"), size=size).collect()
    expected = defaultdict(list)
    for i, text, _, _ in odd_documents():
        ids = [*whole(text).ids, 2]
        cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected[str(i)].append((piece, a, b - a, np.array(ids[a:b], "<u4").tobytes()))
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[str(r.doc_id)].append((r.piece, r.start, r.length, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= size
    assert len(sequences) <= sum(r.length for r in rows) / size + 3
    assert pack_tightly(empty_frame(spark), tokenizer("byte_bpe_50k.json")).count() == 0
