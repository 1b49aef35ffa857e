"""Spelling variants equal those found by comparing every word with every other."""

import random
import re
from collections import Counter

from tests.llm.rows import empty_frame, odd_frame
from tidemark.llm.spelling import follow, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, shortest=7, ratio=10):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-z\xc0-\xff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= shortest)
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), words[forms[w]] if forms[w] else None))
    return sorted(rows, key=str)


def misspelt_texts(seed):
    """Made up: few words of few letters, so that many are one edit apart, some much more usual."""
    r = random.Random(seed)
    words = ["".join(r.choices("aab\xe9", k=r.randrange(6, 11))) for _ in range(250)]
    usual = [w for w in words if len(w) > 7][:12]
    less = [w[:3] + w[4:] for w in usual]
    words += [w[:5] + "b" + w[5:] for w in less]
    many = [w for w in usual for _ in range(500)] + [w for w in less for _ in range(40)]
    texts = [" ".join(r.choices(words, k=60)) for _ in range(12)] + [", ".join(many).upper().replace("\xc9", "\xe9")]
    return [*texts, None, "", "short words only", "X1straightforwardly2 \xc9COLOGIE-\xc9cologie", texts[0]]


def test_variants_against_all_pairs(spark):
    for seed in range(3):
        texts = misspelt_texts(seed)
        df = spark.createDataFrame([(t, 1) for t in texts], "text string, n long").repartition(3)
        rows = sorted(map(tuple, spelling_variants(df).collect()), key=str)
        assert rows == expected(texts)
        assert any(r[1] for r in rows)


def test_short_words_and_letters_next_to_their_like(spark):
    words = ["a", "aa", "aaa", "ab", "b", "", "aab", "aba", "aaaaaaa", "aaaaaaaa", "aaabaaa", "aaaabaaa"]
    df = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    found = sorted((r.word, r.near) for r in near_words(df).collect())
    assert found == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_roots_at_the_end_of_long_paths(spark, tmp_path):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)], "word string, root string")
    assert {tuple(r) for r in follow(forms, 9, str(tmp_path)).collect()} == {(f"w{i}", "w9") for i in range(9)}


def test_odd_and_empty_tables(spark):
    rows = sorted(map(tuple, spelling_variants(odd_frame(spark)).collect()), key=str)
    assert rows == expected([r.text for r in odd_frame(spark).select("text").collect()])
    assert spelling_variants(empty_frame(spark)).count() == 0
