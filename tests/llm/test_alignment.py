"""Alignment of two tokenizers equals one made from whole texts, token by token."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import empty_frame, odd_documents, odd_frame
from tidemark.llm import alignment
from tidemark.llm.queries import model, tokenizer

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


class Whole:
    """Encodes whole texts and compares all pairs of neighbouring tokens by their bytes."""

    def __init__(self):
        self.a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], A))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], B))
        self.letters = alignment.byte_alphabet()

    def __call__(self, text):
        """Groups as text, and linked pairs of ids, or None if there are no tokens."""
        if not text:
            return None
        found = self.a.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(self.letters[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]
        b = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        if not b"".join(x for _, x in a) == (" " + text).encode() == b"".join(x for _, x in b):
            return None
        owner = [[k for k, (_, x) in enumerate(side) for _ in x] for side in (a, b)]
        links = sorted(set(zip(*owner, strict=True)))
        ends = [{i + 1 for i in range(len(o)) if i + 1 == len(o) or o[i] != o[i + 1]} for o in owner]
        groups, at = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(side[k][0]) for k in sorted(set(o[at:end]))) for side, o in zip((a, b), owner, strict=True)))
            at = end
        return len(a), len(b), groups, [(a[x][0], b[y][0]) for x, y in links]


def odd_texts():
    r = random.Random(11)
    signs = ["a", "Be", "the", " ", "  ", "\n", "\t", "\r", ".", ",", "'s", "é", "ß", "漢字", "🙂", "́", "\xa0", "12", "-", "<s>", "</s>", "<0x41>", "<|endoftext|>", "▁", ";\r\n", "ﬁ", "\x00", ">"]
    return ["".join(r.choices(signs, k=r.randrange(1, 12))) for _ in range(3000)]


def test_stretches_give_the_alignment_of_whole_texts():
    ours, whole = alignment.Aligner(tokenizer(A), model(B), limit=500), Whole()
    same = 0
    for text in [*odd_texts(), *(t for _, t, _, _ in odd_documents())]:
        counts, digest, links = ours(text)
        expected = whole(text)
        if expected is None:
            assert (counts, digest, len(links)) == ([0] * 4, "", 0), repr(text)
            continue
        n_a, n_b, groups, pairs = expected
        assert counts == [n_a, n_b, len(groups), len(pairs)], repr(text)
        assert digest == hashlib.sha256(";".join(groups).encode()).hexdigest(), repr(text)
        assert sorted((x >> 32, x & 0xFFFFFFFF) for x in links.tolist()) == sorted(pairs)
        same += 1
    assert same > 2000


def test_counts_of_linked_ids_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 2_000)
    whole = Whole()
    aligned = [(i, whole(text)) for i, text, _, _ in odd_documents()]
    documents = Counter(p for _, x in aligned if x for p in set(x[3]))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = []
    for i, x in aligned:
        if x is None:
            expected.append((str(i), 0, 0, 0, 0, 0, 0, ""))
        else:
            links = x[3]
            expected.append((str(i), x[0], x[1], len(x[2]), len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links), hashlib.sha256(";".join(x[2]).encode()).hexdigest()))
    rows = alignment.align_tokens(odd_frame(spark), tokenizer(A), model(B)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in rows) == sorted(expected)
    assert alignment.align_tokens(empty_frame(spark), tokenizer(A), model(B)).count() == 0


def test_parts_of_a_character_end_by_their_bytes():
    # One character of three bytes in three tokens, then a letter.
    assert alignment.token_ends([(0, 3), (0, 3), (0, 3), (3, 4)], [b"\xe6", b"\xbc", b"\xa2", b"x"]) == [1, 2, 3, 4]
    groups, links = alignment.groups_and_links([1, 2], [2, 3], [7, 8, 9], [1, 2, 3])
    assert groups == ["1|7,8", "2|9"] and links == [1 << 32 | 7, 1 << 32 | 8, 2 << 32 | 9]
