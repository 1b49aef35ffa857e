"""Encoded documents equal the tokenizer's own output, packed and in files."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import empty_frame, odd_documents, odd_frame, prose
from tidemark.llm import attribution, packing, queries, token_files
from tidemark.llm.common import shared_folder
from tidemark.llm.queries import tokenizer
from tidemark.llm.tokens import TextEncoder, WordIds

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def plain(name):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("name", NAMES)
def test_word_table_gives_the_ids_of_whole_texts(name, spark, data_root):
    ours, whole = TextEncoder(tokenizer(name)), plain(name)
    texts = [r[1] for r in odd_documents()]
    texts += [r[0] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    texts += [r[0] for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("html").collect()]
    texts += ["  two  spaces ", "it's they'll 'sun ''s 'LL", "a\r\n\r\n b", "\u200b x\u3000y\u2009\u2009z", "e\u0301 \u0301 \u03a3\u03b1\u03c2 \u0130", "x" * 5000, "ab\u0436c abc\u0301 e\u0301x a\u02b0b don't,'t''s x's\u0301 a1b2", "1234 56,7 ½²"]
    for text in texts:
        assert np.frombuffer(ours(text), "<u4").tolist() == whole(text).ids


@pytest.mark.parametrize("name", NAMES)
def test_words_are_cut_only_where_tokens_end(name):
    ours, whole = TextEncoder(tokenizer(name)), plain(name)
    # Made up: abbreviations, and UTF-8 read as Latin-1.
    texts = ["Nº 5, 3ª", "Âº vocÃª NÃºmero", "aµm", "İ. xİ-y İstanbul, Aİ"]
    texts += [f"{a}{chr(b)}" for a in ("N", "Â", "é", "İ") for b in range(0x250)]
    for text in texts:
        assert np.frombuffer(ours(text), "<u4").tolist() == whole(text).ids, text


@pytest.mark.parametrize("name", NAMES)
def test_special_tokens_as_in_the_plain_call(name):
    ours, whole = TextEncoder(tokenizer(name), special_tokens=True), Tokenizer.from_str(tokenizer(name))
    # Made up: texts that name special tokens.
    for text in ["a<|endoftext|>b", "x  <|endoftext|>  y<|endoftext|>", "<|startoftext|><|endoftext|>", "<|endof text|>", "", "é\n\n<|endoftext|>\u0301 z"]:
        assert np.frombuffer(ours(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_queries_encode_as_the_plain_call(spark, tmp_path):
    # Made up: a text that names a special token.
    text = "one <|endoftext|> two"
    spark.createDataFrame([(1, text)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sizes = [len(Tokenizer.from_str(tokenizer(n)).encode(text, add_special_tokens=False).ids) + 1 for n in NAMES]
    assert {r.doc_tokens for r in queries.binary_packing(spark, str(tmp_path)).collect()} == {sizes[0]}
    assert [r.n_tokens for r in queries.token_archive(spark, str(tmp_path)).collect()] == [sizes[1]]


def test_a_full_word_table_starts_anew_and_stays_right():
    t = Tokenizer.from_str(tokenizer(NAMES[1]))
    ids = WordIds(t, limit=3)
    for word in ["a", "b", "c", "d", "a", "x" * 100]:
        assert np.frombuffer(ids[word], "<u4").tolist() == t.encode(word, add_special_tokens=False).ids
        assert len(ids) <= 3


def test_binary_pieces_are_powers_of_two():
    for n in range(0, 300):
        pieces = packing.binary_pieces(n, 64)
        assert sum(length for _, length in pieces) == n
        assert all(length & (length - 1) == 0 for _, length in pieces)
        assert [s for s, _ in pieces] == [sum(length for _, length in pieces[:i]) for i in range(len(pieces))]
        assert len({length for _, length in pieces if length < 64}) == sum(length < 64 for _, length in pieces)


def test_sequences_of_a_length_keep_the_stored_order(spark, tmp_path):
    # Files of very different sizes, which Spark reads in another order than it wrote them.
    df = spark.createDataFrame([(97 * i % 400, prose(i, 2 + i // 3), i) for i in range(400)], "doc_id bigint, text string, turn int")
    df.repartitionByRange(7, "turn").sortWithinPartitions("turn").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    packed = packing.pack_in_order(docs, tokenizer(NAMES[0]), f"{tmp_path}/work", longest=64).collect()
    turns = {97 * i % 400: i for i in range(400)}
    ordered = sorted(packed, key=lambda r: r["sequence_id"])
    places = [(r["length"], turns[r["doc_id"]], r["start"]) for r in ordered]
    assert places == sorted(places)
    plain = packing.pack_by_length(docs, tokenizer(NAMES[0]), longest=64).collect()
    assert sorted((r["doc_id"], r["start"], r["ids"]) for r in packed) == sorted((r["doc_id"], r["start"], r["ids"]) for r in plain)


def test_packing_keeps_every_token_once(spark):
    df = odd_frame(spark)
    rows = packing.pack_by_length(df, tokenizer(NAMES[0])).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    whole, found = plain(NAMES[0]), defaultdict(list)
    expected = sorted((str(i), np.array([*whole(t).ids, 1], "<u4").tobytes()) for i, t, _, _ in odd_documents())
    for r in sorted(rows, key=lambda r: r.sequence_id):
        assert len(r.ids) == 4 * r.length and r.length <= 2048
        if r.start == 0:
            found[str(r.doc_id)].append(b"")
        found[str(r.doc_id)][-1] += r.ids
    assert sorted((i, ids) for i, parts in found.items() for ids in parts) == expected
    assert packing.pack_by_length(empty_frame(spark), tokenizer(NAMES[0])).count() == 0


def test_token_files_read_back(spark):
    whole = plain(NAMES[1])
    files = token_files.write_token_files(odd_frame(spark), tokenizer(NAMES[1]), shared_folder(spark, "t"), length=64)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id or -1 for r in rows] == sorted(i or -1 for i, *_ in odd_documents())
    at = 0
    for r in rows:
        assert r.start == at
        at += r.n_tokens
    crc = lambda t: (len(whole(t).ids) + 1, zlib.crc32(np.array([*whole(t).ids, 0], "<u4").tobytes()))
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in rows) == sorted((str(i), *crc(t)) for i, t, _, _ in odd_documents())
    assert token_files.token_files(empty_frame(spark), tokenizer(NAMES[1])).count() == 0


def test_sequences_are_read_in_place(tmp_path):
    path = str(tmp_path / "x.arrow")
    docs = [np.arange(n, dtype=np.uint32) for n in (5, 1, 3000, 64, 2)]
    with pa.OSFile(path, "wb") as sink:
        writer = token_files.SequenceWriter(sink, 16, wide=False)
        for i, ids in enumerate(docs):
            writer.add(i, ids)
        writer.close()
    before = pa.total_allocated_bytes()
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    sequence = batch.column(0)[3].values.to_numpy(zero_copy_only=True)
    assert sequence.tolist() == np.concatenate(docs)[48:64].tolist()
    assert pa.total_allocated_bytes() - before < 1000


def test_section_counts_follow_a_brute_force_count(spark):
    whole = plain(NAMES[1])
    for rule in attribution.RULES:
        rows = attribution.section_tokens(odd_frame(spark), tokenizer(NAMES[1]), rule=rule).where("doc_id is not null").collect()
        found = defaultdict(list)
        for r in rows:
            found[r.doc_id, r.section].append(round(r.tokens, 6))
        expected = defaultdict(list)
        for i, text, _, _ in odd_documents():
            if i is None:
                continue
            text = text or ""
            cuts = attribution.lines(text)
            section = lambda c, cuts=cuts: sum(s <= c for s in cuts) - 1
            counts = [0.0] * len(cuts)
            for a, b in whole(text).offsets:
                held = [section(c) for c in range(a, b)] or [section(a)]
                if rule == "first":
                    counts[held[0]] += 1
                elif rule == "largest":
                    counts[max(sorted(set(held)), key=held.count)] += 1
                else:
                    for s in held:
                        counts[s] += 1 / len(held)
            for s, c in enumerate(counts):
                expected[i, s].append(round(c, 6))
        assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_a_token_across_a_boundary():
    starts, ends, cuts = np.array([0, 2]), np.array([2, 6]), np.array([0, 3])
    assert attribution.allocate(starts, ends, cuts, "first").tolist() == [2, 0]
    assert attribution.allocate(starts, ends, cuts, "largest").tolist() == [1, 1]
    assert attribution.allocate(starts, ends, cuts, "shared").tolist() == [1.25, 0.75]
    assert attribution.paragraphs("a\n\n b\nc\n\n") == [0, 4]
    assert len(prose(1, 3).split()) == 3
