"""Small tables made up for the tests, with the odd rows that real tables have."""

import random

WORDS = "river stone light market window garden paper silver engine forest letter bridge winter harbor candle".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(400)) for _ in range(words))


def odd_documents() -> list[tuple]:
    """(doc_id, text, source, kept): NULLs, empty, repeated and long texts, a clashing column."""
    rows = [(i, prose(i, 5 + 7 * i), f"s{i % 3}", "x") for i in range(40)]
    rows += [(100 + i, "the same   text\nin many\trows " * 3, "s0", "x") for i in range(30)]
    rows += [(200, "the same text in many rows " * 3, "s1", None), (100, "the same   text\nin many\trows " * 3, "s0", "x")]
    rows += [(201, None, "s1", "x"), (202, "", None, "x"), (203, " \n\t ", None, "x"), (None, "no id here", "s2", "x"), (None, None, None, None)]
    rows += [(204, prose(7, 30_000), "s2", "x"), (205, "ÄÖ ß 漢字 🙂 é <|endoftext|> a b c\x1cd\x85e", "s2", "x"), (3, prose(3, 26), "s0", "x")]
    return rows


SCHEMA = "doc_id bigint, text string, source string, kept string"


def odd_frame(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(5)


def empty_frame(spark):
    return spark.createDataFrame([], SCHEMA)
