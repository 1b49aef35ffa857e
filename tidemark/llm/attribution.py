"""Token counts per section of a document, by character offsets.

The whole document is encoded once, so the counts add up to what a model sees. Each token
has a span of characters, which is joined to the sections' spans; a token that crosses a
boundary is allocated by a stated rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import slices
from tidemark.llm.tokens import SPACED_WORDS

RULES = ("first", "largest", "shared")
_PARAGRAPH = re.compile(r"\n[^\S\n]*\n\s*")


@cache
def _encoder(definition: str) -> SpanEncoder:
    return SpanEncoder(definition)


class SpanEncoder:
    """Character spans of the tokens of whole texts.

    Words are encoded once and their spans shifted to where they occur, which is exact
    because tokens never cross the words that the tokenizer cuts a text into.
    """

    def __init__(self, definition: str, limit: int = 300_000, longest: int = 48):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, tuple[bytes, bytes, int]] = {}
        self.limit, self.longest = limit, longest

    def _word(self, word: str) -> tuple[bytes, bytes, int]:
        spans = np.array(self.tokenizer.encode(word, add_special_tokens=False).offsets, dtype=np.int64).reshape(-1, 2)
        found = (spans[:, 0].tobytes(), spans[:, 1].tobytes(), len(spans))
        if len(word) <= self.longest:
            if len(self.known) >= self.limit:
                self.known.clear()
            self.known[word] = found
        return found

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all tokens, in order."""
        words = SPACED_WORDS.findall(text)
        spans = [self.known.get(w) or self._word(w) for w in words]
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        shift = np.repeat(np.cumsum(sizes) - sizes, np.fromiter((s[2] for s in spans), dtype=np.int64, count=len(spans)))
        return np.frombuffer(b"".join([s[0] for s in spans]), np.int64) + shift, np.frombuffer(b"".join([s[1] for s in spans]), np.int64) + shift


def paragraphs(text: str) -> list[int]:
    """Where the sections of a text start: after each run of blank lines."""
    return [0, *(m.end() for m in _PARAGRAPH.finditer(text) if 0 < m.end() < len(text))]


def lines(text: str) -> list[int]:
    """Where the sections of a text start: at each line."""
    return [0, *(m.end() for m in re.finditer("\n", text) if m.end() < len(text))]


def allocate(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; ``sections`` has their ascending starts, the first being 0.

    ``first`` gives a token to the section of its first character, ``largest`` to the one
    that holds most of it (the earlier one if equal), ``shared`` divides it by characters.
    """
    last = np.maximum(ends - 1, starts)
    head = np.searchsorted(sections, starts, side="right") - 1
    tail = np.searchsorted(sections, last, side="right") - 1
    counts = np.bincount(head if rule == "first" else head[head == tail], minlength=len(sections)).astype(float)
    if rule == "first":
        return counts
    for i in np.flatnonzero(head != tail):
        cuts = np.r_[starts[i], sections[head[i] + 1 : tail[i] + 1], last[i] + 1]
        held = np.diff(cuts)
        if rule == "largest":
            counts[head[i] + int(np.argmax(held))] += 1
        else:
            counts[head[i] : tail[i] + 1] += held / held.sum()
    return counts


def section_tokens(df: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", sections=lines, rule: str = "largest") -> DataFrame:
    """One row per section: ``doc_id``, ``section`` (from 0), its characters and ``tokens``.

    ``sections`` gives the ascending starts of a text's sections. ``tokenizer`` is the
    definition of one that keeps white space. A document's tokens add up to those of its
    whole text. NULL and empty texts have one empty section with no tokens; rows that repeat
    an id are counted each on its own; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    kind = df.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in slices(batches):
            rows, numbers, begins, stops, tokens = [], [], [], [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                value = value or ""
                cuts = np.array(sections(value), dtype=np.int64)
                rows.append(np.full(len(cuts), row))
                numbers.append(np.arange(len(cuts)))
                begins.append(cuts)
                stops.append(np.r_[cuts[1:], len(value)])
                tokens.append(allocate(*encode(value), cuts, rule))
            columns = [batch.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(x)) for x in (numbers, begins, stops, tokens))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "section", "start", "end", "tokens"])

    return df.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, section bigint, start bigint, end bigint, tokens double")
