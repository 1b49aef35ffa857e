"""Exact tokenization that encodes each distinct word once per worker.

Sub-word tokenizers cut a text at white space before they merge characters, so the ids of
a text are the ids of its words in order. Natural text repeats most of its words, which
makes a table from words to ids several times faster than encoding whole texts.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

#: Unicode white space as the tokenizers' patterns understand it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters that every engine knows as such, and the characters whose class may vary. The latter
#: take in the letters ª, µ and º, and İ, which ends in a combining dot once in lower case.
LETTERS, OTHER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-ɏ", r"\xaa\xb5\xba\u0130ɐ-\U0010ffff"
#: Tokens never cross from a run of letters into what follows it. Splitting there leaves fewer
#: different words, as in "word" and "word,".
LETTER_RUN = f"[{LETTERS}]++(?![{OTHER}])"
#: Words with the space before them, and runs of white space, for tokenizers that keep white space.
SPACED_WORDS = re.compile(f" ?{LETTER_RUN}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words alone, for tokenizers that drop white space.
BARE_WORDS = re.compile(f"{LETTER_RUN}|[^{SPACE}]+")


class WordIds(dict):
    """Little-endian 32-bit ids of a word, encoded at its first use.

    The table starts anew when it holds ``limit`` words, taking over what is used again from
    the one before; longer words than ``longest`` characters are encoded each time. Both bound
    a worker's memory and leave results alone.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 600_000, longest: int = 48):
        super().__init__()
        self.tokenizer, self.limit, self.longest = tokenizer, limit, longest
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.before = dict(self)
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts.

    Names of special tokens inside a text are ordinary text, or with ``special_tokens`` those
    tokens, as in a tokenizer's plain call.
    """

    def __init__(self, definition: str, special_tokens: bool = False):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = not special_tokens
        names = [t.content for t in tokenizer.get_added_tokens_decoder().values() if t.special and special_tokens]
        self.names = re.compile(f"({'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})") if names else None
        self.tokenizer = tokenizer
        self.words = BARE_WORDS if not tokenizer.encode(" ", add_special_tokens=False).ids else SPACED_WORDS
        self.ids = WordIds(tokenizer)

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        text = text or ""
        if self.names and self.names.search(text):
            # Texts and names alternate.
            parts = self.names.split(text)
            return b"".join(self.ids[part] if i % 2 else self._encode(part) for i, part in enumerate(parts))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, self.words.findall(text)))


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def text_encoder(definition: str, special_tokens: bool = False) -> TextEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    key = definition, special_tokens
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(*key)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    """A tokenizer's JSON file as text, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()
