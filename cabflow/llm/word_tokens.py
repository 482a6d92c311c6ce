"""Token ids of whole texts from a word-based tokenizer file.

The tokenizer works on lower-case runs of letters, single digits and runs of
other signs, drops white space and never joins two runs. So a text's ids are
those of its runs in a row. Each worker has the tokenizers library encode a run
once and remembers the result, since most runs of a text have come before.
Texts in plain ASCII are cut by a simpler pattern that gives the same runs sooner.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from struct import pack

import regex

from cabflow.llm.common import Known

# Unicode white space, as the tokenizers split on it.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# The runs that the tokenizer file names.
RUN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")

# The same runs in a lower-case ASCII text.
ASCII_RUN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the code
    points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokens:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The names of special tokens inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.signs = dict(enumerate(byte_signs()))
        self.known = Known(self._encode_run)

    def _encode_run(self, run: str) -> bytes:
        # Latin-1 turns each UTF-8 byte into the code point of its number; printable ASCII stands for itself.
        plain = run if run.isascii() and run.isprintable() else run.encode().decode("latin-1").translate(self.signs)
        found = self.model.tokenize(plain)
        return pack(f"<{len(found)}I", *[token.id for token in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        value = self.known.__getitem__
        return [b"".join(map(value, runs(normalised(text)))) for text in texts]


def runs(text: str) -> list[str]:
    """The runs of a normalised text."""
    return (ASCII_RUN if text.isascii() else RUN).findall(text)


def normalised(text: str) -> str:
    """Composed (NFC) and lower case, letter by letter: a final sigma stays a plain one."""
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One encoder per worker process and tokenizer file."""
    return WordTokens(path)
