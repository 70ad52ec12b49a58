"""Token ids and counts of whole texts, reusing the words already encoded.

Both kinds of tokenizer split a text before they merge bytes, and always at a
single space between words and between letters and the marks after them. So
the parts' tokens in a row are exactly the whole text's, and each distinct
word has to be encoded only once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Words remembered at a time; beyond that a worker starts anew.
REMEMBERED = 300_000
# What may follow a word's letters and is then encoded on its own.
MARKS = ".,;:!?%$#*&|"

_RUN = re.compile(r"\s\s")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _open(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: the
    byte's own Latin-1 character if it is visible, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Words:
    """Encodes single words, by the shortest way that gives the library's ids."""

    def __init__(self, path: str, before: str = "", lower: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer, self.before, self.lower = Tokenizer.from_file(path), before, lower
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.cores: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids in a row, as little-endian unsigned 32-bit integers."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _core(self, core: str) -> bytes:
        """Ids of a word of Latin letters: no splitting and no normal form, so
        it goes straight to the vocabulary's merges."""
        text = (self.before + core).encode().decode("latin-1").translate(self.letters)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(text)])

    def word(self, word: str) -> bytes:
        core = word.rstrip(MARKS)
        if not core.isalpha() or max(core) > "\xff":
            return self.encode(self.before + word)
        mark = word[len(core) :]
        if self.lower:
            core = core.lower()
        if (ids := self.cores.get(core)) is None:
            if len(self.cores) >= REMEMBERED:
                self.cores.clear()
            ids = self.cores[core] = self._core(core)
        if not mark:
            return ids
        if (end := self.marks.get(mark)) is None:
            if len(self.marks) >= REMEMBERED:
                self.marks.clear()
            end = self.marks[mark] = self.encode(mark)
        return ids + end


class _Known(dict):
    """What ``make`` gives for a word, remembered."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word):
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self.make(word)
        return found


class WordIds:
    """Ids by a tokenizer that lower-cases and drops white space, such as
    word_bpe_49k."""

    def __init__(self, path: str):
        self.known = _Known(_Words(path, lower=True).word)

    def ids(self, text: str) -> bytes:
        """The ids in a row, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


class ByteCounts:
    """Number of tokens by a byte-level tokenizer whose words take the space
    before them along, such as byte_bpe_50k."""

    def __init__(self, path: str):
        first, later = _Words(path), _Words(path, before=" ")
        self.first, self.later = _Known(lambda w: len(first.word(w)) // 4), _Known(lambda w: len(later.word(w)) // 4)
        self.whole, self.newline = first.encode, len(first.encode("\n")) // 4

    def count(self, text: str) -> int:
        if _RUN.search(text):  # white space in a row is split by what follows it
            return len(self.whole(text)) // 4
        lines, later = text.split("\n"), self.later.__getitem__
        total = self.newline * (len(lines) - 1)
        for line in lines:
            head, *rest = line.split(" ")
            total += self.first[head] + sum(map(later, rest))
        return total


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


@lru_cache(maxsize=2)
def byte_counts(path: str) -> ByteCounts:
    return ByteCounts(path)
