"""Token ids by a ``tokenizers`` vocabulary file, encoded word by word with a bounded memory.

For vocabularies that drop white space, the ids of a text are those of its words in a row, and
most words of a corpus come again and again. Each worker remembers the ids of the words it met.
"""

from __future__ import annotations

import os
import re

import numpy as np

VOCABULARY = "word_bpe_49k.json"
# Words one worker remembers (about 200 bytes each); when full, it starts afresh.
MAX_WORDS = 500_000

_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,]?)")
# Python's split() also splits here; the vocabulary's white space does not include them.
_OTHER_SPLITS = re.compile("[\x1c-\x1f]")
_encoders: dict[str, WordEncoder] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _letters() -> dict[int, str]:
    """The printable letters by which byte-level vocabularies write the bytes of non-ASCII text."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.letters = _letters()

    def _word(self, word: str) -> bytes:
        # Plain words need neither normalising nor splitting, so the vocabulary's model takes them directly.
        plain = _PLAIN.fullmatch(word.lower())
        if plain is None:
            ids = self._slow(word)
        elif plain[2]:
            ids = self._core(plain[1]) + self._core(plain[2])
        else:
            return self._core(plain[1], word)
        self.known[word] = ids
        return ids

    def _core(self, core: str, word: str | None = None) -> bytes:
        ids = self.known.get(core)
        if ids is None:
            letters = core if core.isascii() else "".join([self.letters[b] for b in core.encode()])
            ids = self.known[core] = np.array([t.id for t in self.model.tokenize(letters)], dtype="<u4").tobytes()
        if word is not None:
            self.known[word] = ids
        return ids

    def _slow(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _OTHER_SPLITS.search(text):
            return self._slow(text)
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        known, words = self.known, text.split()
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            return b"".join([known[w] if w in known else self._word(w) for w in words])


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
