"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from regilake.llm.common import split_tokens

#: File name of the tokenizer in the tokenizer folder.
WORD_BPE = "word_bpe_49k.json"
END_ID = 1
#: Words kept in use, and as many again that were in use before.
CACHED_WORDS = 500_000
_MARKS = b".,;:!?|%$&*#"
_LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")

#: How byte-level vocabularies write bytes: visible Latin-1 characters stand for
#: themselves, the others for the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _VISIBLE]
_SIGNS = [chr(b) if b in _VISIBLE else chr(256 + _OTHERS.index(b)) for b in range(256)]


class WordEncoder(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, kept for reuse.

    Fits byte-level tokenizers that lower-case, drop white space and never merge across it:
    a text's ids are then those of its words in order.  Closing marks after a
    letter or digit are a word of their own to such a tokenizer, so the word
    without them is looked up first.

    Special tokens written out in a text are one id each, as the tokenizer has it.
    They are found before lower-casing, so other spellings are ordinary text.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        added = self._tokenizer.get_added_tokens_decoder()
        self._special = {t.content.encode(): n.to_bytes(4, "little") for n, t in added.items() if t.special}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._cut = re.compile(b"(" + b"|".join(map(re.escape, longest_first)) + b")").split if self._special else None
        # Words are lower-cased by now and hold none.
        self._tokenizer.encode_special_tokens = True
        self._before: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._before.get(word)
        if ids is None:
            stem = word.rstrip(_MARKS)
            if stem and len(stem) < len(word) and stem[-1] in _LETTERS:
                ids = self[stem] + self[word[len(stem) :]]
            else:
                ids = b"".join([n.to_bytes(4, "little") for n in self._encoded(word)])
        if len(self) >= CACHED_WORDS:
            self._before = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> list[int]:
        text = word.decode()
        low = text.lower()
        if low.isalpha() and "\u03a3" not in text and is_normalized("NFC", text):
            # One run of letters: nothing to split before the merges.  A capital sigma is
            # left to the tokenizer, since Python lower-cases it by its place in the word.
            signs = "".join([_SIGNS[b] for b in low.encode()])
            return [token.id for token in self._tokenizer.model.tokenize(signs)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: bytes, end_id: int = END_ID) -> np.ndarray:
        """All ids of a UTF-8 text, then ``end_id``."""
        parts = self._cut(text) if self._cut else [text]
        ids = [self[word] for word in split_tokens(parts[0])]
        for special, part in zip(parts[1::2], parts[2::2]):
            ids.append(self._special[special])
            ids += [self[word] for word in split_tokens(part)]
        return np.frombuffer(b"".join(ids) + end_id.to_bytes(4, "little"), "<u4")


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return WordEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default WORD_BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), encoding="utf-8") as f:
        return f.read()
