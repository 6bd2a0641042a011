"""Texts as arrays of lower-case code points, with white space for everything that is not part of a word."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

SPACE = 32


@lru_cache(maxsize=2)
def _kept(digits: bool) -> np.ndarray:
    test = str.isalnum if digits else str.isalpha
    return np.array([c if test(chr(c)) else SPACE for c in range(sys.maxunicode + 1)], dtype=np.uint32)


@lru_cache(maxsize=1)
def _blank() -> np.ndarray:
    return np.array([chr(c).isspace() or not chr(c).isprintable() for c in range(sys.maxunicode + 1)])


def word_codes(text: str, digits: bool = False) -> np.ndarray:
    """Code points of a composed, lower-cased text; all but letters (and digits, if asked) become spaces."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
    return _kept(digits)[np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")]


def masked_word_codes(text: str) -> np.ndarray:
    """Like ``word_codes``, but only words with a digit or symbol among their letters, and with it in its place.

    A digit, ``@`` or ``$`` may also be the first or last character of a word.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")
    letter = np.concatenate(([False], _kept(False)[codes] != SPACE, [False]))
    before, own, after = letter[:-2], letter[1:-1], letter[2:]
    edge = (_kept(True)[codes] != SPACE) | (codes == ord("@")) | (codes == ord("$"))
    mask = ~own & ((before & after & ~_blank()[codes]) | ((before | after) & edge))
    if not mask.any():
        return np.full(len(codes), SPACE, dtype=np.uint32)
    shown = own | mask
    word = np.cumsum(shown & ~np.concatenate(([False], shown[:-1])))
    masked = np.bincount(word[mask], minlength=int(word[-1]) + 1) > 0
    return np.where(shown & masked[word], codes, SPACE).astype(np.uint32)
