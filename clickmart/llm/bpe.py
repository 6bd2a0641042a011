"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

:class:`Bpe` gives the ids that the tokenizers library gives for the same file.
A text is first cut into words by the file's own split pattern; merges never
cross a word, so the ids of each different word are found once and kept.

A word longer than ``LONG_WORD`` symbols (text in a script without spaces, or
an encoded blob) is encoded by tree concatenation: its leaves are encoded side
by side, then neighbours are joined two by two.  A join re-encodes a window
around the seam and widens it until the window starts and ends with the tokens
that both sides already have there; then the tokens outside it stay valid too.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import models

LONG_WORD = 512
LEAF = 256
KEPT_WORDS = 300_000
ROWS_OUT = 200
#: White space that the faster encoder's pattern would have to track back over.
LONG_SPACE = re.compile(r"\s{5000}")

#: The split pattern that byte-level tokenizer files leave to the library.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(major: str) -> str:
    """All characters of a major Unicode category, as ranges for a character set."""
    inside = [unicodedata.category(chr(c))[0] == major for c in range(sys.maxunicode + 1)] + [False]
    edges = [c for c in range(len(inside)) if inside[c] != inside[c - 1]]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(edges[::2], edges[1::2]))


def compile_split(pattern: str) -> re.Pattern:
    """Compile a tokenizer's split pattern, with its Unicode classes written out as plain sets."""
    sets = {r"\p{L}": _ranges("L"), r"\p{N}": _ranges("N"), r"\s": WHITE_SPACE}

    def spell(part: re.Match) -> str:
        text = part[0]
        if text == r"\S":
            return f"[^{WHITE_SPACE}]"
        for name, chars in sets.items():
            text = text.replace(name, chars)
        return text if part[0][0] == "[" else f"[{text}]"

    return re.compile(re.sub(r"\[[^\]]*\]|\\p\{[LN]\}|\\s|\\S", spell, pattern))


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Kept(dict):
    """Ids of each string met so far, as little-endian 32-bit integers."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self.encode(word)
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids


class Bpe:
    """Encoder and decoder for a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        suffix = model["end_of_word_suffix"]
        self.final = models.BPE(model["vocab"], merges, **({"end_of_word_suffix": suffix} if suffix else {}))
        self.inner = models.BPE(model["vocab"], merges) if suffix else self.final
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_pattern = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.tokens = {i: token for token, i in (model["vocab"] | self.added).items()}
        self.suffix = suffix or ""
        self.bytes_to_text = str.maketrans({chr(b): c for b, c in enumerate(byte_characters())})
        self.byte_decoder = (spec["decoder"] or {}).get("type") == "ByteLevel"

        splitter = spec["pre_tokenizer"]
        steps = splitter.get("pretokenizers", [splitter])
        own = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.split = compile_split(own).findall
        normalizer = spec["normalizer"] or {}
        # White space is never part of a word here, so a step that only folds it changes nothing.
        kinds = {n["type"] for n in normalizer.get("normalizers", [normalizer] if normalizer else [])}
        if not kinds <= {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unknown normalizer steps: {sorted(kinds)}")
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        self.words = _Kept(self._encode_word)
        # Where words hold no white space, texts can be cut at spaces without the pattern.
        self.spaced = None if self.split(" ") else _Kept(self._encode_split)
        self.ranked = self._ranked_encoder(model["vocab"], own) if not (suffix or normalizer) else None

    def _ranked_encoder(self, vocabulary: dict[str, int], pattern: str) -> tiktoken.Encoding:
        """A faster encoder for plain byte-level files, whose ids follow the order of their merges."""
        values = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in vocabulary.items() if token not in self.added}
        return tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.added)

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.bytes_to_text)
        if len(symbols) <= LONG_WORD:
            ids = [token.id for token in self.final.tokenize(symbols)]
        else:
            ids = self.encode_by_tree(symbols)
        return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, dtype="<u4").tobytes()

    def _encode_split(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def encode_by_tree(self, symbols: str, leaf: int = LEAF) -> list[int]:
        """Ids of one long word (in byte characters), joined from the ids of its leaves."""
        bounds = [*range(0, len(symbols), leaf), len(symbols)]
        parts = [
            (end, [t.id for t in (self.final if end == len(symbols) else self.inner).tokenize(symbols[start:end])])
            for start, end in zip(bounds[:-1], bounds[1:])
        ]
        while len(parts) > 1:
            joined = [
                (right_end, self._join(symbols, seam, right_end, left, right))
                for (seam, left), (right_end, right) in zip(parts[::2], parts[1::2])
            ]
            parts = joined + parts[len(parts) & ~1 :]
        return parts[0][1]

    def _width(self, ids: list[int], last: bool) -> int:
        return sum(len(self.tokens[i]) for i in ids) - (len(self.suffix) if last else 0)

    def _join(self, symbols: str, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
        reach = 2
        while True:
            a, b = left[-reach:], right[:reach]
            to_end = len(b) == len(right) and end == len(symbols)
            window = symbols[seam - self._width(a, False) : seam + self._width(b, to_end)]
            ids = [t.id for t in (self.final if to_end else self.inner).tokenize(window)]
            if (len(a) == len(left) or ids[0] == a[0]) and (len(b) == len(right) or ids[-1] == b[-1]):
                return left[: len(left) - len(a)] + ids + right[len(b) :]
            reach *= 2

    def _encode_plain(self, text: str) -> bytes:
        if self.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # Each character is lowered by itself: a final sigma has no form of its own here.
            text = text.replace("Σ", "σ").lower()
        if self.spaced is None:
            return self._encode_split(text)
        return b"".join(map(self.spaced.__getitem__, text.split(" ")))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.ranked and not LONG_SPACE.search(text):
            return self.ranked.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        if not any(token in text for token in self.added):
            return self._encode_plain(text)
        found, at = [], 0
        for match in self.added_pattern.finditer(text):
            found += [self._encode_plain(text[at : match.start()]), self.added[match[0]].to_bytes(4, "little")]
            at = match.end()
        return b"".join([*found, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """Text of a sequence of ids, special tokens included."""
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if not self.byte_decoder:
            return " ".join(tokens)
        values = {c: b for b, c in enumerate(byte_characters())}
        return b"".join(
            t.encode() if t in self.added else bytes(map(values.__getitem__, t)) for t in tokens
        ).decode(errors="replace")


@lru_cache(maxsize=2)
def load(path: str) -> Bpe:
    """The tokenizer of one file, kept by each Python worker with the words it has met."""
    return Bpe(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``documents`` (``doc_id, text``).

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is the
    text that they stand for.  Null counts as empty, which has no ids and an
    empty decoded text.  Rows are independent, so repeated ids and rows without
    an id are encoded like any other.  ``tokenizer`` must be readable by the
    Python workers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = [bpe.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary, decoded string")
