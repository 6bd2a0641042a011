"""Licence texts inside documents: winnowed fingerprints find candidates, chained alignment measures them.

Of every ``WINDOW`` consecutive word k-grams the one with the smallest hash is a
fingerprint, in templates and documents alike, so any common run of
``KMER + WINDOW - 1`` words shares one.  An inverted index of the templates'
fingerprints gives the places where the two meet.  Places that follow each other
in both are chained, over words that only one of them has, and what lies between
and beside them is aligned word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.licence_texts import LICENCE_TEXTS, TELLING_WORDS
from clickmart.llm.repeated_passages import sliding_minimum
from clickmart.llm.word_hashes import hash_windows, hash_words, word_bounds

KMER = 3
WINDOW = 3
#: Words beside a chain in which the rest of a template is looked for, besides its own number.
MARGIN = 4
#: So many earlier places are tried as the one before a place in its chain.
LOOK_BACK = 50
COVERAGE = 0.75
MATCHES = "doc_id long, licence string, coverage double, start int, end int, matched string"

_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 0x20 for c in range(256)).lower()


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed k-gram hashes of a word sequence and their positions."""
    grams = hash_windows(words, KMER)
    if len(grams) < WINDOW:
        return grams, np.arange(len(grams))
    least = sliding_minimum(grams, WINDOW)
    chosen = np.zeros(len(grams), dtype=bool)
    for shift in range(WINDOW):
        chosen[shift : len(least) + shift] |= grams[shift : len(least) + shift] == least
    return grams[chosen], np.flatnonzero(chosen)


class LicenceIndex:
    """Inverted index from fingerprints to templates and positions."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        self.words = [hash_words(text.encode().translate(_PLAIN)) for text in templates.values()]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.words):
            for gram, at in zip(*(x.tolist() for x in fingerprints(words))):
                self.places[gram].append((number, at))
        self.known = np.array(sorted(self.places), dtype=np.uint64)

    def chains(self, words: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Template numbers with places (document word, template word) that rise in both."""
        grams, at = fingerprints(words)
        place = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        met = defaultdict(list)
        for i in np.flatnonzero(self.known[place] == grams):
            for number, offset in self.places[int(grams[i])]:
                met[number].append((int(at[i]), offset))
        for number, places in met.items():
            for chain in chained(places, len(self.words[number])):
                yield number, chain


def chained(places: list[tuple[int, int]], most_inserted: int) -> Iterator[list[tuple[int, int]]]:
    """Cut places, sorted by document word, into chains, longest first; a change of distance costs a little."""
    scores, before = [], []
    for i, (at, offset) in enumerate(places):
        best, link = 1.0, -1
        for j in range(i - 1, max(-1, i - 1 - LOOK_BACK), -1):
            ahead, further = at - places[j][0], offset - places[j][1]
            if ahead > 2 * most_inserted:
                break
            if ahead > 0 and further > 0 and ahead - further <= most_inserted:
                score = scores[j] + 1 - (0.5 + abs(ahead - further) / 1000 if ahead != further else 0)
                if score > best:
                    best, link = score, j
        scores.append(best)
        before.append(link)
    used = set()
    for i in sorted(range(len(places)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(places[i])
            i = before[i]
        if chain:
            yield chain[::-1]


def common_words(template: list[int], words: list[int]) -> tuple[int, int, int]:
    """Most words in the same order in both, and the first and last place of that match in ``words``."""
    best = [(0, 0, 0)] * (len(words) + 1)  # matches, -first, -last
    for word in template if words else ():
        current = [(0, 0, 0)]
        for at, own in enumerate(words):
            score = max(best[at + 1], current[-1])
            if own == word:
                matches, first, _ = best[at]
                score = max(score, (matches + 1, first if matches else -at, -at))
            current.append(score)
        best = current
    matches, first, last = best[-1]
    return matches, -first, -last


def align(template: list[int], words: list[int], chain: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Template words matched in order along a chain, and the first and last document word of that match."""
    (at, offset), (last_at, last_offset) = chain[0], chain[-1]
    start, end = max(0, at - offset - MARGIN), last_at + len(template) - last_offset + MARGIN
    near = set(words[start:end])
    if sum(word in near for word in template) < COVERAGE * len(template):
        return 0, at, at
    total, first, _ = common_words(template[:offset], words[start:at])
    first = start + first if total else at
    for at, offset in chain:
        if at != chain[0][0]:
            total += common_words(template[done:offset], words[seen:at])[0] if offset > done and at > seen else 0
            fresh = min(KMER, offset + KMER - done, at + KMER - seen)
        else:
            fresh = KMER
        total, done, seen = total + max(0, fresh), offset + KMER, at + KMER
    matches, _, last = common_words(template[done:], words[seen:end])
    return total + matches, first, seen + last if matches else seen - 1


def find_licences(text: bytes, index: LicenceIndex) -> list[tuple[str, float, int, int]]:
    """Name, coverage, and first and end byte of every template that a text covers well enough."""
    plain = text.translate(_PLAIN)
    words = hash_words(plain)
    if len(words) < KMER:
        return []
    found, bounds, listed = set(), None, None
    for number, chain in index.chains(words):
        template = index.words[number]
        if bounds is None:
            bounds, listed = word_bounds(plain), words.tolist()
        matches, first, last = align(template.tolist(), listed, chain)
        if matches >= COVERAGE * len(template):
            place = int(bounds[0][first]), int(bounds[1][last])
            there = b" %s " % b" ".join(plain[slice(*place)].split())
            if all(f" {told} ".encode() in there for told in TELLING_WORDS.get(index.names[number], ())):
                found.add((matches, matches / len(template), index.names[number], *place))
    # Templates share wording: of matches that overlap, the one with most words is the licence that is there.
    chosen: list[tuple[str, float, int, int]] = []
    for _, coverage, name, a, b in sorted(found, reverse=True):
        if all(b <= start or end <= a for _, _, start, end in chosen):
            chosen.append((name, coverage, a, b))
    return sorted(chosen, key=lambda match: match[2])


def scan_licences(documents: DataFrame, templates: dict[str, str] = LICENCE_TEXTS) -> DataFrame:
    """One row for each licence text in ``documents`` (``doc_id, text``), with its coverage and place.

    ``coverage`` is the share of the template's words found in order, at least
    ``COVERAGE``; case and punctuation do not matter.  ``start`` and ``end``
    count characters, and ``matched`` is the text between them.  A document with
    several licences, or one repeated, has a row for each; texts that are null,
    empty or without a licence have none.  Rows are independent, so repeated
    rows and rows without an id are reported like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex(templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for name, coverage, a, b in find_licences(text, index):
                    start, matched = len(text[:a].decode()), text[a:b].decode()
                    rows.append((doc_id, name, coverage, start, start + len(matched), matched))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "licence", "coverage", "start", "end", "matched"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.where("text is not null").mapInArrow(run, MATCHES)
