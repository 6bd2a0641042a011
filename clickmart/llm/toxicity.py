"""Toxicity scores from a learnt lexicon, with misspellings and context.

Terms are words that labelled toxic documents use and clean ones do not.  A trie
of the terms is intersected with Levenshtein automata of one edit, which gives
one deterministic automaton: every word of a text is run through it, character
by character and all words at once, and most leave it after two or three steps.
A matched term counts less where its surroundings show a quotation (it stands
in quotation marks, or a reporting word is near) than where it is meant.  A
logistic curve fitted on labelled rows turns the sum into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.language_id import held_out
from clickmart.llm.letters import SPACE, masked_word_codes, word_codes
from clickmart.operators.membership import rows_with_ids
from clickmart.sources.warehouse import cut_lineage, scratch_root

THRESHOLD = 0.7
#: Most labelled rows of each class that terms and the curve are learnt from.
SAMPLE_PER_CLASS = 8000
LEAST_LENGTH = 4
LEAST_SHARE = 0.003
LEAST_TEXTS = 4
LEAST_ODDS = 100
#: A term stands between different words; a word that toxic texts only share by copying mostly stands between the same two.
MOST_ONE_CONTEXT = 0.3
#: A word one edit from a term is a misspelling of it if toxic texts have it so many times as often as clean ones.
MISSPELLING_ODDS = 10
MISSPELLED = 0.7
QUOTED = 0.2
CONTEXT_LETTERS = 40
#: Words that report what somebody else said, in the corpus languages.
REPORTING = frozenset(
    "said says called calls quoted quote wrote word words term sagte nannte schrieb wort dit appelé écrit mot "
    "dijo llamó escribió palabra".split()
)
QUOTES = frozenset("\"“”„«»‹›")


@dataclass
class TermAutomaton:
    """Recognises the terms and every word one edit away."""

    terms: list[str]
    steps: np.ndarray = field(init=False)
    classes: dict[int, int] = field(init=False)
    term_of: np.ndarray = field(init=False)
    edits_of: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for i, term in enumerate(self.terms):
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = i
        alphabet = sorted({letter for term in self.terms for letter in term})
        self.classes = {ord(letter): i + 1 for i, letter in enumerate(alphabet)}

        def close(state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Add what a letter missing from the text leads to; an exact position makes its edited twin needless."""
            state |= {(child, 1) for node, edits in state if not edits for child in children[node].values()}
            return frozenset(s for s in state if s[1] == 0 or (s[0], 0) not in state)

        def step(state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
            after = {(children[node][letter], edits) for node, edits in state if letter in children[node]}
            for node, edits in state:
                if not edits:
                    after |= {(node, 1), *((child, 1) for child in children[node].values())}
            return close(after)

        found = {frozenset(): 0, close({(0, 0)}): 1}
        rows, todo = [[0] * (len(alphabet) + 1)], [close({(0, 0)})]
        for state in todo:
            row = []
            for letter in ["", *alphabet]:
                after = step(state, letter)
                if after not in found:
                    found[after] = len(found)
                    todo.append(after)
                row.append(found[after])
            rows.append(row)
        self.steps = np.array(rows, dtype=np.int32)
        self.term_of, self.edits_of = np.full(len(found), -1), np.zeros(len(found), dtype=np.int64)
        for state, number in found.items():
            hits = sorted((edits, ends[node]) for node, edits in state if node in ends)
            if hits:
                self.edits_of[number], self.term_of[number] = hits[0]

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, term number and edits of every matching word of a text's word codes."""
        edges = np.diff(np.concatenate(([0], (codes != SPACE).view(np.int8), [0])))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        fits = (ends - starts >= LEAST_LENGTH - 1) & (ends - starts <= max(map(len, self.terms), default=0) + 1)
        starts, ends = starts[fits], ends[fits]
        classes = np.zeros(0x250, dtype=np.int32)
        for code, number in self.classes.items():
            if code >= len(classes):
                classes = np.concatenate((classes, np.zeros(code + 1 - len(classes), dtype=np.int32)))
            classes[code] = number
        state, at, found = np.ones(len(starts), dtype=np.int32), starts.copy(), []
        while len(starts):
            letters = codes[at]
            kind = np.where(letters < len(classes), classes[np.minimum(letters, len(classes) - 1)], 0)
            state, at = self.steps[state, kind], at + 1
            done = (at == ends) & (self.term_of[state] >= 0)
            if done.any():
                found.append((starts[done], ends[done], self.term_of[state[done]], self.edits_of[state[done]]))
            live = (state != 0) & (at < ends)
            starts, ends, state, at = starts[live], ends[live], state[live], at[live]
        if not found:
            return (np.empty(0, dtype=np.int64),) * 4
        return tuple(np.concatenate(part) for part in zip(*found))


@dataclass
class ToxicityModel:
    """Terms with weights, what is not a misspelling of them, and the curve from evidence to score.

    ``ordinary`` holds words one edit from a term that clean texts use about as often as toxic ones, or more.
    """

    automaton: TermAutomaton
    weights: np.ndarray
    ordinary: frozenset[str]
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, text: str) -> float:
        """Summed weight of the terms in a text, less for misspelled and for quoted ones."""
        plain = word_codes(text)
        total, counted = 0.0, []
        for codes in (plain, masked_word_codes(text)):
            for start, end, term, edits in zip(*(x.tolist() for x in self.automaton.matches(codes))):
                if edits and "".join(map(chr, codes[start:end].tolist())) in self.ordinary:
                    continue
                if codes is not plain and any(start < b and a < end for a, b in counted):
                    continue  # its letters alone are a term
                if codes is plain:
                    counted.append((start, end))
                weight = self.weights[term] * (MISSPELLED if edits else 1.0)
                total += weight * (QUOTED if self._is_quoted(text, plain, start, end) else 1.0)
        return float(np.log1p(total))

    @staticmethod
    def _is_quoted(text: str, codes: np.ndarray, start: int, end: int) -> bool:
        near = codes[max(0, start - CONTEXT_LETTERS) : start]
        if REPORTING & set("".join(map(chr, near.tolist())).split()):
            return True
        if len(codes) != len(text):  # composing or lower-casing moved the letters
            return False
        before, after = text[max(0, start - CONTEXT_LETTERS) : start], text[end : end + CONTEXT_LETTERS]
        return sum(c in QUOTES for c in before) % 2 == 1 and any(c in QUOTES for c in after)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.evidence(text or "") + self.offset))))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            both = np.concatenate((word_codes(text or ""), [SPACE], masked_word_codes(text or "")))
            words = set("".join(map(chr, both.tolist())).split())
            (toxic if label else clean).update(word for word in words if len(word) >= LEAST_LENGTH - 1)
    words = [*(toxic.keys() | clean.keys())]
    yield pa.RecordBatch.from_arrays(
        [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in (toxic, clean))],
        ["word", "toxic", "clean"],
    )


def _fit_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a weak penalty, both classes weighing the same."""
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    x, beta = np.stack([evidence, np.ones_like(evidence)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weight * (p - labels)) + 1e-3 * beta
        beta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most about ``SAMPLE_PER_CLASS`` labelled rows of each class are used,
    picked by a hash of the id.  Without toxic rows there are no terms and
    every score is low.
    """
    work = scratch_root(documents.sparkSession, "toxicity")
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_PER_CLASS / sizes.get(1, 1)).otherwise(SAMPLE_PER_CLASS / sizes.get(0, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    sample = rows_with_ids(documents.select("doc_id", "text"), chosen, "doc_id").join(chosen, "doc_id")
    sample = cut_lineage(sample, f"{work}/sample")
    n_toxic, n_clean = (sample.where(F.col("toxic") == x).count() for x in (1, 0))

    words = sample.mapInArrow(_word_counts, "word string, toxic long, clean long").groupBy("word")
    words = cut_lineage(words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), f"{work}/words")
    odds = ((F.col("toxic") + 0.1) / (n_toxic + 1)) / ((F.col("clean") + 0.1) / (n_clean + 1))
    # Each is in LEAST_SHARE of the toxic texts, so their number is bounded by a text's words over that share.
    likely = words.where(F.length("word") >= LEAST_LENGTH).where(F.col("word").rlike(r"^\p{L}+$")).where(
        (F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * n_toxic)) & (odds >= LEAST_ODDS)
    )
    likely = {r["word"]: (r["toxic"], r["weight"]) for r in likely.select("*", F.log(odds).alias("weight")).collect()}

    def contexts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column("text").to_pylist():
                own = "".join(map(chr, word_codes(text or "").tolist())).split()
                around = zip(["", *own], own, [*own[1:], ""])
                counts.update({(word, f"{before} {after}") for before, word, after in around if word in likely})
            words, around = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(around, pa.string()), pa.array(counts.values(), pa.int64())],
                ["word", "context", "texts"],
            )

    contexts = sample.where("toxic = 1").mapInArrow(contexts_of, "word string, context string, texts long")
    contexts = contexts.groupBy("word", "context").agg(F.sum("texts").alias("texts"))
    most = {r["word"]: r["most"] for r in contexts.groupBy("word").agg(F.max("texts").alias("most")).collect()}
    terms = sorted(w for w, (n, _) in likely.items() if most[w] <= MOST_ONE_CONTEXT * n)
    automaton = TermAutomaton(terms)

    def look_alikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = " ".join(batch.column("word").to_pylist())
            starts, ends, _, edits = automaton.matches(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"))
            words = [text[a:b] for a, b, n in zip(starts.tolist(), ends.tolist(), edits.tolist()) if n]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], ["word"])

    # At most the words that are one edit away from a term.
    near = words.where("clean > 0").where(odds < MISSPELLING_ODDS).select("word").mapInArrow(look_alikes, "word string").collect()
    weights = np.array([likely[word][1] for word in terms])
    model = ToxicityModel(automaton, weights, frozenset(r["word"] for r in near))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.evidence(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column("toxic")], ["evidence", "toxic"])

    weighed = sample.mapInArrow(weigh, "evidence double, toxic int").collect()  # the bounded sample
    pairs = np.array([tuple(r) for r in weighed], dtype=np.float64).reshape(-1, 2)
    model.slope, model.offset = _fit_curve(pairs[:, 0], pairs[:, 1]) if n_toxic and n_clean else (1.0, -3.0)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents`` (``doc_id, text``), from whole texts.

    Null and empty texts have no evidence and get the lowest score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text) for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def rate_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learnt from the labels of those not held out."""
    model = train_toxicity_model(documents, labels.where(~held_out()))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
