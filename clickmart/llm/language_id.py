"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

A text is the relative frequency of its hashed letter n-grams, each weighted by
its inverse document frequency over all labelled documents that may be learnt
from.  The weights are learnt on a bounded sample per language by
follow-the-regularised-leader with elastic-net penalties, which leaves most of
them at zero; a temperature fitted on rows set aside then calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.letters import SPACE, word_codes
from clickmart.llm.shared import each_text

UNDETERMINED = "und"
FEATURE_BITS = 16
NGRAM_LENGTHS = (1, 2, 3)
#: Most texts of one language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 2000
EPOCHS = 3
SET_ASIDE = 5


@dataclass
class LanguageModel:
    """Learnt languages, their weight for every n-gram hash (inverse document frequency included), and biases."""

    languages: list[str]
    weights: np.ndarray
    temperature: float


def ngrams(text: str) -> np.ndarray:
    """Hashes of all letter n-grams of a text, words set apart by one space; none if it has no letter."""
    codes = word_codes(text)
    codes = np.concatenate(([SPACE], codes, [SPACE])).astype(np.uint32)
    codes = codes[(codes != SPACE) | np.concatenate(([True], codes[:-1] != SPACE))]
    if len(codes) < 2:
        return np.empty(0, dtype=np.uint32)
    found, rolling = [], np.zeros(len(codes), dtype=np.uint32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        n = len(codes) - length + 1
        rolling = rolling[:n] * np.uint32(0x01000193) + codes[length - 1 :] + np.uint32(length)
        if length in NGRAM_LENGTHS:
            found.append((rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))
    return np.concatenate(found)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, last = np.zeros(2**FEATURE_BITS, np.int64), np.zeros(2**FEATURE_BITS, np.int64)
    for batch in batches:
        for text in each_text(batch):
            grams = ngrams(text)
            order = np.arange(len(grams))
            last[grams] = order
            counts[grams[last[grams] == order]] += 1
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["feature", "n"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp / exp.sum(axis=-1, keepdims=True)


def feature_counts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of a text and how often each occurs, in a small part of the memory of all its n-grams."""
    own, counts = np.unique(grams, return_counts=True)
    return own.astype(np.uint16), counts.astype(np.uint32)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], idf: np.ndarray, n_classes: int,
        alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights (feature, class) by follow-the-regularised-leader over ``(n-gram hashes, their counts, class)`` rows."""
    z, n = np.zeros((len(idf), n_classes)), np.zeros((len(idf), n_classes))

    def weights(of) -> np.ndarray:
        shrunk = np.sign(z[of]) * np.maximum(np.abs(z[of]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[of])) / alpha + l2)

    for _ in range(EPOCHS):
        for own, counts, label in rows:
            values = counts / counts.sum() * idf[own]
            w = weights(own)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            before = np.sqrt(n[own])
            n[own] += gradient**2
            z[own] += gradient - (np.sqrt(n[own]) - before) / alpha * w
    return weights(slice(None))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels likeliest."""
    tried = np.geomspace(0.02, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def learn_weights(batches: Iterator[pa.RecordBatch], languages: list[str], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Fit on all rows (``text, lang``) in their order: one row with the weights and the temperature, none without a letter.

    Of most texts only the n-gram counts are held; those set aside for the
    temperature are read again once the weights are known.
    """
    rows, set_aside = [], []
    for batch in batches:
        for text, lang in zip(each_text(batch), batch.column("lang").to_pylist()):
            if len(grams := ngrams(text)):
                label = languages.index(lang)
                if len(rows) % SET_ASIDE == 0:
                    set_aside.append((text, label))
                rows.append((*feature_counts(grams), label))
    if not rows:
        return
    w = fit([row for i, row in enumerate(rows) if i % SET_ASIDE or len(rows) < 50], idf, len(languages))
    w = (w * idf[:, None]).astype(np.float32)
    logits = np.array([w[ngrams(text)].mean(axis=0) for text, _ in set_aside], dtype=np.float64)
    found = best_temperature(logits, np.array([label for _, label in set_aside]))
    yield pa.RecordBatch.from_arrays([pa.array([w.tobytes()]), pa.array([found])], ["weights", "temperature"])


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit on ``doc_id, text, lang``; None if no row has both a language and a letter.

    Document frequencies cover every row.  The classifier is fitted in one task
    on at most about ``SAMPLE_PER_LANGUAGE`` rows of each language, picked by a
    hash of the id.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    frequencies = (
        labelled.select("text").mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").sum("n")
    )
    idf = np.full(2**FEATURE_BITS, np.log(1.0 + sum(sizes.values())) + 1)
    for feature, n in frequencies.collect():  # at most one row for each feature
        idf[feature] = np.log((1.0 + sum(sizes.values())) / (1.0 + n)) + 1

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / sizes[lang]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    sample = labelled.where(draw < share[F.col("lang")] * 1_000_003).withColumn("draw", draw)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return learn_weights(batches, languages, idf)

    learnt = sample.repartition(1).sortWithinPartitions("draw", "lang", "text", "doc_id").select("text", "lang")
    model = learnt.mapInArrow(learn, "weights binary, temperature double").first()
    if model is None:
        return None
    weights = np.frombuffer(bytes(model["weights"]), np.float32).reshape(-1, len(languages))
    return LanguageModel(languages, weights, model["temperature"])


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents`` (``doc_id, text``), from whole texts.

    A null text and one without a letter are ``UNDETERMINED`` with score 0.
    Without a model, ``lang_pred`` of a text with a letter is null, also with
    score 0: nothing was learnt that could tell its language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for text in each_text(batch):
                grams = ngrams(text or "")
                if model is None or not len(grams):
                    languages.append(None if len(grams) else UNDETERMINED)
                    scores.append(0.0)
                    continue
                chances = _softmax(model.weights[grams].mean(axis=0, dtype=np.float64) / model.temperature)
                languages.append(model.languages[int(chances.argmax())])
                scores.append(min(1.0, float(chances.max())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of ids that no model learns from; an id that is null is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learnt from the ``lang`` of those not held out."""
    model = train_language_model(documents.where(~held_out()))
    return predict_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
