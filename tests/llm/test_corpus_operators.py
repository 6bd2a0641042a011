"""Corpus operators against direct computations on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm import bpe, packing, toxicity
from clickmart.llm.components import linked_components
from clickmart.llm.embedding_duplicates import embedding_duplicate_groups
from clickmart.llm.exact_duplicates import exact_duplicate_groups
from clickmart.llm.language_id import FEATURE_BITS, held_out, learn_weights, predict_language, train_language_model
from clickmart.llm.licence_texts import LICENCE_TEXTS
from clickmart.llm.licences import scan_licences
from clickmart.llm.near_duplicates import near_duplicate_groups
from clickmart.llm.private_data import replace_private_data
from clickmart.llm.repeated_passages import WINDOW, remove_repeated_passages

SCHEMA = "doc_id long, text string, key string, block int, band int, lang string"


def _texts() -> dict[int, str | None]:
    """Random words, with exact and near copies, shared passages, repeats inside a text, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 5)))
    words = lambda n: [word() for _ in range(n)]
    passage, base = words(70), words(200)
    texts = {i: " ".join(words(rng.randint(1, 150))) for i in range(20)}
    for i in range(20, 30):
        near = list(base)
        for _ in range(i - 18):
            near[rng.randrange(len(near))] = word()
        texts[i] = " ".join(near)
    for i in range(30, 36):
        texts[i] = "\n".join([*words(20), *passage, *words(5), *passage[: 45 + 5 * (i % 3)], *words(9)])
    odd = {40: None, 41: "", 42: " \t\n", 43: "one", 44: "One", 45: texts[3], 46: texts[3], 47: "la " * 3000, 48: "la " * 2999}
    return texts | odd


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", 1, 2, "en") for i, text in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


def _by_id(found, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect() if r["doc_id"] is not None}


def _words(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def test_exact_duplicates(documents):
    found = _by_id(exact_duplicate_groups(documents), "keep_id", "group_size", "kept")
    for i, text in TEXTS.items():
        same = [j for j in TEXTS if (TEXTS[j] or "") == (text or "")]
        assert found[i] == (max(same), len(same) + (0 in same), i == max(same))


def test_near_duplicates(documents):
    sets = {}
    for i, text in TEXTS.items():
        words = [w.lower() for w in _words(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
    found = _by_id(near_duplicate_groups(documents), "n_shingles", "component_id", "kept")
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_repeated_passages(documents):
    first = {}
    windows = {i: [tuple(_words(t)[k : k + WINDOW]) for k in range(len(_words(t)) - WINDOW + 1)] for i, t in TEXTS.items()}
    for i in sorted(windows):
        for window in windows[i]:
            first.setdefault(window, i)
    found = _by_id(remove_repeated_passages(documents), "n_words", "n_removed", "kept_sha256")
    for i, text in TEXTS.items():
        gone = {k + j for k, window in enumerate(windows[i]) if first[window] < i for j in range(WINDOW)}
        kept = " ".join(w for k, w in enumerate(_words(text)) if k not in gone)
        assert found[i] == (len(_words(text)), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_components_of_chains_and_stars(spark, scratch):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = linked_components(spark.createDataFrame(links, "a long, b long"), scratch)
    assert {tuple(r) for r in found.collect()} == (
        {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 130)} | {(200, 200), (201, 200)}
    )


def test_embedding_duplicates(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = [*base, *(base[:20] + rng.normal(scale=0.05, size=(20, 16))), base[0], 3 * base[1]]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(90, None), (91, []), (92, [0.0] * 16), (93, [None] + [1.0] * 15), (94, [float("nan")] * 16)]
    found = embedding_duplicate_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    assert {i: found[i][0] for i, _ in rows} == {i: int(linked[i].sum()) - 1 for i, _ in rows}
    assert found[40] == (found[0][0], 0) and all(found[i] == (0, i) for i, _ in odd)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_coding_equals_the_library(name):
    rng = random.Random(2)
    long_word = "".join(rng.choice("abcdeé中") for _ in range(3000))
    odd = ["İSTANBUL ΣΑΣ ς", "x²³ Ⅷ 12½", "a\x1cb", "<|endoftext|>hi <|startoftext|>", "don't we'LL  \n\n x", long_word, "a" * 2000, " " * 6000 + "x"]
    library, own = Tokenizer.from_file(bpe.tokenizer_file(name)), bpe.load(bpe.tokenizer_file(name))
    for text in [*(t or "" for t in TEXTS.values()), *odd]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == np.array(ids, "<u4").tobytes()
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_packing_is_whole_and_gapless(documents):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(documents, path, packing.Capacity(tokens=64, documents=5)).collect()
    sequences, coder = {}, bpe.load(path)
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        if r["doc_id"] is not None:
            ids = coder.encode(TEXTS[r["doc_id"]] or "") + (2).to_bytes(4, "little")
            own = ids[4 * r["start"] : 4 * (r["start"] + r["length"])]
            assert r["ids_crc32"] == zlib.crc32(own) and len(own) == 4 * r["length"]
    for places in sequences.values():
        places.sort()
        assert len(places) <= 5 and places[0][0] == 0 and sum(places[-1]) <= 64
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_packing_respects_every_capacity():
    for rule in ("norm", "dot"):
        capacity = packing.Capacity(tokens=100, documents=3, attention=3000, rule=rule)
        counts = {40: 7, 30: 11, 7: 50, 1: 9}
        patterns = packing.plan_sequences(counts, capacity)
        for length, n in counts.items():
            assert sum(repeats * pieces.get(length, 0) for repeats, pieces in patterns) == n
        for _, pieces in patterns:
            assert sum(pieces.values()) <= 3 and sum(n * x * x for x, n in pieces.items()) <= 3000
    with pytest.raises(ValueError):
        packing.plan_sequences({60: 1}, packing.Capacity(tokens=100, attention=3000))


def test_languages_of_unseen_texts(spark):
    words = {"en": "the and of to with from that this".split(), "de": "der und die von mit nicht das auch".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["en", "de"] * 150)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(labelled.where(~held_out()))
    found = {r[0]: r[1] for r in predict_language(labelled.where(held_out()), model).select("doc_id", "lang_pred").collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows if i in found]) >= 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "the and of")], "doc_id long, text string")
    assert {(r[0], r[1]) for r in predict_language(odd, model).collect()} == {(1, "und"), (2, "und"), (3, "und"), (None, "en")}


def test_learning_languages_holds_a_part_of_the_ngrams():
    words = {"en": "the and of to with from that this".split(), "de": "der und die von mit nicht das auch".split()}
    rng = random.Random(2)

    def batches():
        for _ in range(30):
            rows = [(" ".join(rng.choices(words[lang], k=4000)), lang) for lang in ("en", "de") * 5]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["text", "lang"])

    tracemalloc.start()
    try:
        (learnt,) = learn_weights(batches(), ["de", "en"], np.ones(2**FEATURE_BITS))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(learnt["weights"][0].as_py()) == 2**FEATURE_BITS * 2 * 4
    assert peak < 25e6  # all n-grams of the 300 texts take 60 MB


def test_misspelled_and_quoted_terms():
    automaton = toxicity.TermAutomaton(["idiot", "scum", "worthless"])
    model = toxicity.ToxicityModel(automaton, np.full(3, 5.0), frozenset({"scam", "cum"}))
    for text in ("You idiot", "you IDIOTT", "you idot", "worthles thing", "diot", "odiot", "id1ot", "w*rthless", "5cum", "scumm"):
        assert model.evidence(text) > 1, text
    assert model.evidence("you scam, patriot") == 0
    assert model.evidence("idiot's") == model.evidence("idiot")
    assert model.evidence('He wrote "idiot" on it') < model.evidence("Go on it, idiot")


def test_private_data_becomes_consistent_surrogates(spark):
    # Made up for the test: none of these addresses, numbers or credentials is real.
    rows = [
        (1, "Mail ann.lee@shop.example or ANN.LEE@SHOP.EXAMPLE, call +1 (756) 555-9792.", None),
        (2, 'Call +1 756 555 9792; token = "0641917ea4e9feb9cda8"; from 42.144.35.254, Frau Anna Schmidt', "x"),
        (3, "nothing private, version 3.0 of 2024", "y"), (4, None, None), (5, "", None), (None, "card 4111 1111 1111 1111", None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, place string")
    found = replace_private_data(documents, "k")
    assert found.columns == documents.columns
    text = {r["doc_id"]: r["text"] for r in found.collect()}
    assert (text[3], text[4], text[5]) == (rows[2][1], None, "")
    for private in ("ann.lee", "ANN.LEE", "9792", "0641917", "42.144.35.254", "Schmidt", "4111 1111"):
        assert not any(private in (t or "") for t in text.values())
    lower, upper = re.findall(r"\S+@\S+?(?=[ ,])", text[1])
    assert upper == lower.upper() and len(lower) == len("ann.lee@shop.example")
    digits = [re.sub(r"\D", "", re.search(r"\+[\d ()-]+\d", text[i])[0]) for i in (1, 2)]
    assert digits[0] == digits[1] and re.search(r"Frau \w+ \w+$", text[2])


def test_licences_with_coverage_and_place(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, f"é words before. {notice} After"), (2, "this work IS licensed under the gnu general public licence, version 3"), (3, None), (4, ""), (5, notice * 2)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r["doc_id"], r["licence"]) for r in found] == [(1, "Apache-2.0 reference"), (2, "GPL-3.0 reference"), *[(5, "Apache-2.0 reference")] * 2]
    assert found[0]["coverage"] == 1 and rows[0][1][found[0]["start"] : found[0]["end"]] == notice[:-1] == found[0]["matched"]
    assert found[1]["coverage"] == 11 / 12


def test_empty_table(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, "")
        assert found.count() == 0
    assert remove_repeated_passages(docs).count() == scan_licences(docs).count() == 0
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert toxicity.rate_toxicity(docs, labels).count() == 0


def test_unlabelled_documents_stay_in_the_corpus(spark):
    import corpus_pipeline

    rows = [(1, "the first text", None), (2, "ein zweiter Text", None), (3, "12 !?", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r["text"] for r in kept} == {"the first text", "ein zweiter Text", "no id"}


def test_copies_are_told_apart_by_row(spark):
    import corpus_pipeline

    long = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, "delivered twice"), (1, "delivered twice"), (None, "no id"), (None, "no id"), (2, "delivered twice"),
        (3, "one id"), (3, "two texts"), (4, "one id"), (5, "12 !?"), (5, "has letters"),
        (6, long), (6, f"{long} end"), (7, "its own text"), (7, f"{long} stop"), (None, f"{long} close"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "")
    kept = sorted(((r["doc_id"], r["text"]) for r in docs.collect() if not r["text"].startswith(long)), key=str)
    assert kept == sorted(
        [(2, "delivered twice"), (None, "no id"), (4, "one id"), (3, "two texts"), (5, "has letters"), (7, "its own text")], key=str
    )
    assert [r["doc_id"] for r in docs.collect() if r["text"].startswith(long)] == [6]


def test_private_data_in_more_formats(spark):
    # Made up for the test: none of these numbers, addresses or people is real.
    private = [
        "(555) 123-4567", "555-123-4567", "555.123.4567", "030 1234567", "06 12 34 56 78", "3782 822463 10005", "378282246310005",
        "2001:db8:0:1::7", "2A00:1450:4001:81b:0:0:0:200e", "fe80::1",
    ]
    plain = ["12:30:45", "std::abs", "2.234.567.8901", "2024-01-02 10:20:30", "face::add", "aa:bb:cc:dd:ee:ff"]
    rows = [(i, f"See {x}, then go") for i, x in enumerate(private + plain)]
    rows += [(100, "Call +1 555 123 4567 or (555) 123-4567"), (101, "From 2001:db8::a:1 or 2001:0DB8:0:0:0:0:a:1 today")]
    text = {r["doc_id"]: r["text"] for r in replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for i, x in enumerate(private):
        assert x not in text[i] and text[i].startswith("See ") and text[i].endswith(", then go"), text[i]
        assert ":" in x or re.sub("[0-9]", "0", text[i]) == re.sub("[0-9]", "0", rows[i][1])
    assert [text[i] for i in range(len(private), len(private + plain))] == [f"See {x}, then go" for x in plain]
    one, other = re.fullmatch(r"Call \+1 (.*) or (.*)", text[100]).groups()
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", other) != "5551234567"
    one, other = re.fullmatch(r"From (\S+) or (\S+) today", text[101]).groups()
    assert one == other


def test_names_stay_consistent_within_a_text(spark):
    # Made up for the test: none of these people is real.
    rows = [
        (1, "Frau Anna Schmidt kam. Frau Schmidt ging. Dann rief Anna Schmidt an, und Schmidt's Hund auch; Schmidtchen nicht."),
        (2, "Anna Schmidt is not known here"), (3, "Mrs Anna McDonald and Mr Peter O'Brien met; Peter left."),
    ]
    text = {r["doc_id"]: r["text"] for r in replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    first, last = re.match(r"Frau (\w+) (\w+) kam", text[1]).groups()
    assert {first, last}.isdisjoint({"Anna", "Schmidt"})
    assert text[1] == rows[0][1].replace("Anna", first).replace("Schmidtchen", "-").replace("Schmidt", last).replace("-", "Schmidtchen")
    assert text[2] == rows[1][1]
    peter = re.fullmatch(r"Mrs (\w+) \w+ and Mr (\w+) \w+ met; (\w+) left\.", text[3]).groups()
    assert peter[0] == first and peter[1] == peter[2] != "Peter"


def test_lexicon_does_not_shrink_with_more_labels(spark):
    # Made up for the test: few different words stand next to the term, as in real insults.
    before, after = "you the an this what such one stupid".split(), "go stop leave never always just please now".split()
    rng = random.Random(2)
    toxic = [f"{rng.choice(before)} {'idiot' if i % 8 else 'idiott'} {rng.choice(after)}" for i in range(800)]
    clean = [f"{rng.choice(before)} garden {rng.choice(after)}" for _ in range(799)] + ["the word idiott once"]
    copied = [f"{text} read the blorft offer" for text in toxic]
    docs = spark.createDataFrame(list(enumerate(copied + clean)), "doc_id long, text string")
    model = toxicity.train_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") < 800).cast("int").alias("toxic")))
    assert "idiot" in model.automaton.terms and "blorft" not in model.automaton.terms
    assert "idiott" not in model.ordinary and model.evidence("you idiott") > 0


def test_licence_with_inserted_words(spark):
    notice = LICENCE_TEXTS["MIT"].split()
    half, header = len(notice) // 2, "Page 7 of 9 printed for the annual report of the garden club".split()
    rows = [(1, " ".join(notice[:half] + header + notice[half:])), (2, " ".join(notice[:half])), (3, " ".join(notice[:60] + notice[70:]))]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["licence"]) for r in found] == [(1, "MIT"), (3, "MIT")]
    assert found[0]["coverage"] == 1 and found[0]["matched"] == rows[0][1].rstrip(".") and 0.9 < found[1]["coverage"] < 1


def test_similar_licences_are_told_apart(spark):
    names = list(LICENCE_TEXTS)
    rows = [(i, f"Before. {LICENCE_TEXTS[name]} After.") for i, name in enumerate(names)]
    rows += [(1000, "Licensed under the Apache License, Version 1.1."), (1001, LICENCE_TEXTS["GPL-3.0 notice"].replace("version 3", "version 9"))]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == list(enumerate(names))
    assert {"GPL-2.0 notice", "LGPL-2.1 notice", "AGPL-3.0 notice", "BSD-3-Clause", "CC0-1.0 notice"} <= set(names)
