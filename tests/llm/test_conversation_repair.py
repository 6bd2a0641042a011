"""Conversation repair against trying every edit; all conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from clickmart.llm import conversation_repair
from clickmart.llm.conversation_repair import conversation_digests, conversation_repairs, repaired_turns, solve, text_of

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost int"
SOUND = re.compile(r"(s?(ua)+)?")


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(" \t-\r") if text else ""
        blank = not re.search("[^\x20\x09-\x0d]", text)
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _by_trial(turns):
    """Cheapest cost, audit and lines of a short conversation, from all edits with up to two insertions in a place."""
    best = (10**9,)
    choices = [[(edit, role) for edit, role in [("K", role), ("R", "user"), ("R", "assistant"), ("D", None)]] for role, _ in turns]
    insertions = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    faults = _faults(turns)
    for edits in itertools.product(*choices):
        if any(fault in ("blank", "duplicate") and edit != "D" for fault, (edit, _) in zip(faults, edits)):
            continue
        cost = sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (f == "truncated" and e != "D") for f, (e, _) in zip(faults, edits))
        for inserted in itertools.product(insertions, repeat=len(turns) + 1):
            total = cost + 5 * sum(map(len, inserted))
            if total > best[0]:
                continue
            audit, lines = "I" * len(inserted[0]), [(r, "") for r in inserted[0]]
            for (edit, role), (_, text), more in zip(edits, turns, inserted[1:]):
                audit += edit + "I" * len(more)
                lines += [(role, text)] * (edit != "D") + [(r, "") for r in more]
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in lines)):
                best = min(best, (total, audit, lines))
    return best


def _conversations():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "Yes."]
    made = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for i in range(120)}
    return made | {200: [("user", "Hi."), ("assistant", "Hello.")], 201: [("system", "Be kind.")], 202: [("user", "x.")] * 4}


@pytest.mark.parametrize("segment_turns", [conversation_repair.SEGMENT_TURNS, 1])
def test_equals_trying_every_edit(spark, segment_turns):
    made = _conversations()
    rows = [(i, 2 * n, role if role != " " else None, text if text != " \n" else None, "x", 1) for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = conversation_repairs(turns, segment_turns).cache()
    found = {r["conv_id"]: r for r in repairs.collect()}
    lines = {}
    for r in repaired_turns(turns, repairs).collect():
        lines.setdefault(r["conv_id"], {})[r["place"]] = (r["role"], r["text"])
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_digests(repaired_turns(turns, repairs)).collect()}
    assert sorted(found) == sorted(made)
    for i, turns in made.items():
        turns = [(role, " " if text == " \n" else text) for role, text in turns]
        cost, audit, expected = _by_trial(turns)
        assert (found[i]["cost"], found[i]["audit"]) == (cost, audit), turns
        assert [lines.get(i, {})[n] for n in range(len(expected))] == expected and len(lines.get(i, {})) == len(expected)
        assert digests.get(i) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in expected).encode()).hexdigest() if expected else None)
        faults = _faults(turns)
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = ["".join(role[:1] for role, _ in pair) for pair in zip(turns, turns[1:])]
        assert found[i]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert found[i]["gaps"] == len(turns) - 1


def test_turns_without_number_and_equal_numbers(spark):
    rows = [(1, None, "system", "Be kind."), (1, 7, "user", "Hi."), (1, 7, "user", "Hi."), (1, 9, "assistant", "Hello."), (2, None, "user", "Hi.")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = {r["conv_id"]: (r["gaps"], r["duplicate"], r["illegal"], r["cost"], r["audit"]) for r in conversation_repairs(turns).collect()}
    assert found == {1: (1, 1, 1, 2, "KKDK"), 2: (0, 0, 0, 2, "D")}
    assert conversation_repairs(turns.where("false")).collect() == []


def test_long_conversations_are_compressed():
    rng = random.Random(2)
    long = "".join(rng.choice(["ua", "ua", "uu", "aX", "U"]) for _ in range(3000))
    whole, parts = solve([long, "ua"])[long], solve([long[:1500], long[1500:]])
    joined = conversation_repair.then(parts[long[:1500]], parts[long[1500:]])
    assert [[e and (e[0], text_of(e[1])) for e in row] for row in whole] == [[e and (e[0], text_of(e[1])) for e in row] for row in joined]
