"""Repairs of conversations against a search through all edits, cheapest first."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

from ridelake.llm import turn_repair
from ridelake.llm.turn_repair import cheapest_repairs, plan_repairs, repair_turns, transcript_digests

ROLES = {0: "t", 1: "s", 2: "u", 3: "a"}


def search(symbols: bytes) -> tuple[int, str]:
    """Price and letters of the best repair."""
    heap, best = [(0, "", 0, "")], {}
    while heap:
        cost, edits, i, roles = heappop(heap)
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if best.setdefault((i, roles[-1:]), (cost, edits)) < (cost, edits):
            continue
        steps = [(2, "I", i, r) for r in "ua"]
        if i < len(symbols):
            role, fault = divmod(symbols[i], 4)
            steps.append((3, "D", i + 1, ""))
            if fault in (0, 3):
                extra = fault // 3
                steps += [(2 + extra, "R", i + 1, r) for r in "ua"] + [(extra, "K", i + 1, ROLES[role])]
        for price, edit, at, role in steps:
            if edit == "D" or re.fullmatch("s?(ua)*u?", roles + role):
                heappush(heap, (cost + price, edits + edit, at, roles + role))
    raise AssertionError("no repair")


def test_repairs_equal_those_of_a_full_search():
    rng = random.Random(1)
    conversations = [b""]
    for _ in range(1500):
        common = rng.choices(range(16), k=rng.randint(1, 5)) + [8, 12]
        conversations.append(bytes(rng.choices(common, k=rng.randrange(10))))
    assert cheapest_repairs(conversations) == [search(c) for c in conversations]


def test_long_conversations_are_cut_without_a_change(monkeypatch):
    rng = random.Random(2)
    conversations = [bytes(rng.choices([8, 12, 12, 8, 0, 11, 9], k=300)) for _ in range(20)]
    whole = cheapest_repairs(conversations)
    monkeypatch.setattr(turn_repair, "TURNS_AT_ONCE", 37)
    assert cheapest_repairs(conversations) == whole
    assert cheapest_repairs([bytes(100_001)])[0][0] == 200_003


# Made-up chat turns.
TURNS = [
    (1, 0, "user", "Hello."),
    (1, 2, "assistant", "Hi"),
    (1, 3, "user", "Hello."),
    (1, 5, "user", " \n"),
    (1, 6, "assistant", "Bye!"),
    (2, None, None, None),
    (2, 4, "tool", "Done. "),
    (None, 1, "system", "Be kind."),
    (3, 1, "user", "Same."),
    (3, 1, "user", "Same."),
    (3, 2, "assistant", "Same"),
]
COLUMNS = "conv_id int, turn long, role string, text string"


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], COLUMNS + ", edits int")
    plans = plan_repairs(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 1, 1, 1, 1, 9, "KDDDK"),
        2: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 3, "D"),
        3: (0, 0, 1, 1, 1, 4, "KDK"),
    }
    repaired = sorted(tuple(r) for r in repair_turns(turns, plans).collect())
    assert repaired == [
        (1, 0, "user", "Hello."),
        (1, 1, "assistant", "Bye!"),
        (3, 0, "user", "Same."),
        (3, 1, "assistant", "Same"),
    ]
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(turns, plans).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hello.\nassistant:Bye!").hexdigest() and len(digests) == 2


def test_inserted_and_renamed_turns(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Go on."), (1, 1, "user", "So?"), (1, 2, "user", "Yes.")], COLUMNS)
    repaired = sorted(tuple(r) for r in repair_turns(turns, plan_repairs(turns)).collect())
    assert [r[2:] for r in repaired] == [("system", "Go on."), ("user", "So?"), ("assistant", "Yes.")]
    alone = turns.where("turn != 2")
    repaired = sorted(tuple(r) for r in repair_turns(alone, plan_repairs(alone)).collect())
    assert [r[2:] for r in repaired] == [("system", "Go on."), ("user", "So?"), ("assistant", "")]


def test_no_turns(spark):
    turns = spark.createDataFrame([], COLUMNS)
    plans = plan_repairs(turns)
    assert plans.collect() == repair_turns(turns, plans).collect() == transcript_digests(turns, plans).collect() == []
