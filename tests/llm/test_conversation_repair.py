"""Conversation repair against an exhaustive search.  The chat turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from tallyspark.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns


def best_repair(codes):
    """The least (cost, letters) over all edits, tried in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, roles = heapq.heappop(heap)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return letters
        state = (at, roles[-1:])
        if (state, letters) in done:
            continue
        done.add((state, letters))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, letters + "I", at, roles + role))
        if at < len(codes):
            code = codes[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, roles))
            if code not in "bd":
                broken = 5 if code.isupper() else 0
                heapq.heappush(heap, (cost + broken, letters + "K", at + 1, roles + code.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + broken, letters + "R", at + 1, roles + role))
        heap = [entry for entry in heap if re.fullmatch("(s?(ua)*u?)?", entry[3])]
        heapq.heapify(heap)


@pytest.mark.parametrize("length", range(4))
def test_edits_of_every_short_conversation(length):
    for codes in itertools.product("suaxbSUA", repeat=length):
        assert cheapest_edits("".join(codes)) == best_repair(codes), codes


def test_edits_of_longer_conversations():
    rng = random.Random(5)
    for _ in range(60):
        codes = "".join(rng.choice("suauauaUAbdx") for _ in range(rng.randrange(5, 8)))
        assert cheapest_edits(codes) == best_repair(codes), codes


def _cost(codes, letters):
    at, cost = 0, 0
    for letter in letters:
        cost += {"K": 0, "R": 1, "D": 2, "I": 5}[letter]
        if letter != "I":
            cost += 5 if letter != "D" and codes[at].isupper() else 0
            at += 1
    return cost


def test_a_long_conversation_costs_no_more_than_any_cut_of_it():
    rng = random.Random(8)
    codes = "".join(rng.choice("uaUAbsx") for _ in range(3000))
    whole = _cost(codes, cheapest_edits(codes))
    for cut in (8, 1000, 1777):
        assert whole <= _cost(codes[:cut], cheapest_edits(codes[:cut])) + _cost(codes[cut:], cheapest_edits(codes[cut:])) + 10


SCHEMA = "place string, conv_id long, turn long, role string, text string, code string"


def test_repairs_a_conversation(spark):
    rows = [("x", 1, 4, "user", "And now?", "c"), ("x", 1, 0, "user", "Hello.", "c"), ("x", 1, 1, "user", "Hello.", "c"),
            ("x", 1, 2, "assistant", "Good day. I", "c"), ("x", 1, 3, "user", " \n", "c"), ("x", 1, 6, "critic", "Now we rest. ", "c")]
    found = repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.place, r.edit, r.fault, r.turn, r.role) for r in found] == [
        (0, "D", None, 0, None), (1, "D", "duplicate", 1, None), (2, "D", "truncated", 2, None), (3, "D", "blank", 3, None),
        (4, "K", None, 4, "user"), (5, "R", None, 6, "assistant")]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert report.asDict() == dict(
        conv_id=1, gaps=1, blank=1, duplicate=1, truncated=1, illegal=3, cost=9, audit="DDDDKR",
        repaired_sha256=hashlib.sha256(b"user:And now?\nassistant:Now we rest. ").hexdigest())


def test_odd_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, None, None), (None, 7, None, "user", "a.", None), (None, 7, None, "user", "a.", None),
            (None, 8, 2, "", "b.", None), (None, 8, 2, "user", "y" * 3_000_000 + ".", None)]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[None].blank, found[None].audit) == (1, "D")
    assert (found[7].duplicate, found[7].gaps, found[7].audit, found[7].cost) == (1, 0, "DD", 4)
    assert (found[8].illegal, found[8].gaps, found[8].audit) == (1, 0, "RR")


def test_many_conversations_keep_apart(spark):
    rows = [("x", i, t, ["user", "assistant"][t % 2], f"turn {t} of {i}.", "c") for i in range(3000) for t in range(4)]
    found = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).where("audit = 'KKKK' AND cost = 0 AND gaps = 0")
    assert found.count() == 3000
