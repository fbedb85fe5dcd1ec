"""Repair of conversations against a search of all cheapest edits. All turns are made up."""

import hashlib
import heapq
import random

import pytest

from lakeshore.llm import turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns, faults):
    """The cost, letters and result of the first of the cheapest repairs, by Dijkstra's search."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, made = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, made
        if (at, last) in done:
            continue
        done.add((at, last))
        given = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        for role in given:
            heapq.heappush(heap, (cost + 2, edits + "I", at, role[0], (*made, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, made))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], (*made, turns[at])))
                for new in given:
                    heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, new[0], (*made, (new, text))))


def faults_of(turns):
    found = []
    for i, (role, text) in enumerate(turns):
        said = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in turns[:i] else None if said[-1] in ".!?" else "truncated")
    return found


def conversations():
    pick = random.Random(4)
    made = {1: [], 2: [("user", "Hi."), ("user", "Hi.")], 3: [("assistant", "a b.")], None: [("system", "Be kind."), ("tool", "x")], 5: [("", "?")]}
    for conv in range(10, 60):
        made[conv] = [
            (pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]), pick.choice(["Yes.", "No", " ", "", f"{i}!", f"{i}"]))
            for i in range(pick.randrange(1, 40))
        ]
    return made


@pytest.mark.parametrize("stretch", [turn_repair.STRETCH, 4])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch):
    """With short stretches, most conversations are put together from several."""
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    made = conversations()
    rows = [(conv, i, role, text, 0, "x") for conv, turns in made.items() for i, (role, text) in enumerate(turns)]
    ordered = turn_repair.order_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place int, first string"))
    examined = turn_repair.examine(ordered)
    stretches = turn_repair.plan_repairs(examined)
    found = {r.conv_id: r for r in turn_repair.summarize(examined, stretches).collect()}
    digests = dict(turn_repair.digests(turn_repair.repaired_turns(ordered, stretches)).collect())
    assert found.keys() == {conv for conv, turns in made.items() if turns}
    for conv, row in found.items():
        turns, faults = made[conv], faults_of(made[conv])
        cost, edits, result = cheapest(turns, faults)
        assert (row.cost, row.audit) == (cost, edits), turns
        assert (row.gaps, row.blank, row.duplicate, row.truncated) == (0, *map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        lines = "\n".join(f"{role}:{text}" for role, text in result)
        assert digests.get(conv) == (hashlib.sha256(lines.encode()).hexdigest() if result else None)


def test_nulls_and_gaps(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 7, "assistant", "Hello."), (1, 7, "assistant", "Hello.")]
    examined = turn_repair.examine(turn_repair.order_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    row = turn_repair.summarize(examined, turn_repair.plan_repairs(examined)).first()
    assert (row.gaps, row.blank, row.duplicate, row.audit) == (3, 1, 1, "DKKD")


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    examined = turn_repair.examine(turn_repair.order_turns(none))
    stretches = turn_repair.plan_repairs(examined)
    assert turn_repair.summarize(examined, stretches).collect() == []
    assert turn_repair.repaired_turns(turn_repair.order_turns(none), stretches).collect() == []
