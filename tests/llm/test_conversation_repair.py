"""Conversation repair against trying out every way to edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from blotter.llm.conversation_repair import repair_conversations, repair_report

SPACE = " \t\n\v\f\r"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        body = (text or "").strip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        out.append(fault)
    return out


def every_way(turns):
    """The best (cost, edits, texts) over all edits with at most one inserted turn in each gap."""
    found, ways = faults(turns), []
    for i, (_, role, text) in enumerate(turns):
        end = 3 * (found[i] == "truncated")
        own = [(4, "D", [])]
        if found[i] not in ("blank", "duplicate"):
            own += [(end, "K", [(role, text)]), (3 + end, "R", [("user", text)]), (3 + end, "R", [("assistant", text)])]
        ways += [[(0, "", []), (3, "I", [("user", "")]), (3, "I", [("assistant", "")])], own]
    ways.append(ways[0] if turns else [(0, "", [])])
    best = None
    for way in itertools.product(*ways):
        left = [turn for _, _, added in way for turn in added]
        if re.fullmatch("(s?(ua)+)?", "".join((role or "-")[:1] for role, _ in left)):
            best = min(best or (99, "", []), (sum(w[0] for w in way), "".join(w[1] for w in way), left), key=lambda w: w[:2])
    return best


def step_by_step(turns):
    """The same for longer conversations: the best edits that lead to each state, turn after turn."""
    rules = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    insert = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def with_inserts(best):
        out = dict(best)
        for _ in range(2):
            for state, (cost, edits) in list(out.items()):
                out[insert[state]] = min(out.get(insert[state], (10**9, "")), (cost + 3, edits + "I"))
        return out

    for (_, role, _), fault in zip(turns, faults(turns)):
        new = {}
        for state, (cost, edits) in with_inserts(best).items():
            options = [(state, 4, "D")]
            if fault not in ("blank", "duplicate"):
                end = 3 * (fault == "truncated")
                options.append((insert[state], 3 + end, "R"))
                if (role or "-")[:1] in rules[state]:
                    options.append((rules[state][role[:1]], end, "K"))
            for to, more, edit in options:
                new[to] = min(new.get(to, (10**9, "")), (cost + more, edits + edit))
        best = new
    return min(way for state, way in with_inserts(best).items() if state in ("", "a"))


def made_up(seed, n, roles=("user", "assistant", "system", "user", "assistant", "tool", None)):
    pick = random.Random(seed)
    return [(i, pick.choice(roles), pick.choice([f"t{i}.", f"t{i}?\n", f"é{i}", "Yes.", " ", None, "", f"x{i}!"])) for i in range(n)]


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def reports(spark, talks):
    rows = [(key, *turn) for key, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([(*r, "kept", 1) for r in rows], "conv_id string, turn bigint, role string, text string, Fault string, step int")
    return {r.conv_id: r for r in repair_report(repair_conversations(frame)).collect()}


def test_short_conversations(spark, small_batches):
    talks = {str(seed): made_up(seed, seed % 5) for seed in range(100)} | {None: made_up(100, 4)}
    got = reports(spark, talks)
    assert got.keys() == {key for key, turns in talks.items() if turns}
    for key, row in got.items():
        cost, audit, left = every_way(talks[key])
        text = "\n".join(f"{role}:{text}" for role, text in left)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), talks[key]
        found, initials = faults(talks[key]), [(role or "-")[0] for _, role, _ in talks[key]]
        assert [row.blank, row.duplicate, row.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)) and row.gaps == 0


def test_conversations_over_many_chunks(spark, small_batches):
    # Conversations of one role keep the costs of their end in mind from the last turn to the first.
    talks = {str(seed): made_up(seed, 300) for seed in range(3)} | {
        "same": [(i, "system", f"{i}.") for i in range(201)], "tool": [(i, "tool", f"{i}") for i in range(200)],
        "blank": [(i, "user", " ") for i in range(60)], "turns": [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(99)]}
    got = reports(spark, talks)
    assert {key: (row.cost, row.audit) for key, row in got.items()} == {key: step_by_step(turns) for key, turns in talks.items()}


def test_turns_without_number_and_repeated_turns(spark):
    talks = {"a": [(5, "user", "Hi."), (5, "user", "Hi."), (None, "system", "Be kind."), (9, "assistant", "Hello.")], "b": [(None, "user", "x.")]}
    got = reports(spark, talks)
    assert (got["a"].audit, got["a"].gaps, got["a"].duplicate) == ("KKDK", 3, 1)
    assert (got["b"].audit, got["b"].gaps, got["b"].cost) == ("KI", 0, 3)


def test_no_conversations(spark):
    assert reports(spark, {}) == {}
