"""Conversation repair against a search over edit lists; the dialogues are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from cardwatch.llm.conversation_repair import repair_conversations, repaired_turns

SPACES = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}
ROLES = {"u": "user", "a": "assistant"}


def fault_of(role, text, seen):
    end = text.strip(SPACES)[-1:]
    return "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""


def cheapest(rows):
    """(cost, edits, text) by keeping the least cost and edit list for each ending, insertions one by one."""

    def keep(best, ending, path):
        if ending not in best or path < best[ending]:
            best[ending] = path

    def with_insertions(best):
        grown = dict(best)
        for _ in range(2):
            for ending, (cost, edits, out) in list(grown.items()):
                after = FOLLOWS[ending]
                keep(grown, after, (cost + 3, edits + "I", (*out, f"{ROLES[after]}:")))
        return grown

    best, seen = {"": (0, "", ())}, set()
    for role, text in rows:
        fault = fault_of(role, text, seen)
        seen.add((role, text))
        following = {}
        # An insertion before this turn belongs to it, so lists that end alike stay comparable.
        for ending, (cost, edits, out) in with_insertions(best).items():
            keep(following, ending, (cost + 4, edits + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            more = 3 if fault else 0
            after = FOLLOWS[ending]
            if role[:1] == after or (role[:1] == "s" and not ending):
                keep(following, role[:1], (cost + more, edits + "K", (*out, f"{role}:{text}")))
            keep(following, after, (cost + more + 3, edits + "R", (*out, f"{ROLES[after]}:{text}")))
        best = following
    cost, edits, out = min(path for ending, path in with_insertions(best).items() if ending in ("", "a"))
    return cost, edits, "\n".join(out)


def dialogue(rng, length):
    texts = ["Hello.", "Fine!", "cut off", " ", "", "Why?", "More\n", "é."]
    return [
        (rng.choice(["user", "user", "assistant", "system", "tool"]), rng.choice(texts) + (f" {rng.randint(0, 99)}." if rng.random() < 0.7 else ""))
        for _ in range(length)
    ]


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(5)
    talks = {i: dialogue(rng, rng.randint(1, 9)) for i in range(300)}
    talks |= {1000 + i: dialogue(rng, rng.randint(60, 400)) for i in range(12)}  # longer than a block
    talks[2000] = [("user", f"{i}.") for i in range(201)]  # many repairs that cost the same
    turns = spark.createDataFrame(
        [(c, t, role, text) for c, rows in talks.items() for t, (role, text) in enumerate(rows)],
        "conv_id long, turn long, role string, text string",
    ).repartition(5)
    repairs = repair_conversations(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    assert set(found) == set(talks)
    texts = {}
    for r in repaired_turns(turns, repairs).collect():
        texts.setdefault(r.conv_id, {})[r.turn] = f"{r.role}:{r.text}"
    for conv_id, rows in talks.items():
        cost, edits, text = cheapest(rows)
        r = found[conv_id]
        assert (r.cost, r.audit) == (cost, edits)
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(text for _, text in sorted(texts.get(conv_id, {}).items())) == text


def test_faults_are_counted_once_a_turn(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi"), (1, 3, "user", "Hi"), (1, 7, "assistant", "Yes."), (2, None, "user", "Alone.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as audit", "1 as fault")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (3, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (4 + 3 + 4, "DKDK")
    assert (found[2].gaps, found[2].audit) == (0, "KI")
    assert repair_conversations(turns.limit(0)).count() == 0
