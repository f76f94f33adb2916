"""Repair of conversations, compared with an exhaustive search for the cheapest
edits.  All turns are made up for the tests."""

import random

from tidemark.llm.conversation_repair import repair, repair_conversations, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Best cost and edits for every state after each turn, without bounds:
    up to two insertions in a row can ever pay off, a few more are tried."""
    def inserted(states):
        for _ in range(4):
            for last, (cost, edits) in list(states.items()):
                for role in FOLLOWS[last].replace("s", ""):
                    states[role] = min(states.get(role, (cost + 9, "")), (cost + 2, edits + "I"))
        return states

    states = inserted({"": (0, "")})
    for role, fault in zip(roles, faults):
        after = {}
        for last, (cost, edits) in states.items():
            ways = [(last, cost + 3, "D")]
            if fault not in "bd":
                extra = fault == "t"
                ways += [(new, cost + extra + 2 * (new != role), "K" if new == role else "R") for new in FOLLOWS[last] if new == role or new != "s"]
            for new, total, letter in ways:
                after[new] = min(after.get(new, (1 << 30, "")), (total, edits + letter))
        states = inserted(after)
    return min(states[end] for end in ("", "a") if end in states)


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(8)
    for trial in range(400):
        n = rng.randint(0, 9) if trial % 20 else rng.randint(30, 90)
        roles = "".join(rng.choices("uas?", [5, 5, 1, 1], k=n)) if trial % 3 else ("s" * (trial % 2) + "ua" * n)[:n]
        faults = "".join(rng.choices("-bdt", [8, 1, 1, 1], k=n))
        assert repair(roles, faults) == cheapest(roles, faults), (roles, faults)


def test_repaired_turns_follow_the_grammar():
    rng = random.Random(9)
    for _ in range(100):
        roles = "".join(rng.choices("uas?", k=rng.randint(0, 8)))
        made = repaired_turns(roles, repair(roles, "-" * len(roles))[1])
        written = "".join(role[0] if role else roles[place] for place, role in made)
        turns = written.removeprefix("s")
        assert turns == "ua" * (len(turns) // 2) and (turns or not written)


def test_conversations_with_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 2, "user", "Two."), (2, 3, "assistant", "cut off"),
        (3, 0, "assistant", "Same."), (3, 0, "assistant", "Same."), (3, 9_000, "user", " \n"), (3, 9_001, "assistant", "Same."),
        (4, None, None, None), (None, None, "user", "No id."), (None, 5, None, "No role."),
    ]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id bigint, turn bigint, role string, text string, place string").repartition(3)
    reports, repaired = repair_conversations(turns)
    found = {row.conv_id: tuple(row)[1:] for row in reports.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 0, 1, 1, 3, "KIKK"),
        3: (9_002 - 3, 1, 2, 0, 1, 11, "IKDDD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 1, 2, "KR"),
    }
    texts: dict = {}
    for row in sorted(repaired.collect(), key=lambda row: row.turn):
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    assert texts == {
        1: [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")],
        2: [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "cut off")],
        3: [("user", ""), ("assistant", "Same.")],
        None: [("user", "No id."), ("assistant", "No role.")],
    }
    reports, repaired = repair_conversations(turns.limit(0))
    assert reports.count() == repaired.count() == 0
