"""Conversation repair against a search of all edits.  The chat turns here are made up for the test."""

import heapq
import itertools
import random
import re
from hashlib import md5, sha256

from marginalia.llm.conversations import SuffixAutomaton, diagnose, repair_report, repaired_turns

GRAMMAR = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, script string"


def cheapest(turns):
    """Cost, audit and repaired turns by Dijkstra's search over edit prefixes; ``turns`` hold role, text and fault."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, at, made = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in made)
        if at == len(turns) and GRAMMAR.fullmatch(initials):
            return cost, audit, made
        if not any(GRAMMAR.fullmatch(initials + rest) for rest in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            if audit.count("I") < len(turns) + 2:
                heapq.heappush(queue, (cost + 3, audit + "I", at, (*made, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, (*made, (other, text))))
    raise AssertionError


def expected(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, *_ in rows),
                  key=lambda x: (*x[:3], md5(x[3].encode()).hexdigest()))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen else
                 "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, made = cheapest(turns)
    digest = sha256("\n".join(f"{r}:{x}" for r, x in made).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, audit, digest


def random_rows(rng, conversations):
    texts = ["Hello there.", "Why?", "It stops here and", "", " \n", None, "Fine!\n", "Grüße ", "Again."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "unknown"]
    return [(conv, rng.choice([None, *range(8)]) if rng.random() < 0.2 else turn, rng.choice(roles), rng.choice(texts), "other")
            for conv in range(conversations) for turn in range(rng.randrange(1, 7))]


def test_repairs_equal_those_of_a_full_search(spark):
    rows = random_rows(random.Random(5), 150)
    got = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, turns in itertools.groupby(rows, key=lambda r: r[0]):
        assert got[conv] == expected(list(turns)), conv


def test_repaired_turns_are_sound_and_whole(spark):
    rows = [(1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hi.", ""), (1, 2, "user", "Are you there?", ""),
            (2, 5, "assistant", "Yes.", "")]
    given = spark.createDataFrame(rows, SCHEMA)
    found = diagnose(given)
    assert {r.conv_id: (r.cost, r.audit) for r in found.collect()} == {1: (3, "KKR"), 2: (3, "IK")}
    turns = repaired_turns(given, found).collect()
    assert [tuple(t)[1:] for t in turns if t.conv_id == 1] == [
        ("system", "Be brief."), ("user", "Hi."), ("assistant", "Are you there?")]
    assert [tuple(t)[1:] for t in turns if t.conv_id == 2] == [("user", ""), ("assistant", "Yes.")]


def test_conversations_that_end_alike_share_nodes():
    automaton, made = SuffixAutomaton(), []
    node = automaton._node
    automaton._node = lambda letter: made.append(letter) or node(letter)
    for signature in sorted(s[::-1] for s in ("suaua", "uaua", "xuaua", "ua")):
        automaton.script(signature)
    assert len(made) == 6


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(20000)]
    (one,) = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert one.cost == 0 and one.audit == "K" * 20000
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
