"""Conversation repair against a search of all repairs, one conversation at a time. All turns here are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from roomsense.llm.conversation_repair import SharedEndings, repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, audit and result by a search in the order of cost and audit over all edits."""
    marked, full = list(zip(turns, faults(turns))), {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(marked) and SOUND.fullmatch(roles):
            return cost, audit, out
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        ways = [(3, "I", at, r, (full[r], "")) for r in "ua"]
        if at < len(marked):
            (role, text), fault = marked[at]
            ways.append((4, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways.append((more, "K", at + 1, role[:1] or " ", (role, text)))
                ways += [(3 + more, "R", at + 1, r, (full[r], text)) for r in "ua"]
        for price, edit, after, r, turn in ways:
            now = roles + r
            if SOUND.fullmatch(now) or SOUND.fullmatch(now + "a") or SOUND.fullmatch(now + "ua"):
                heapq.heappush(heap, (cost + price, audit + edit, after, now, (*out, turn) if turn else out))


def expected(rows):
    found, out = defaultdict(list), {}
    for conv, turn, role, text in rows:
        found[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in found.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        pairs = [t[1:] for t in turns]
        marks, numbers = faults(pairs), {t[0] for t in turns} - {None}
        cost, audit, repaired = cheapest(pairs)
        wrong = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        out[conv] = (conv, gaps, *[marks.count(m) for m in ("blank", "duplicate", "truncated")], wrong, cost, audit, digest)
    return out


def test_random_conversations(spark):
    rng, rows = random.Random(7), []
    for conv in range(600):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hello.", "Why?", "no end", "\t ", "", None, f"Fine {turn}!\n", f"cut {turn}"])
            rows.append((conv, None if turn == 0 and conv % 9 == 0 else 2 * turn + conv % 2 * (turn > 3), role, text))
    turns = spark.createDataFrame([(*r, "x") for r in rng.sample(rows, len(rows))], "conv_id long, turn long, role string, text string, audit string")
    assert {r.conv_id: tuple(r) for r in repair_report(turns).collect()} == expected(rows)


def test_odd_rows(spark):
    rows = [(1, 1, "user", "Same."), (1, 1, "user", "Same."), (1, None, "system", "Be kind."), (2, 5, None, None), (None, 1, "user", "Lost.")]
    rows += [(3, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 3001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(turns)
    assert {r.conv_id: r.audit for r in report.collect()} == {1: "KKDI", 2: "D", 3: "K" * 3000}
    found = defaultdict(list)
    for r in repaired.collect():
        found[r.conv_id].append((r.position, r.edit, r.role, r.text))
    assert found.keys() == {1, 3} and len(found[3]) == 3000
    assert sorted(found[1]) == [(0, "keep", "system", "Be kind."), (1, "keep", "user", "Same."), (2, "insert", "assistant", "")]
    assert repair_report(turns.limit(0)).count() == 0


def test_endings_are_worked_out_once():
    automaton = SharedEndings()
    first = automaton.repair("auaus")
    nodes = list(map(id, automaton.places))
    automaton.repair("auaua")
    assert list(map(id, automaton.places))[:5] == nodes[:5]
    assert automaton.repair("auaus") == first == (0, "KKKKK")
