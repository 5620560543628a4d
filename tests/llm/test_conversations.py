"""Repairing conversations, against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

from tabloom.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, audit, repaired lines) of one conversation by Dijkstra's algorithm over (turns read, last speaker)."""
    seen, open_ways = set(), [(0, "", 0, "", ())]
    while open_ways:
        cost, audit, i, last, lines = heapq.heappop(open_ways)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, lines
        if (i, last) in seen:
            continue
        seen.add((i, last))
        new = [(w[0], w) for w in ("user", "assistant") if w[0] in FOLLOWS[last]]
        for initial, who in new:
            heapq.heappush(open_ways, (cost + 3, audit + "I", i, initial, (*lines, f"{who}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(open_ways, (cost + 4, audit + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                for initial, who in new:
                    heapq.heappush(open_ways, (cost + 3 + more, audit + "R", i + 1, initial, (*lines, f"{who}:{text}")))
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(open_ways, (cost + more, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows if r[0] is not None}:
        turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        judged = []
        for i, (_, role, text) in enumerate(turns):
            bare = text.strip(" \t\n\x0b\f\r")
            before = any(t[1:] == (role, text) for t in turns[:i])
            judged.append((role, text, "blank" if not bare else "duplicate" if before else None if bare[-1] in ".!?" else "truncated"))
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        many = [sum(f == fault for _, _, f in judged) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, lines = cheapest(judged)
        out[conv] = (gaps, *many, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def repaired(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, at string")
    report, turns = conversations.repair(table)
    checks = {r.conv_id: r.sha256 for r in conversations.digests(turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*r[1:], checks.get(r.conv_id, nothing)) for r in report.collect()}


def test_every_conversation_gets_the_cheapest_edits(spark):
    pick = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "Good.\n", "é?", "a.b"]
    rows = [(c, pick.choice([None, *range(7)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"Turn {pick.randrange(99)}.") for c in range(150) for _ in range(pick.randrange(1, 9))]
    rows += [(None, 1, "user", "Lost."), (900, 0, "user", ""), (901, 4, "system", "Be kind.")]
    assert repaired(spark, rows) == expected(rows)


def test_a_conversation_of_many_blocks(spark):
    pick = random.Random(6)
    rows = [(1, t, pick.choice(["user", "assistant"]) if t % 9 == 0 else ("user", "assistant")[t % 2], f"Turn {t}" + "." * (t % 11 > 0)) for t in range(1500)]
    rows += [(2, None, "user", "Same.")] * 700
    assert repaired(spark, rows) == expected(rows)


def test_no_conversations(spark):
    assert repaired(spark, []) == {}
