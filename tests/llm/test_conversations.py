import hashlib
import random
from collections import defaultdict

import pytest

from pricewatch.llm import conversation_repair
from pricewatch.llm.conversation_repair import repair_reports, repaired_turns

SPACE = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, piece int, enter string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Every way is tried turn by turn; whole edit texts are compared."""
    ways, seen = {"": (0, "", ())}, set()
    counts = defaultdict(int)

    def inserted(ways):
        for _ in range(3):
            for state, (cost, audit, new) in list(ways.items()):
                role = "assistant" if state == "u" else "user"
                way = (cost + 3, audit + "I", new + (role + ":",))
                ways[role[0]] = min(ways.get(role[0], way), way)
        return ways

    for role, text in turns:
        fault = ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                 else "truncated" if text.strip(SPACE)[-1] not in ".!?" else "fine")
        counts[fault] += 1
        seen.add((role, text))
        reached = {}
        for state, (cost, audit, new) in inserted(ways).items():
            options = [(state, cost + 4, audit + "D", new)]
            if fault in ("truncated", "fine"):
                extra = 3 * (fault == "truncated")
                if (state, role[:1]) in AFTER:
                    options.append((role[0], cost + extra, audit + "K", new + (f"{role}:{text}",)))
                due = "assistant" if state == "u" else "user"
                options.append((due[0], cost + 3 + extra, audit + "R", new + (f"{due}:{text}",)))
            for end, *way in options:
                reached[end] = min(reached.get(end, tuple(way)), tuple(way))
        ways = reached
    ways = inserted(ways)
    cost, audit, new = min(ways[s] for s in ("", "a") if s in ways)
    return counts, cost, audit, new


def expected(rows):
    held = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            held[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    found = []
    for conv_id, turns in held.items():
        turns.sort()
        counts, cost, audit, new = cheapest([t[2:] for t in turns])
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
        found.append((conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"],
                      sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
                      hashlib.sha256("\n".join(new).encode()).hexdigest()))
    return sorted(found)


@pytest.fixture(scope="module")
def chats():
    """Made-up chat turns with every fault, nulls, ties and repeated rows."""
    draw = random.Random(5)
    texts = ["Hello.", "Why?", "no end", " \n", "", None, "Sure!  ", "a ", "long " * 300 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = [(conv, draw.choice([None, *range(7)]), draw.choice(roles), draw.choice(texts), 1, "x")
            for conv in range(150) for _ in range(draw.randrange(1, 11))]
    rows += [(200, t, "user" if t % 3 else "assistant", f"turn {t % 40}" + "." * (t % 5 > 0), 1, "x") for t in range(300)]
    return rows + [(None, 1, "user", "Hello.", 1, "x")] + rows[:9]


def test_repairs_equal_trying_every_way(spark, chats):
    got = repair_reports(spark.createDataFrame(chats, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == expected(chats)


def test_pieces_of_long_conversations_are_repaired_alike(spark, chats, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", 3)
    df = spark.createDataFrame(chats, SCHEMA).repartition(3)
    assert sorted(map(tuple, repair_reports(df).collect())) == expected(chats)
    lines = defaultdict(list)
    for r in sorted(repaired_turns(df).collect()):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    wanted = {r[0]: r[-1] for r in expected(chats)}
    assert all(hashlib.sha256("\n".join(held).encode()).hexdigest() == wanted[conv] for conv, held in lines.items())


def test_no_conversations(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0
