"""Repair the structure of conversations with the fewest changes.

A repaired conversation is empty, or an optional system turn and then user and assistant
turns by turns, ending with the assistant. Four states say how far it is: nothing yet,
after the system, after a user, after an assistant. Each turn is kept, given another role
or deleted, and empty turns can be inserted; the cheapest edits are looked for.

The edits are found by Hirschberg's divide and conquer: cost vectors over the four states
run forward from the start and backward from the end and meet in the middle, where the
cheapest crossing is chosen, and so on in both halves. Forward vectors also know the order
of the edits that lead to each state, so ties are settled there and no edits are stored.

Long conversations are cut into pieces of bounded size. What a piece costs from each state
to each other has the same form as what one turn costs, so the same search runs over the
pieces first and then, in parallel, inside each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.llm.documents import map_rows
from pricewatch.sources.workdir import new_work_dir

STATES = range(4)
START, SYSTEM, USER, ASSISTANT = STATES
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\f\r"
PIECE_TURNS, PIECE_CHARS = 1 << 16, 1 << 24
ORDER = ["conv_id", "turn", "role", "opening", "hash", "row"]
PIECES = "conv_id long, piece long, turns array<struct<turn: long, role: string, text: string>>"


class Moves(tuple):
    """``moves[a][b]``: cost and order of getting from state ``a`` to ``b`` over a turn or a piece, or None."""

    __hash__ = object.__hash__
    __eq__ = object.__eq__


def following(state: int) -> int:
    """The state after a user or assistant turn, whichever is due."""
    return ASSISTANT if state == USER else USER


def turn_moves(initial: str, fault: str) -> Moves:
    """The cheapest edits from each state to each for a turn with this role and fault; ties go to the least text."""
    found = []
    for start in STATES:
        best: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(4):
            options = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                options.append((following(state), REROLE + extra, "R"))
                if initial == ("a" if state == USER else "u"):
                    options.append((following(state), extra, "K"))
                elif initial == "s" and state == START:
                    options.append((SYSTEM, extra, "K"))
            for end, cost, edit in options:
                move = inserted * INSERT + cost, "I" * inserted + edit
                best[end] = min(best.get(end, move), move)
            state = following(state)
        found.append(tuple(best.get(end) for end in STATES))
    return Moves(found)


TURNS = {(i, f): turn_moves(i, f) for i in ("s", "u", "a", "") for f in ("", "truncated", "blank")}
END = Moves([((0, ""), None, None, None), ((2 * INSERT, "II"), None, None, None),
             ((INSERT, "I"), None, None, None), ((0, ""), None, None, None)])


@lru_cache(1 << 14)
def ahead(reached: tuple, moves: Moves) -> tuple[int, tuple]:
    """Cost and rank of each state after ``moves``; the least cost is taken off and returned first."""
    best = [min(((before[0] + moves[a][b][0], before[1], moves[a][b][1])
                 for a, before in enumerate(reached) if before and moves[a][b]), default=None) for b in STATES]
    ranks, least = sorted(b[1:] for b in best if b), min(b[0] for b in best if b)
    return least, tuple((b[0] - least, ranks.index(b[1:])) if b else None for b in best)


@lru_cache(1 << 14)
def behind(rest: tuple, moves: Moves) -> tuple:
    """The cost of what is left from each state before ``moves``, above the least."""
    costs = [min((moves[a][b][0] + rest[b] for b in STATES if moves[a][b]), default=inf) for a in STATES]
    return tuple(c - min(costs) for c in costs)


def from_state(state: int) -> tuple:
    return tuple((0, 0) if s == state else None for s in STATES)


def crossings(steps: list[Moves], enter: int, leave: int) -> list[int]:
    """The states before each step and after the last on the cheapest way, the first in order among equals."""
    states = [enter] + [0] * (len(steps) - 1) + [leave]
    open_parts = [(0, len(steps))]
    while open_parts:
        first, last = open_parts.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        reached, rest = from_state(states[first]), tuple(0 if s == states[last] else inf for s in STATES)
        for moves in steps[first:middle]:
            reached = ahead(reached, moves)[1]
        for moves in reversed(steps[middle:last]):
            rest = behind(rest, moves)
        states[middle] = min((s for s in STATES if reached[s]), key=lambda s: (reached[s][0] + rest[s], reached[s][1]))
        open_parts += [(first, middle), (middle, last)]
    return states


def piece_moves(steps: list[Moves]) -> Moves:
    """What a whole piece costs from each state to each, with the order of its edits."""
    found = []
    for state in STATES:
        total, reached = 0, from_state(state)
        for moves in steps:
            least, reached = ahead(reached, moves)
            total += least
        found.append(tuple(r and (total + r[0], r[1]) for r in reached))
    return Moves(found)


def turn_key(role: str, text: str) -> str:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()


def faults(turns: list[dict], earlier: list[str] | None) -> list[str]:
    """Each turn's first fault, or an empty text; ``earlier`` has the keys of turns seen in earlier pieces."""
    seen, before, found = set(), set(earlier or ()), []
    for t in turns:
        text, said = t["text"].strip(SPACE), (t["role"], t["text"])
        repeated = said in seen or (before and turn_key(*said) in before)
        found.append("blank" if not text else "duplicate" if repeated else "" if text[-1] in ".!?" else "truncated")
        seen.add(said)
    return found


def steps_of(turns: list[dict], found: list[str]) -> list[Moves]:
    """Blank and duplicate turns have the same moves: both can only be deleted."""
    return [TURNS[t["role"][:1] if t["role"][:1] in ("s", "u", "a") else "", "blank" if f == "duplicate" else f]
            for t, f in zip(turns, found)]


def repaired(turns: list[dict], found: list[str], enter: int, leave: int | None) -> tuple[str, int, list[tuple[str, str]]]:
    """The edits of a piece, their cost, and its new turns; ``leave`` is None where the conversation ends."""
    steps = steps_of(turns, found) + ([END] if leave is None else [])
    states = crossings(steps, enter, leave or START)
    chosen = [m[a][b] for m, a, b in zip(steps, states, states[1:])]
    edits, state, rest, new = "".join(edit for _, edit in chosen), enter, iter(turns), []
    for edit in edits:
        turn = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        after = SYSTEM if edit == "K" and turn["role"][:1] == "s" else following(state)
        role = turn["role"] if edit == "K" else "assistant" if after == ASSISTANT else "user"
        new.append((role, turn["text"] if turn else ""))
        state = after
    return edits, sum(cost for cost, _ in chosen), new


def pieces(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, turns``: each conversation in order, cut into pieces of bounded length, stored.

    Turns are ranged by their whole order, so a long conversation spreads over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    rows = rows.select("*", F.substring("text", 1, 64).alias("opening"), F.xxhash64("text").alias("hash"),
                       F.monotonically_increasing_id().alias("row"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        piece = TaskContext.get().partitionId() << 32
        for conv_id, found in groupby(rows, lambda r: r[0]):
            held, size = [], 0
            for _, turn, role, text in found:
                if len(held) == PIECE_TURNS or size >= PIECE_CHARS:
                    yield conv_id, piece, held
                    held, size, piece = [], 0, piece + 1
                held.append({"turn": turn, "role": role, "text": text})
                size += len(text)
            yield conv_id, piece, held
            piece += 1

    path = new_work_dir(turns.sparkSession, "conversation-pieces")
    ordered = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv_id", "turn", "role", "text")
    map_rows(ordered, cut, PIECES, batch=1000).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def with_states(parts: DataFrame) -> DataFrame:
    """Add what each piece of a cut conversation must know of the others: ``earlier, enter, leave``."""
    said = F.concat(F.length("t.role"), F.lit(":"), "t.role", "t.text")
    keys = parts.select("conv_id", "piece", F.explode("turns").alias("t")).select("conv_id", "piece", F.md5(said).alias("key"))
    first = F.min("piece").over(Window.partitionBy("conv_id", "key"))  # a row per piece, not per turn
    earlier = keys.distinct().withColumn("first", first).where("piece > first").groupBy("conv_id", "piece").agg(
        F.collect_list("key").alias("earlier"))
    parts = parts.join(earlier, ["conv_id", "piece"], "left")

    def costs(rows):
        for conv_id, piece, turns, earlier in rows:
            moves = piece_moves(steps_of(turns, faults(turns, earlier)))
            yield conv_id, piece, [n for row in moves for move in row for n in (move or (-1, -1))]

    def states(rows):
        for conv_id, found in groupby(rows, lambda r: r[0]):
            numbers, steps = [], []
            for _, piece, costs in found:
                pairs = [None if cost < 0 else (cost, order) for cost, order in zip(costs[::2], costs[1::2])]
                numbers.append(piece)
                steps.append(Moves(tuple(pairs[4 * a:4 * a + 4]) for a in STATES))
            way = crossings([*steps, END], START, START)
            for piece, enter, leave in zip(numbers, way, way[1:]):
                yield conv_id, piece, enter, None if piece == numbers[-1] else leave

    summed = map_rows(parts.select("conv_id", "piece", "turns", "earlier"), costs, "conv_id long, piece long, costs array<long>")
    summed = summed.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return parts.join(map_rows(summed, states, "conv_id long, piece long, enter int, leave int"), ["conv_id", "piece"])


def prepared(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole conversations, and the pieces of those that had to be cut, each ready to be repaired by itself."""
    found = pieces(turns).where("conv_id is not null")
    cut = found.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    columns = ["conv_id", "piece", "turns", "earlier", "enter", "leave"]
    whole = found.join(cut, "conv_id", "left_anti").select(
        "*", F.lit(None).cast("array<string>").alias("earlier"), F.lit(START).alias("enter"), F.lit(None).cast("int").alias("leave"))
    return whole.select(*columns), with_states(found.join(cut, "conv_id", "left_semi")).select(*columns)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, piece, place, role, text``, in order of piece and place.

    ``turns`` has ``conv_id, turn, role, text``. A turn's first fault counts: blank, a
    repetition of an earlier role and text, or truncated (no final ``.``, ``!`` or ``?``).
    Keeping a turn is free, another role costs 3, deleting 4, an inserted empty turn 3, and
    each truncated turn that stays 3 more; blank and repeated turns must go. Among equally
    cheap ways the one whose edits (D, I, K, R) come first in the alphabet is taken.

    Turns are ordered by ``turn``, nulls first, and among equals by role and text. A null
    role or text counts as one space; a role is known by its first letter. Rows without a
    ``conv_id`` are left out, other columns are ignored, conversations that lose all their
    turns give no rows, and an empty table gives an empty result.
    """

    def rows(found):
        for conv_id, piece, turns, earlier, enter, leave in found:
            new = repaired(turns, faults(turns, earlier), enter, leave)[2]
            yield from ((conv_id, piece, place, *turn) for place, turn in enumerate(new))

    whole, parts = prepared(turns)
    return map_rows(whole.union(parts), rows, "conv_id long, piece long, place int, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what :func:`repaired_turns` does to it.

    - ``gaps``: turn numbers missing between the least and the greatest
    - ``blank, duplicate, truncated``: turns by their first fault
    - ``illegal``: neighbours whose roles cannot follow each other
    - ``cost, audit``: the edits' cost and their initials
    - ``repaired_sha256``: of the repaired ``role:text`` lines, joined by line breaks

    The pieces of a long conversation pass through one task one after the other, as such a
    checksum can only be taken in order; one piece is held at a time.
    """

    def rows(found):
        for conv_id, held in groupby(found, lambda r: r[0]):
            counts, total, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0), 0, [], hashlib.sha256()
            numbers, least, last, illegal, initial, line = 0, None, None, 0, None, ""
            for _, _, turns, earlier, enter, leave in held:
                kinds = faults(turns, earlier)
                edits, cost, new = repaired(turns, kinds, enter, leave)
                total += cost
                audit.append(edits)
                for turn, kind in zip(turns, kinds):
                    counts[kind] += 1
                    illegal += initial is not None and initial + turn["role"][:1] not in ("su", "ua", "au")
                    initial = turn["role"][:1]
                    if turn["turn"] is not None and turn["turn"] != last:
                        last, numbers = turn["turn"], numbers + 1
                        least = last if least is None else least
                for role, text in new:
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
            gaps = last - least + 1 - numbers if numbers else 0
            yield (conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, total,
                   "".join(audit), digest.hexdigest())

    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired_sha256 string")
    whole, parts = prepared(turns)
    together = parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return map_rows(whole, rows, schema).union(map_rows(together, rows, schema))
