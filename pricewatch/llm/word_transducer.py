"""A minimal acyclic transducer from words to token ids, in one flat file.

Words are inserted in byte order and equal endings are merged as soon as they are
complete, so the automaton stays minimal while it is built. Each edge also holds
how many words sort before those behind it; adding these up along a word's path
gives the word's number, and that number addresses its ids.

Edges lie in a hash table keyed by state and byte, half of it free, so that many words
can take their next step together in a few array operations.

File layout, in the machine's byte order: as unsigned 64-bit integers the key of each slot
of the hash table (state * 256 + byte, or all ones); then as unsigned 32-bit integers: per
slot the edge's target and its skipped words; per state 1 if a word ends there; per word the
start of its ids (plus one closing entry); the ids; the numbers of slots, states and words.
"""

from __future__ import annotations

import mmap
from array import array

import numpy as np

FREE = np.uint64(2**64 - 1)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def compile_words(words: dict[bytes, bytes]) -> bytes:
    """The file's bytes for ``words`` with their ids."""
    ordered = sorted(words)
    register: dict[tuple, int] = {}
    finished: list[tuple] = []  # per state: (ends, ((byte, target), ...))
    path: list[list] = [[False, []]]  # open states along the last word: [ends, finished edges]

    def close(depth: int, last: bytes) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = (ends, tuple(edges))
            if state not in register:
                register[state] = len(finished)
                finished.append(state)
            path[-1][1].append((last[len(path) - 1], register[state]))

    last = b""
    for word in ordered:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared, last)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0, last)
    finished.append((path[0][0], tuple(path[0][1])))  # the start state comes last

    below: list[int] = []
    keys = array("Q")
    ends, target, skip = (array("I") for _ in range(3))
    for state, (final, edges) in enumerate(finished):
        ends.append(final)
        passed = int(final)
        for byte, to in edges:
            keys.append(state << 8 | byte)
            target.append(to)
            skip.append(passed)
            passed += below[to]
        below.append(passed)
    start, ids = array("I", [0]), array("I")
    for word in ordered:
        ids.frombytes(words[word])
        start.append(len(ids))
    found = _hash_table(np.array(keys, np.uint64), np.array(target, np.uint32), np.array(skip, np.uint32))
    sizes = array("I", [len(found[0]), len(finished), len(ordered)])
    return b"".join(part.tobytes() for part in (*found, ends, start, ids, sizes))


def _home(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys * SPREAD >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _hash_table(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Keys and values by slot; a key whose slot is taken moves to the next free one."""
    slots = 1 << max(1, (2 * len(keys)).bit_length())
    owner, at, waiting = np.full(slots, -1), _home(keys, slots), np.arange(len(keys))
    while len(waiting):
        free = waiting[owner[at[waiting]] < 0]
        owner[at[free]] = free
        waiting = waiting[owner[at[waiting]] != waiting]
        at[waiting] = (at[waiting] + 1) % slots
    table = [np.full(slots, FREE), *(np.zeros(slots, v.dtype) for v in values)]
    for column, held in zip(table, (keys, *values)):
        column[at] = held
    return table


class WordTransducer:
    """Look words up in a compiled file, which is mapped into memory and shared by a machine's processes."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            data = np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), np.uint32)
        self.slots, states, words = data[-3:].tolist()
        self.keys = data[:2 * self.slots].view(np.uint64)
        self.target, self.skip, self.ends, self.start, self.ids = np.split(
            data[2 * self.slots:-3], np.cumsum([self.slots, self.slots, states, words + 1]))
        self.root = states - 1

    def __call__(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as stored, or None if it was not compiled; all words advance together, a byte a step."""
        numbers = self._numbers(words)
        known = np.flatnonzero(numbers >= 0)
        first, end = self.start[numbers[known]].tolist(), self.start[numbers[known] + 1].tolist()
        found: list[bytes | None] = [None] * len(words)
        for word, a, b in zip(known.tolist(), first, end):
            found[word] = self.ids[a:b].tobytes()
        return found

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, at = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        numbers, state = np.zeros(len(words), np.int64), np.full(len(words), self.root)
        running, step = np.flatnonzero(sizes), 0
        while len(running):
            slot = self._edges(state[running], text[at[running] + step])
            lost = slot < 0
            numbers[running[lost]] = -1
            running, slot = running[~lost], slot[~lost]
            numbers[running] += self.skip[slot]
            state[running] = self.target[slot]
            step += 1
            running = running[sizes[running] > step]
        return np.where(self.ends[state] > 0, numbers, -1)

    def _edges(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The slot of the edge that leaves each state with its byte, or -1."""
        keys = states.astype(np.uint64) << np.uint64(8) | letters
        slot = _home(keys, self.slots)
        held = self.keys[slot]
        open_ = np.flatnonzero((held != keys) & (held != FREE))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % self.slots
            held[open_] = now = self.keys[slot[open_]]
            open_ = open_[(now != keys[open_]) & (now != FREE)]
        slot[held == FREE] = -1
        return slot
