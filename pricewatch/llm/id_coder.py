"""An adaptive context-mixing range coder for token ids, many blocks at a time.

Every block starts from the same empty state and is coded on its own. Three models
predict the next id from what the block held so far:

- order 2 and order 1 remember which id last followed the previous two ids or the
  previous one, and how often that held;
- order 0 gives each id the share that it has in the block so far.

The confidence of the order-2 and of the order-1 prediction each selects an adaptive
distribution over the outcomes: order 2 was right, order 1 was right, an id that order 0
knows, or a new id of some size. The mean of both distributions drives the range coder.

The models learn at the places in ``LEARN``, from all ids since the last one. Between two
places they stay as they are, so an encoder predicts, and both sides learn, in operations
on whole arrays; only the range coder goes through the ids one by one, all blocks together.
It takes a block in four strands, one for each quarter, that share the block's models and
advance side by side. A coded block is the strands' numbers of 32-bit words, then these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 16_384  # most ids in a block
STRANDS = 4
LEARN = [ids // STRANDS for ids in (0, 16, 32, 64, 128, 256, *range(512, BLOCK + 1, 512))]
TOTAL_BITS = 15
ID_BITS = 16
HIT2, HIT1, SEEN, NEW = 0, 1, 2, 3
NEW_BITS = np.array([8, 10, 12, 14, ID_BITS])  # a new id is below two to the power of one of these
OUTCOMES = NEW + len(NEW_BITS)
SLOTS = 12
MASK = (1 << SLOTS) - 1
SURE = 3  # the highest confidence; what an order holds is id * 16 + confidence, times 4 for order 2
WORD = np.uint64(32)  # bits written at a time, as soon as an interval is narrower than that
LEAST = np.uint64(1 << 32)
FIRST_COUNTS = np.array([1, 1, 8, 1, 1, 1, 1, 1])


class _Models:
    """What all blocks have learned; methods take the first, longest ones that still run."""

    def __init__(self, blocks: int):
        self.follows = np.zeros((2, blocks << SLOTS), np.int32)  # ids and confidences, for orders 1 and 2
        self.counts = np.tile(FIRST_COUNTS, (2, blocks, SURE + 1, 1))
        self.block = np.repeat(np.arange(blocks), STRANDS)  # of each strand
        self.base = self.block << SLOTS

    def predict(self, last: np.ndarray, before: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where both orders look after the ids ``before, last``, and what they hold there."""
        slot1 = (last & MASK) + base
        slot2 = (last * 31 + before & MASK) + base
        return slot1, slot2, self.follows[0].take(slot1), self.follows[1].take(slot2)

    @staticmethod
    def rows(block: np.ndarray, held1: np.ndarray, held2: np.ndarray) -> np.ndarray:
        """Which row of ``bounds`` belongs to what both orders hold."""
        return ((held1 | held2) & 15) + block * 16

    def bounds(self, n: int) -> np.ndarray:
        """Per block and pair of confidences (order 2, order 1), where each outcome starts, and the end."""
        one, two = ((c << 20) // c.sum(axis=-1, keepdims=True) for c in self.counts[:, :n])
        both = two[:, :, None] + one[:, None]
        both[:, 0, :, HIT2] = both[:, :, 0, HIT1] = 0  # an order without a prediction cannot be right
        both = both * ((1 << TOTAL_BITS) - OUTCOMES) // both.sum(axis=-1, keepdims=True) + 1
        found = np.zeros((n, SURE + 1, SURE + 1, OUTCOMES + 1), np.int64)
        np.cumsum(both, axis=-1, out=found[..., 1:])
        found[..., -1] = 1 << TOTAL_BITS
        return found.reshape(-1, OUTCOMES + 1)

    def learn(self, ids: np.ndarray, outcome: np.ndarray, predicted: tuple[np.ndarray, ...]) -> None:
        """Learn from a row of ids per strand; of equal contexts the last one counts."""
        n = len(ids) // STRANDS
        block = self.block[:len(ids), None] * (SURE + 1)
        for order, (slot, held) in enumerate(zip(predicted[:2], predicted[2:])):
            sure = held >> 2 * order & SURE
            size = n * (SURE + 1) * OUTCOMES
            self.counts[order, :n] += np.bincount(((block + sure) * OUTCOMES + outcome).ravel(), minlength=size).reshape(n, SURE + 1, OUTCOMES)
            sure = np.where(held >> 4 == ids, np.minimum(sure + 1, SURE), 1)
            self.follows[order][slot.ravel()] = (ids << 4 | sure << 2 * order).ravel()


def _running(lengths: np.ndarray) -> np.ndarray:
    """For lengths in descending order, how many blocks still run at each step."""
    steps = np.arange(lengths[0] if len(lengths) else 0)
    return len(lengths) - np.searchsorted(lengths[::-1], steps, side="right")


def _spans(running: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, end and number of running blocks between the places where models learn."""
    for start, end in zip(LEARN, LEARN[1:]):
        if start < len(running):
            yield start, min(end, len(running)), int(running[start])


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of at most ``BLOCK`` ids by itself; ids of 65,536 or more are refused."""
    if any(len(b) and b.max() >> ID_BITS for b in blocks):
        raise ValueError("token ids must be below 65,536")
    if not blocks:
        return []
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    lengths = np.array([-(-len(blocks[i]) // STRANDS) for i in order], np.int64)
    running, strands = _running(lengths), len(blocks) * STRANDS
    ids = np.zeros((len(blocks), STRANDS, len(running) + 2), np.uint16)  # two zeros come before each strand
    for held, i, length in zip(ids, order, lengths.tolist()):
        held[:, 2:length + 2] = np.pad(blocks[i], (0, length * STRANDS - len(blocks[i]))).reshape(STRANDS, length)
    numbers, known = _numbers(ids.reshape(len(blocks), -1))
    ids, numbers = ids.reshape(strands, -1), numbers.reshape(strands, -1)
    counts = np.zeros((len(blocks), known), np.uint16)
    models = _Models(len(blocks))
    low, width = np.zeros(strands, np.uint64), np.full(strands, ~np.uint64(0))
    out, end = np.zeros((strands, len(running) + 2), np.uint32), np.zeros(strands, np.int64)
    for first, stop, n in _spans(running):
        now, last, before = (ids[:n * STRANDS, first + back:stop + back].astype(np.int32) for back in (2, 1, 0))
        predicted = models.predict(last, before, models.base[:n * STRANDS, None])
        held1, held2 = predicted[2:]
        at = numbers[:n * STRANDS, first + 2:stop + 2] + models.block[:n * STRANDS, None] * known
        share = counts.take(at)
        place = np.cumsum(counts[:n], axis=1, dtype=np.uint16).take(at) - share
        outcome = np.where(share > 0, SEEN, NEW + np.searchsorted(1 << NEW_BITS, np.arange(1 << ID_BITS), side="right").take(now))
        outcome[(held1 >> 4 == now) & (held1 > 0)] = HIT1
        outcome[(held2 >> 4 == now) & (held2 > 0)] = HIT2
        row = models.rows(models.block[:n * STRANDS, None], held1, held2) * (OUTCOMES + 1) + outcome
        bounds = models.bounds(n).ravel()
        start = bounds.take(row)
        size = bounds.take(row + 1) - start
        total = _totals(first * STRANDS).take(outcome)
        place = np.where(outcome == SEEN, place, np.where(outcome >= NEW, now, 0))
        share = np.where(outcome == SEEN, share, 1)
        steps = [np.ascontiguousarray(x.T, np.uint64) for x in (start, size, total, place, share)]
        for step, m in enumerate((running[first:stop] * STRANDS).tolist()):
            start, size, total, place, share = (x[step, :m] for x in steps)
            a, w = low[:m], width[:m]
            w >>= np.uint64(TOTAL_BITS)
            skip = w * start
            w *= size
            w //= total
            skip += w * place
            w *= share
            a += skip
            _carry(out, end, (a < skip).nonzero()[0])
            full = (w < LEAST).nonzero()[0]
            out[full, end[full]] = a[full] >> WORD
            end[full] += 1
            a[full] <<= WORD
            w[full] <<= WORD
        if stop < len(running):
            models.learn(now, outcome, predicted)
            counts[:n] += np.bincount(at.ravel(), minlength=n * known).reshape(n, known).astype(np.uint16)
    strand = np.arange(strands)
    out[strand, end], out[strand, end + 1] = low >> WORD, low & (LEAST - np.uint64(1))
    coded: list[bytes] = [b""] * len(blocks)
    for held, sizes, i in zip(out.reshape(len(blocks), STRANDS, -1), end.reshape(-1, STRANDS) + 2, order):
        coded[i] = sizes.astype(">u2").tobytes() + b"".join(h[:size].astype(">u4").tobytes() for h, size in zip(held, sizes))
    return coded


def _numbers(ids: np.ndarray) -> tuple[np.ndarray, int]:
    """Each id's place among the different ids of its row, and the most that a row has."""
    found, most = np.empty_like(ids), 0
    for row, numbers in zip(ids, found):
        used = np.zeros(1 << ID_BITS, bool)
        used[row] = True
        number = np.cumsum(used, dtype=np.uint16)
        numbers[:] = number[row] - np.uint16(1)
        most = max(most, int(np.count_nonzero(used)))
    return found, most


def _carry(out: np.ndarray, end: np.ndarray, lanes: np.ndarray) -> None:
    """Add one to the last word written for each of ``lanes``, and to those before it where that overflows."""
    at = end[lanes] - 1
    while len(lanes):
        out[lanes, at] += np.uint32(1)
        more = out[lanes, at] == 0
        lanes, at = lanes[more], at[more] - 1


def _totals(seen: int) -> np.ndarray:
    """How many places each outcome leaves to choose from, after ``seen`` ids."""
    return np.array([1, 1, max(seen, 1), *(1 << NEW_BITS)], np.uint64)


def decode_blocks(coded: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of each coded block, given how many it holds."""
    if not coded:
        return []
    order = sorted(range(len(coded)), key=lambda i: -sizes[i])
    running, strands = _running(np.array([-(-sizes[i] // STRANDS) for i in order], np.int64)), len(coded) * STRANDS
    words = np.array([np.frombuffer(coded[i], ">u2", STRANDS) for i in order], np.int64).reshape(-1, STRANDS)
    longest = int(words.max(initial=2))
    data = np.zeros((strands, longest), np.uint64)
    for held, i, ends in zip(data.reshape(-1, STRANDS, longest), order, np.cumsum(words, axis=1)):
        for strand, part in zip(held, np.split(np.frombuffer(coded[i], ">u4", offset=2 * STRANDS), ends[:-1])):
            strand[:len(part)] = part[:longest]
    models = _Models(len(coded))
    width, code = np.full(strands, ~np.uint64(0)), data[:, 0] << WORD | data[:, 1]  # code counts from the interval's start
    data, at = data.ravel(), np.arange(strands) * longest + 2
    ids = np.zeros((len(running) + 2, strands), np.uint16)  # two zeros come before each strand
    known = np.zeros((len(coded), 0), np.uint16)
    for first, stop, n in _spans(running):
        lanes = n * STRANDS
        known = np.concatenate([known[:n], ids[known.shape[1] // STRANDS + 2:first + 2, :lanes].T.reshape(n, -1)], axis=1)
        known.sort(axis=1, kind="stable")  # fast, as most of it is in order
        run, starts, shares, values = _runs(known)
        totals, bounds = _totals(first * STRANDS), models.bounds(n)
        lower, bounds = bounds[:, :-1].astype(np.uint16), bounds.ravel().astype(np.uint64)
        outcomes = np.zeros((stop - first, lanes), np.uint8)
        last, before = ids[first + 1, :lanes].astype(np.int32), ids[first, :lanes].astype(np.int32)
        for step, m in enumerate((running[first:stop] * STRANDS).tolist()):
            _, _, held1, held2 = models.predict(last[:m], before[:m], models.base[:m])
            row = models.rows(models.block[:m], held1, held2)
            w, c = width[:m], code[:m]
            w >>= np.uint64(TOTAL_BITS)
            below = lower.take(row, axis=0) <= (c // w).astype(np.uint16)[:, None]
            outcome = np.bitwise_count(below.view(np.uint64)[:, 0]) - np.uint8(1)
            row *= OUTCOMES + 1
            row += outcome
            start = bounds.take(row)
            c -= w * start
            row += 1
            w *= bounds.take(row) - start
            w //= totals.take(outcome)
            place = c // w
            one = np.where(outcome == HIT2, held2 >> 4, np.where(outcome == HIT1, held1 >> 4, place.astype(np.int32)))
            seen = (outcome == SEEN).nonzero()[0]
            found = run.take(place[seen].view(np.int64) + models.block[seen] * (first * STRANDS), mode="clip")
            one[seen], place[seen] = values.take(found), starts.take(found)
            c -= w * place
            w[seen] *= shares.take(found)
            ids[first + step + 2, :m], outcomes[step, :m] = one, outcome
            before, last = last, one
            full = (w < LEAST).nonzero()[0]
            w[full] <<= WORD
            c[full] = c[full] << WORD | data.take(at[full], mode="clip")
            at[full] += 1
        if stop < len(running):
            now, last, before = (ids[first + back:stop + back, :lanes].T.astype(np.int32, order="C") for back in (2, 1, 0))
            models.learn(now, outcomes.T, models.predict(last, before, models.base[:lanes, None]))
    found: list[np.ndarray] = [np.empty(0, np.uint32)] * len(coded)
    for block, i in enumerate(order):
        length = -(-sizes[i] // STRANDS)
        found[i] = ids[2:length + 2, block * STRANDS:(block + 1) * STRANDS].T.ravel()[:sizes[i]].astype(np.uint32)
    return found


def _runs(known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For rows of sorted ids: which run of equal ids each place is in, and each run's start in its row, length and id."""
    new = np.ones(known.shape, bool)
    new[:, 1:] = known[:, 1:] != known[:, :-1]
    starts = new.ravel().nonzero()[0]
    lengths = np.diff(starts, append=known.size)
    run = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    return run, (starts % max(known.shape[1], 1)).astype(np.uint64), lengths.astype(np.uint64), known.ravel()[starts]
