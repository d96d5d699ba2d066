"""An adaptive range coder for token ids.

A block of ids is laid out in lanes that advance together, one id a step, so
every step is a few numpy operations over all lanes. All lanes share one model
that learns from the ids coded so far:

- order 2 and order 1 each predict one id: the one last seen after the same two
  ids, or the same one id, with a confidence that grows with every hit;
- the two confidences select a mixing state, which has learnt how often either
  prediction holds, and so gives the probabilities of "order 2 is right",
  "order 1 is right" and "neither";
- in the last case the id is coded by its order-0 frequency.

Each lane has its own range coder (64-bit state, 16-bit output words). A block
starts from a fresh model, so it can be decoded alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS0001"
LANE_STEPS = 512
MOST_LANES = 8192
_CONTEXT_BITS = 18
_SURE_BITS = 3
_SURE = 1 << _SURE_BITS  # confidence levels
# The next level after a miss (first half) and after a hit, by the level before.
_NEXT_LEVEL = np.append(np.arange(_SURE) >> 1, np.minimum(np.arange(_SURE) + 1, _SURE - 1))
_U = np.uint64
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 32)


class _Model:
    def __init__(self, alphabet: int, lanes: int):
        self.counts = np.ones(alphabet, np.int64)
        # By order and context: the id last seen there, and in the lowest bits how sure it is.
        self.seen = [np.zeros(alphabet, np.int64), np.zeros(1 << _CONTEXT_BITS, np.int64)]
        self.mixed = np.ones((_SURE * _SURE, 3), np.int64)
        self.last = [np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)]
        self.waiting: list[np.ndarray] = []
        self.steps = 0
        self._sum()

    def _sum(self) -> None:
        self.below = np.append(0, np.cumsum(self.counts))
        self.id_at: np.ndarray | None = None

    def ids_at(self, value: np.ndarray) -> np.ndarray:
        """The ids whose order-0 ranges hold these values."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        return self.id_at.take(value, mode="clip")

    def predict(self) -> None:
        """Each lane's two predicted ids and the shares (of 4096) of the three cases."""
        newer, older = self.last
        self.slots = newer, (newer * 40503 + older * 30011) & ((1 << _CONTEXT_BITS) - 1)
        held = [seen.take(slot) for seen, slot in zip(self.seen, self.slots, strict=True)]
        self.guess = [h >> _SURE_BITS for h in held]
        self.level = [h & (_SURE - 1) for h in held]
        self.state = self.level[1] * _SURE + self.level[0]
        part = self.mixed[:, :2] * 4030 // self.mixed.sum(axis=1, keepdims=True) + 1
        self.ends = part[:, 0].take(self.state), part.sum(axis=1).take(self.state)

    def case_of(self, ids: np.ndarray) -> np.ndarray:
        """0: order 2 is right, 1: order 1 is, 2: neither."""
        return np.where(ids == self.guess[1], 0, np.where(ids == self.guess[0], 1, 2))

    def learn(self, ids: np.ndarray, case: np.ndarray) -> None:
        self.mixed += np.bincount(self.state * 3 + case, minlength=self.mixed.size).reshape(-1, 3)
        packed = ids << _SURE_BITS
        for seen, slot, guess, level in zip(self.seen, self.slots, self.guess, self.level, strict=True):
            seen[slot] = packed | _NEXT_LEVEL.take((ids == guess) * _SURE + level)
        self.last = [ids, self.last[0]]
        self.waiting.append(ids)
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 32 == 0:
            self.counts += np.bincount(np.concatenate(self.waiting), minlength=len(self.counts))
            self.waiting.clear()
            self._sum()


def _shift(low: np.ndarray, span: np.ndarray):
    """Lanes whose top 16 bits are settled, or whose range is too small to go on; the latter is cut to fit."""
    while True:
        settled = (low ^ (low + span)) < _TOP
        lanes = np.flatnonzero(settled | (span < _BOTTOM))
        if not len(lanes):
            return
        cut = lanes[~settled[lanes]]
        span[cut] = (~low[cut] + _U(1)) & (_BOTTOM - _U(1))
        yield lanes
        low[lanes] <<= _U(16)
        span[lanes] <<= _U(16)


def _lanes(n: int) -> tuple[int, int]:
    lanes = min(max(n // LANE_STEPS, 1), MOST_LANES)
    return lanes, -(-n // lanes)


def _narrow(low, span, model, case) -> None:
    unit = span >> _U(12)
    second, first = model.ends[0], model.ends[1]
    start = np.where(case == 0, 0, np.where(case == 1, second, first))
    end = np.where(case == 0, second, np.where(case == 1, first, 4096))
    low += unit * start.astype(_U)
    np.multiply(unit, (end - start).astype(_U), out=span)


def compress(ids: np.ndarray, alphabet: int) -> bytes:
    """Code ``ids`` (each below ``alphabet``) as one block with a checksum."""
    n = len(ids)
    head = MAGIC + struct.pack("<QII", n, alphabet, zlib.crc32(ids.astype("<u4").tobytes()))
    if not n:
        return head
    lanes, steps = _lanes(n)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(alphabet, lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    lane_of, out = [], []
    for now in table:
        model.predict()
        case = model.case_of(now)
        _narrow(low, span, model, case)
        rare = np.flatnonzero(case == 2)
        unit = span[rare] // _U(model.below[-1])
        low[rare] += unit * model.below[now[rare]].astype(_U)
        span[rare] = unit * (model.below[now[rare] + 1] - model.below[now[rare]]).astype(_U)
        for due in _shift(low, span):
            lane_of.append(due.astype(np.uint16))
            out.append((low[due] >> _U(48)).astype(np.uint16))
        model.learn(now, case)
    for shift in (48, 32, 16, 0):
        lane_of.append(np.arange(lanes, dtype=np.uint16))
        out.append((low >> _U(shift)).astype(np.uint16))
    lane = np.concatenate(lane_of)
    sizes = np.bincount(lane, minlength=lanes).astype("<u4")
    return head + sizes.tobytes() + np.concatenate(out)[np.argsort(lane, kind="stable")].astype("<u2").tobytes()


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if they don't fit its checksum."""
    if block[:8] != MAGIC:
        raise ValueError("not a block of token ids")
    n, alphabet, checksum = struct.unpack_from("<QII", block, 8)
    if not n:
        return np.zeros(0, np.uint32)
    lanes, steps = _lanes(n)
    sizes = np.frombuffer(block, "<u4", lanes, 24).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u2", offset=24 + 4 * lanes), 0).astype(_U)
    at = np.append(0, np.cumsum(sizes))[:-1]
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = (code << _U(16)) | words[at]
        at += 1
    model = _Model(alphabet, lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    table = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        model.predict()
        share = ((code - low) // (span >> _U(12))).astype(np.int64)
        case = (share >= model.ends[0]).astype(np.int64) + (share >= model.ends[1])
        _narrow(low, span, model, case)
        now = np.where(case == 0, model.guess[1], model.guess[0])
        rare = np.flatnonzero(case == 2)
        unit = span[rare] // _U(model.below[-1])
        value = np.minimum(((code[rare] - low[rare]) // unit).astype(np.int64), model.below[-1] - 1)
        found = model.ids_at(value)
        now[rare] = found
        low[rare] += unit * model.below[found].astype(_U)
        span[rare] = unit * (model.below[found + 1] - model.below[found]).astype(_U)
        for due in _shift(low, span):
            code[due] = (code[due] << _U(16)) | words[np.minimum(at[due], len(words) - 1)]
            at[due] += 1
        model.learn(now, case)
        table[step] = now
    ids = np.ascontiguousarray(table.T).ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("token ids don't fit their checksum")
    return ids
