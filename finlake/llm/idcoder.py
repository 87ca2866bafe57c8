"""Compressing token ids by context mixing and range coding, in blocks that stand alone.

Three predictions are mixed for the next id. Order 0 gives every id its share of the segment,
listed at the segment's front. Order 1 and order 2 name the id that last followed the same one or
two ids in the block. An id's chance is the weighted sum of the three, and the weights adapt to
how often each order was right when it was as sure as it is now. The mix drives a range coder.

A block starts from the listed shares and depends on no other block, so many are coded side by
side: each step codes one id of every block with numpy. A checksum of each block's ids is kept.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
SLOT_BITS = 9
# Weights have 16 bits, of which the mix uses the upper 8. They move by 1/32 of the way each time.
WEIGHT_BITS, MIX_BITS, RATE = 16, 8, 5
LEVELS = 4
# Smaller ids are counted in an array, others by sorting.
DIRECT_IDS = 1 << 20
# Number of blocks, ids per block, ids in all, length of the packed shares.
HEAD = struct.Struct("<IIII")
U64 = np.uint64
WORD = U64(32)
LOW_WORD = U64((1 << 32) - 1)


class Shares:
    """Order 0: how much of the segment each id makes up, in parts of ``1 << bits``."""

    def __init__(self, known: np.ndarray, parts: np.ndarray):
        self.known = known
        self.bits = max(0, int(parts.sum()).bit_length() - 1)
        self.ends = np.concatenate(([0], np.cumsum(parts, dtype=np.int64)))
        self.parts = parts

    @classmethod
    def count(cls, ids: np.ndarray) -> tuple[Shares, np.ndarray]:
        """The shares of all ids, and each id's rank among the different ones."""
        if ids.max() < DIRECT_IDS:
            counts = np.bincount(ids)
            known = np.flatnonzero(counts)
            counts = counts[known]
            place = np.zeros(known[-1] + 1, np.int32)
            place[known] = np.arange(len(known))
            ranks = place[ids]
        else:
            known, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
        whole = 1 << min(24, len(known).bit_length() + 6)
        parts = counts * (whole - len(known)) // len(ids) + 1
        parts[np.argmax(parts)] += whole - parts.sum()
        return cls(known, parts), ranks

    def pack(self) -> bytes:
        return zlib.compress(np.stack((np.diff(self.known, prepend=0), self.parts)).astype("<u4").tobytes())

    @classmethod
    def unpack(cls, data: bytes) -> Shares:
        try:
            table = np.frombuffer(zlib.decompress(data), "<u4")
        except zlib.error as error:
            raise ValueError("the shares of the segment are damaged") from error
        steps, parts = table.reshape(2, -1).astype(np.int64)
        return cls(np.cumsum(steps), parts)


class Contexts:
    """Orders 1 and 2 of all blocks: which id followed a context, how surely, and the weights.

    A slot holds 4 * (rank + 1) + level, where the level says how often in a row it was right.
    """

    def __init__(self, blocks: int):
        self.base = np.arange(blocks) << SLOT_BITS
        self.rows = np.arange(blocks) * (LEVELS * LEVELS * 2)
        self.slots = np.zeros((2, blocks << SLOT_BITS), np.int32)
        self.weights = np.zeros((2, blocks * LEVELS * LEVELS * 2), np.int32)
        self.before = np.zeros((2, blocks), np.uint32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(order-2 rank, order-1 rank, weight of order 2, weight of order 1); rank -1 is none."""
        one = self.before[0] * np.uint32(0x9E3779B1)
        two = (one ^ self.before[1]) * np.uint32(0xC2B2AE35)
        self.at = self.base + (two >> np.uint32(32 - SLOT_BITS)), self.base + (one >> np.uint32(32 - SLOT_BITS))
        self.held = self.slots[0].take(self.at[0]), self.slots[1].take(self.at[1])
        second, first = self.held[0] >> 2, self.held[1] >> 2
        self.row = self.rows + ((self.held[0] & 3) * 8 + (self.held[1] & 3) * 2 + (second == first))
        self.now = self.weights[0].take(self.row), self.weights[1].take(self.row)
        drop = WEIGHT_BITS - MIX_BITS
        return second - 1, first - 1, self.now[0] >> drop, self.now[1] >> drop

    def learn(self, ranks: np.ndarray, right2: np.ndarray, right1: np.ndarray) -> None:
        """Remember what followed. If both orders were right, order 2 gets the credit."""
        fresh = ranks * 4 + 5
        full = (1 << WEIGHT_BITS) - 1
        for k, (right, credit) in enumerate(((right2, right2), (right1, right1 > right2))):
            held, weight = self.held[k], self.now[k]
            self.slots[k][self.at[k]] = np.where(right, np.minimum(held + 1, held | 3), fresh)
            self.weights[k][self.row] = weight + ((credit * np.int32(full) - weight) >> RATE)
        self.before[1], self.before[0] = self.before[0], ranks


def cut(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose interval is so narrow that a word has to leave; its upper half is settled.

    An interval that lies across two upper halves keeps the longer side.
    """
    ready = np.flatnonzero(width <= LOW_WORD)
    start, size = low[ready], width[ready]
    across = np.flatnonzero((start ^ (start + size - U64(1))) > LOW_WORD)
    if len(across):
        where, left = ready[across], (~start[across] + U64(1)) & LOW_WORD
        right = size[across] - left
        width[where] = np.maximum(left, right)
        low[where] += np.where(right > left, left, U64(0))
    return ready


def encode(ids: np.ndarray) -> bytes:
    """Code ids below 2**32 as one segment of blocks."""
    if not len(ids):
        return HEAD.pack(0, 0, 0, 0)
    count = -(-len(ids) // BLOCK_IDS)
    size = -(-len(ids) // count)
    rows = np.full(count * size, ids[-1], np.uint32)
    rows[: len(ids)] = ids
    shares, ranks = Shares.count(rows)
    steps = np.ascontiguousarray(ranks.reshape(count, size).T.astype(np.int32))
    contexts = Contexts(count)
    low, width = np.zeros(count, U64), np.full(count, ~U64(0))
    blocks, words = [], []
    for now in steps:
        second, first, weight2, weight1 = contexts.predict()
        right2, right1 = now == second, now == first
        rest = (1 << MIX_BITS) - weight2 - weight1
        begin = shares.ends.take(now) * rest + (((now > second) * weight2 + (now > first) * weight1).astype(np.int64) << shares.bits)
        part = shares.parts.take(now) * rest + ((right2 * weight2 + right1 * weight1).astype(np.int64) << shares.bits)
        width >>= U64(shares.bits + MIX_BITS)
        low += width * begin.view(U64)
        width *= part.view(U64)
        ready = cut(low, width)
        blocks.append(ready)
        words.append(low[ready] >> WORD)
        low[ready] <<= WORD
        width[ready] <<= WORD
        contexts.learn(now, right2, right1)
    every = np.arange(count)
    block = np.concatenate((*blocks, every, every))
    word = np.concatenate((*words, low >> WORD, low & LOW_WORD)).astype("<u4")
    sums = [zlib.crc32(row.tobytes()) for row in rows.astype("<u4").reshape(count, size)]
    index = np.stack((np.bincount(block), sums), axis=1).astype("<u4").tobytes()
    table = shares.pack()
    # Numpy sorts 16-bit numbers in linear time.
    order = np.argsort(block.astype(np.uint16) if count <= 1 << 16 else block, kind="stable")
    return HEAD.pack(count, size, len(ids), len(table)) + table + index + word[order].tobytes()


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment. Raises ValueError if a block or the list of shares is damaged."""
    count, size, total, packed = HEAD.unpack_from(data)
    if not total:
        return np.zeros(0, np.uint32)
    at = HEAD.size + packed
    shares = Shares.unpack(data[HEAD.size : at])
    rank_at = np.repeat(np.arange(len(shares.parts), dtype=np.int32), shares.parts)
    lengths, sums = np.frombuffer(data, "<u4", count * 2, at).reshape(count, 2).astype(np.int64).T
    words = np.frombuffer(data, "<u4", offset=at + count * 8).astype(U64)
    next_word = np.cumsum(lengths) - lengths + 2
    code = words[next_word - 2] << WORD | words[next_word - 1]
    contexts = Contexts(count)
    low, width = np.zeros(count, U64), np.full(count, ~U64(0))
    last, whole = len(words) - 1, (1 << (shares.bits + MIX_BITS)) - 1
    steps = np.zeros((size, count), np.int32)
    for k in range(size):
        second, first, weight2, weight1 = contexts.predict()
        rest = (1 << MIX_BITS) - weight2 - weight1
        width >>= U64(shares.bits + MIX_BITS)
        place = np.minimum((code - low) // width, U64(whole)).view(np.int64)
        # Take out what orders 1 and 2 add behind the shares of the ids they name, lower id first.
        swap = second > first
        extra2, extra1 = weight2.astype(np.int64) << shares.bits, weight1.astype(np.int64) << shares.bits
        for named, extra in (
            (np.minimum(second, first), np.where(swap, extra1, extra2)),
            (np.maximum(second, first), np.where(swap, extra2, extra1)),
        ):
            place = np.minimum(place, np.maximum(shares.ends.take(named + 1) * rest - 1, place - extra))
        now = rank_at.take((place / rest).astype(np.int64))
        right2, right1 = now == second, now == first
        begin = shares.ends.take(now) * rest + (((now > second) * weight2 + (now > first) * weight1).astype(np.int64) << shares.bits)
        part = shares.parts.take(now) * rest + ((right2 * weight2 + right1 * weight1).astype(np.int64) << shares.bits)
        low += width * begin.view(U64)
        width *= part.view(U64)
        ready = cut(low, width)
        code[ready] = code[ready] << WORD | words[np.minimum(next_word[ready], last)]
        next_word[ready] += 1
        low[ready] <<= WORD
        width[ready] <<= WORD
        steps[k] = now
        contexts.learn(now, right2, right1)
    rows = shares.known[np.ascontiguousarray(steps.T)].astype("<u4")
    for k, row in enumerate(rows):
        if zlib.crc32(row.tobytes()) != sums[k]:
            raise ValueError(f"block {k} of the segment is damaged")
    return rows.reshape(-1)[:total]
