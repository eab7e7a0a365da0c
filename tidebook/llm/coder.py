"""Adaptive context-mixing range coder for sequences of token ids.

Ids are coded in blocks that can be read without each other.  For every id, the
contexts of the last one and the last two ids each predict the id that
followed them before.  How often such predictions have been right so far is
mixed into the chances of three events: the longer context is right, the
shorter one is, or neither.  In the last case the id is coded by how often it
occurs without any context, which a table shared by all blocks tells.  A range
coder turns the chances into 16-bit words.

All blocks given at once are coded side by side, one id of each per step, with
every model and coder state held in arrays.  The model learns after every few
steps, from all of their ids at once.
"""

from __future__ import annotations

from zlib import compress, decompress

import numpy as np
import pandas as pd

BLOCK_IDS = 2048
_SLOTS = 1024            # remembered contexts of each length in a block
_SIDE_BY_SIDE = 4096     # blocks coded together
_STEPS = 32              # ids of a block between two times of learning
_WEIGHTS = 8             # chances of the three events are fractions of 1 << _WEIGHTS
_SHARES = 24             # an id's chance without context is a fraction of 1 << _SHARES
_PARTS = _WEIGHTS + _SHARES
_NEAR = 7                # ids are looked up by stretches of 1 << _NEAR shares
_WORD = 16
_NARROW = 1 << 36        # a smaller range is widened by a word; all numbers stay exact as floats


class Frequencies:
    """The ids that occur, in ascending order, and the share of each."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares, self.ends = ids, shares, np.cumsum(shares)
        self.starts = self.ends - shares
        # The places that stretches of the shares begin in.
        self.near = np.searchsorted(self.ends, np.arange(0, 1 << _SHARES, 1 << _NEAR), side="right")

    @classmethod
    def count(cls, ids: np.ndarray) -> tuple[Frequencies, np.ndarray]:
        """The frequencies of ``ids``, and the place of each id among them."""
        places, found = pd.factorize(ids)
        order = np.argsort(found)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        free = (1 << _SHARES) - len(found)
        if free < 0:
            raise ValueError("too many different ids")
        counts = np.bincount(places, minlength=len(found))[order]
        shares = 1 + counts * free // max(len(ids), 1)
        shares[-1:] += (1 << _SHARES) - shares.sum()
        return cls(found[order].astype(np.uint32), shares), rank[places]

    def find(self, goal: np.ndarray) -> np.ndarray:
        """The places of the ids in whose shares ``goal`` lies."""
        places = self.near[goal >> _NEAR]
        beyond = np.flatnonzero(self.ends[places] <= goal)
        places[beyond] = np.searchsorted(self.ends, goal[beyond], side="right")
        return places

    def to_bytes(self) -> bytes:
        gaps = np.diff(self.ids.astype(np.int64), prepend=0)
        return compress(np.concatenate([gaps, self.shares]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        gaps, shares = np.frombuffer(decompress(data), "<u4").astype(np.int64).reshape(2, -1)
        return cls(np.cumsum(gaps).astype(np.uint32), shares)


class _Model:
    """What the blocks have seen: the ids that followed contexts, and how often they did again."""

    def __init__(self, n: int):
        self.blocks, self.row = n, np.arange(n)
        # The id that followed each context, times four, plus the trust in it (1 to 3; 0: none yet).
        self.after = [np.full(n * _SLOTS, -4, np.int32) for _ in range(2)]
        # Guesses and right ones for each context length, by trust and whether both agree.
        self.seen = [np.full((4, 2, n), 8) for _ in range(2)]
        self.right = [np.full((4, 2, n), 1) for _ in range(2)]

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Mix the chances in every state: of the longer context, and of either one."""
        long, short = ((r << _WEIGHTS) // s for r, s in zip(self.right, self.seen))
        long[0] = short[0] = 0
        first = np.empty((4, 4, 2, self.blocks), np.int64)
        first[:, :, 0] = long[:, None, 0]
        first[:, :, 1] = (long[:, None, 1] + short[:, 1]) >> 1
        either = first.copy()
        either[:, :, 0] += ((1 << _WEIGHTS) - first[:, :, 0]) * short[:, 0] >> _WEIGHTS
        most = (1 << _WEIGHTS) - 1
        return np.minimum(first, most).ravel(), np.minimum(either, most).ravel()

    def guess(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """For both contexts their slots and what they hold, and the state that tells their chances."""
        row = self.row[:last.shape[-1]]
        long = (last * 37 + before & _SLOTS - 1) * self.blocks + row
        short = (last & _SLOTS - 1) * self.blocks + row
        two, one = self.after[0][long], self.after[1][short]
        state = ((two & 3) * 8 + (one & 3) * 2 + (two >> 2 == one >> 2)) * self.blocks + row
        return long, short, two, one, state

    def learn(self, ids: np.ndarray, *guesses: np.ndarray) -> None:
        """Remember ``ids``, in the order of steps, and whether they were guessed."""
        long, short, two, one, state = guesses

        def count(states: np.ndarray, axis: int) -> np.ndarray:
            return np.bincount(states, minlength=self.blocks * 32).reshape(4, 4, 2, -1).sum(axis)

        for axis, after, seen, right, slot, found in zip(
                (1, 0), self.after, self.seen, self.right, (long, short), (two, one)):
            hit = found >> 2 == ids
            seen += count(state, axis)
            right += count(state[hit], axis)
            sure = found & 3
            kept = np.where(hit, found + (sure < 3), found - 1)
            after[slot] = np.where(hit | (sure > 1), kept, ids << 2 | 1)


def _groups(lengths: np.ndarray):
    """The first of every few steps, the one after the last, and how many blocks, longest first, take part.

    A block that ends in between is filled up with zeros.
    """
    for begin in range(0, lengths[0], _STEPS):
        yield begin, begin + _STEPS, int(np.searchsorted(-lengths, -begin, side="left"))


def _encode(ids: np.ndarray, lengths: np.ndarray, known: Frequencies) -> tuple[np.ndarray, np.ndarray]:
    """The words of each block and their number; ``ids`` has two rows of zeros, then a row per step."""
    blocks = len(lengths)
    model = _Model(blocks)
    # A word may exceed 16 bits until its excess is carried to the one before it.
    words, at = np.zeros((len(ids) * 9 // 4 + 4, blocks), np.uint32), np.zeros(blocks, np.int64)
    low, wide = np.zeros(blocks, np.int64), np.full(blocks, 1 << 3 * _WORD)
    for begin, end, n in _groups(lengths):
        now = ids[begin + 2:end + 2, :n]
        chances = model.weigh()
        guesses = model.guess(ids[begin:end, :n], ids[begin + 1:end + 1, :n])
        _, _, two, one, state = guesses
        first, either = (c[state] for c in chances)
        rest = (1 << _WEIGHTS) - either
        start, size = (either << _SHARES) + rest * known.starts[now], rest * known.shares[now]
        shorter = np.nonzero((one >> 2 == now) & (first < either))
        start[shorter] = first[shorter] << _SHARES
        size[shorter] = (either[shorter] - first[shorter]) << _SHARES
        longer = np.nonzero((two >> 2 == now) & (first > 0))
        start[longer], size[longer] = 0, first[longer] << _SHARES
        for step_start, step_size in zip(start, size):
            part = wide[:n] >> _PARTS
            low[:n] += part * step_start
            wide[:n] = part * step_size
            short = np.flatnonzero(wide[:n] < _NARROW)
            while len(short):
                settled = low[short]
                words[at[short], short] = settled >> 2 * _WORD
                at[short] += 1
                low[short] = (settled & ((1 << 2 * _WORD) - 1)) << _WORD
                wider = wide[short] << _WORD
                wide[short] = wider
                short = short[wider < _NARROW]
        model.learn(now.ravel(), *map(np.ravel, guesses))
    words[at, model.row] = (low + (1 << 2 * _WORD) - 1) >> 2 * _WORD
    for place in range(at.max(), 0, -1):
        words[place - 1] += words[place] >> _WORD
    return words[:at.max() + 1].astype("<u2"), at + 1


def _decode(words: np.ndarray, lengths: np.ndarray, known: Frequencies) -> np.ndarray:
    """Ids as ``_encode`` takes them."""
    blocks = len(lengths)
    model, at = _Model(blocks), np.full(blocks, 3)
    ids = np.zeros((-(-lengths[0] // _STEPS) * _STEPS + 2, blocks), np.int64)
    code = (words[0] * 2.0**_WORD + words[1]) * 2.0**_WORD + words[2]
    wide = np.full(blocks, 2.0**(3 * _WORD))
    for begin, end, n in _groups(lengths):
        firsts, eithers = (c * 2.0**_SHARES for c in model.weigh())
        guesses = []
        for step in range(begin, end):
            guesses.append(model.guess(ids[step, :n], ids[step + 1, :n]))
            _, _, two, one, state = guesses[-1]
            either = eithers[state]
            part = np.floor(wide[:n] * 2.0**-_PARTS)
            goal = np.minimum(np.floor(code[:n] / part), 2.0**_PARTS - 1)
            rest = 2.0**_WEIGHTS - either * 2.0**-_SHARES
            now = known.find((np.maximum(goal - either, 0) / rest).astype(np.int64))
            start, size = either + rest * known.starts[now], rest * known.shares[now]
            hit = np.flatnonzero(goal < either)
            first = firsts[state[hit]]
            longer = goal[hit] < first
            now[hit] = np.where(longer, two[hit], one[hit]) >> 2
            start[hit] = np.where(longer, 0, first)
            size[hit] = np.where(longer, first, either[hit] - first)
            ids[step + 2, :n] = now
            code[:n] -= part * start
            wide[:n] = part * size
            short = np.flatnonzero(wide[:n] < _NARROW)
            while len(short):
                # Only a damaged block, which its reader finds, exceeds the range or the words there are.
                code[short] = (np.minimum(code[short], _NARROW) * 2.0**_WORD
                               + words[np.minimum(at[short], len(words) - 1), short])
                at[short] += 1
                wider = wide[short] * 2.0**_WORD
                wide[short] = wider
                short = short[wider < _NARROW]
        model.learn(ids[begin + 2:end + 2, :n].ravel(), *map(np.concatenate, zip(*guesses)))
    return ids


def encode(blocks: list[np.ndarray], known: Frequencies) -> list[bytes]:
    """Each block, given as places of its ids in ``known``, as coded bytes."""
    coded: list[bytes] = [b""] * len(blocks)
    order = sorted((i for i in range(len(blocks)) if len(blocks[i])), key=lambda i: -len(blocks[i]))
    for at in range(0, len(order), _SIDE_BY_SIDE):
        chosen = order[at:at + _SIDE_BY_SIDE]
        lengths = np.array([len(blocks[i]) for i in chosen])
        ids = np.zeros((len(chosen), -(-lengths[0] // _STEPS) * _STEPS + 2), np.int64)
        for row, i in enumerate(chosen):
            ids[row, 2:lengths[row] + 2] = blocks[i]
        words, sizes = _encode(np.ascontiguousarray(ids.T), lengths, known)
        for row, (i, size) in enumerate(zip(chosen, sizes)):
            coded[i] = words[:size, row].tobytes()
    return coded


def decode(coded: list[bytes], lengths: list[int], known: Frequencies) -> list[np.ndarray]:
    """The ids of each block, given how many it has."""
    blocks: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(coded)
    order = sorted((i for i in range(len(coded)) if lengths[i]), key=lambda i: -lengths[i])
    for at in range(0, len(order), _SIDE_BY_SIDE):
        chosen = order[at:at + _SIDE_BY_SIDE]
        some = np.array([lengths[i] for i in chosen])
        # Three more words than were written are read ahead at most.
        words = np.zeros((len(chosen), max(len(coded[i]) for i in chosen) // 2 + 3), np.uint16)
        for row, i in enumerate(chosen):
            part = np.frombuffer(coded[i], "<u2")
            words[row, :len(part)] = part
        ids = np.ascontiguousarray(_decode(np.ascontiguousarray(words.T), some, known)[2:].T)
        for row, i in enumerate(chosen):
            blocks[i] = known.ids[ids[row, :some[row]]]
    return blocks
