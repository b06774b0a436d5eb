"""A minimal acyclic transducer: maps each word of a sorted list to its position in the list.

States that accept the same endings are one state, so common stems and endings are stored once.  Every
transition carries the number of words that sort before those behind it; the sum along a word's
path is the word's position.  Whole columns of words are looked up at once, byte by byte.
"""

from __future__ import annotations

import io
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Transitions sorted by ``keys`` (state * 256 + byte), and which states end a word."""

    keys: np.ndarray
    targets: np.ndarray
    ahead: np.ndarray
    final: np.ndarray
    root: int

    def positions(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word data[start:end] its position, or -1 when it is not in the list."""
        found = np.full(len(starts), -1, dtype=np.int64)
        if not len(self.keys):
            return found
        words = np.arange(len(starts))
        at, left = starts.astype(np.int64), (ends - starts).astype(np.int64)
        state, before = np.full(len(starts), self.root, dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        while len(words):
            key = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key
            words, at, left, edge = words[hit], at[hit] + 1, left[hit] - 1, edge[hit]
            state, before = self.targets[edge].astype(np.int64), before[hit] + self.ahead[edge]
            done = left == 0
            if done.any():
                ends_here = done & self.final[state]
                found[words[ends_here]] = before[ends_here]
                more = ~done
                words, at, left, state, before = words[more], at[more], left[more], state[more], before[more]
        return found

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys, targets=self.targets, ahead=self.ahead, final=self.final, root=self.root)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        with np.load(io.BytesIO(data)) as parts:
            return cls(parts["keys"], parts["targets"], parts["ahead"], parts["final"], int(parts["root"]))


def build(words: Iterable[bytes]) -> Transducer:
    """The transducer of distinct, non-empty words in ascending byte order.

    Only the path of the newest word is open.  Where the next word leaves it, the states behind that
    point can no longer change: each becomes an equal state that exists, or a new one.
    """
    known: dict[tuple, int] = {}
    size: list[int] = []  # words behind each finished state
    final: list[bool] = []
    keys: list[int] = []
    targets: list[int] = []
    ahead: list[int] = []
    path: list[list] = [[False]]  # per open state: whether it ends a word, then bytes and finished targets in turn
    last = b""

    def finish(node: list) -> int:
        signature = tuple(node)
        state = known.get(signature)
        if state is None:
            state = known[signature] = len(size)
            total = int(node[0])
            for byte, target in zip(node[1::2], node[2::2]):
                keys.append(state << 8 | byte)
                targets.append(target)
                ahead.append(total)
                total += size[target]
            size.append(total)
            final.append(node[0])
        return state

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = finish(path.pop())
            path[-1] += (last[len(path) - 1], state)

    for word in words:
        shared = 0
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        close(shared)
        path.extend([False] for _ in range(len(word) - shared))
        path[-1][0] = True
        last = word
    close(0)
    root = finish(path[0])
    return Transducer(np.array(keys, dtype=np.int64), np.array(targets, dtype=np.int32), np.array(ahead, dtype=np.int32),
                      np.array(final, dtype=bool), root)
