"""A keyed permutation of an integer range of any size, using a Feistel network (Black and Rogaway, 2002)."""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count
from math import isqrt

ROUNDS = 10


class FeistelPermutation:
    """A permutation of ``range(size)`` determined by a secret ``key`` and a public ``tweak``."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = isqrt(size - 1) + 1
        self._keyed = blake2b(f"{size}:{len(tweak)}:{tweak}".encode(), key=key)

    def followers(self, value: int, step: int = 1) -> Iterator[int]:
        """Iterate cyclically over the successors of ``value`` in permuted order, or its predecessors if ``step`` is -1.

        Mapping each value that satisfies a predicate to its first successor that also does gives a permutation of
        those values. It has no fixed points unless only one value satisfies the predicate.
        """
        return (
            self.backward(position % self._size)
            for position in count(self.forward(value) + step, step)
        )

    def forward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_idx in range(ROUNDS):
                left, right = right, (left + self._noise(round_idx, right)) % self._side
            if (value := left * self._side + right) < self._size:
                return value

    def backward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_idx in reversed(range(ROUNDS)):
                left, right = (right - self._noise(round_idx, left)) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def _noise(self, round_idx: int, half_block: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d:%d" % (round_idx, half_block))
        return int.from_bytes(hasher.digest())
