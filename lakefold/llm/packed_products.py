"""Exact inner products of integer vectors, several at each multiplication.

The components of a few vectors are made non-negative and set side by side in the
fields of one wide integer. Multiplying it with a component of another vector
multiplies all of them, and the sum over the components holds their inner products
in the same fields. The integers stay below 2**53, so doubles hold them exactly and
one matrix product of doubles does all the multiplications. Where a product alone
needs more room than MOST_BITS, Python's integers take over, which have no bound.
"""

from __future__ import annotations

import numpy as np

DOUBLE_BITS = 53
MOST_BITS = 40


class PackedVectors:
    """The rows of ``numbers``, doubles without fractions, packed for products with others."""

    def __init__(self, numbers: np.ndarray):
        self.rows = len(numbers)
        self.low = numbers.min(initial=0)
        self.numbers = numbers
        self.width = 0

    def _pack(self, width: int) -> None:
        """Lay out fields of ``width`` bits: field f of column c is row f * columns + c."""
        self.width, fields = width, DOUBLE_BITS // width
        columns = -(-self.rows // fields)
        packed = np.zeros((columns, self.numbers.shape[1]))
        for field in range(fields):
            part = self.numbers[field * columns:(field + 1) * columns]
            packed[:len(part)] += (part - self.low) * 2.0 ** (width * field)
        self.packed = packed.T

    def products(self, others: np.ndarray) -> np.ndarray:
        """The inner product of each of ``others`` (rows of doubles) with each packed vector."""
        if not len(others) or not self.rows:
            return np.zeros((len(others), self.rows), dtype=np.int64)
        highest = self.numbers.max(initial=0) - self.low
        most = max(np.abs(others).sum(axis=1).max() * highest, 1.0)
        if not most < 2.0 ** (MOST_BITS - 1):
            return _integers(others) @ _integers(self.numbers).T
        width = int(most).bit_length() + 1
        if width > self.width:
            self._pack(width)
        # Half of each field's range is added, so that negative sums don't borrow from the next field.
        half, fields = 1 << (self.width - 1), DOUBLE_BITS // self.width
        total = (others @ self.packed + float(sum(half << (self.width * f) for f in range(fields)))).astype(np.int64)
        mask = (1 << self.width) - 1
        unpacked = np.concatenate([(total >> (self.width * f)) & mask for f in range(fields)], axis=1)
        return unpacked[:, :self.rows] - half + (others.sum(axis=1) * self.low).astype(np.int64)[:, None]


def _integers(numbers: np.ndarray) -> np.ndarray:
    exact = np.empty(numbers.shape, dtype=object)
    exact[:] = [[int(x) for x in row] for row in numbers.tolist()]
    return exact
