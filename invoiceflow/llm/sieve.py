"""Sets of 64-bit values as bits of bounded size, to be sent to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Sieve:
    """Which 64-bit values may be in a set: one bit for all values that start alike."""

    bits: np.ndarray
    size: int

    def keep(self, values: np.ndarray) -> np.ndarray:
        at = values >> np.uint64(64 - self.size)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def sieve(values: DataFrame, largest: int = 28) -> Sieve:
    """A sieve for the column ``value``, of 2 ** ``largest`` bits (32 MB) at most, however many values there are."""
    size = min(largest, max(12, values.count().bit_length() + 6))
    at = F.shiftrightunsigned("value", 64 - size)
    rows = (values.select(F.shiftright(at, 6).alias("word"), at.bitwiseAND(63).cast("int").alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[np.asarray(rows["word"])] = np.asarray(rows["bits"]).view(np.uint64)
    return Sieve(bits, size)
