"""Content hashes used for repeatable sampling, splitting and deduplication.

Sampling and splitting must give the same rows whatever the partitioning
or file layout, so decisions are drawn from a seeded hash of a row's
content instead of a random number generator. Null flags are hashed next
to each value because Spark's hashes skip nulls, which would otherwise make
``('x', null)`` and ``(null, 'x')`` hash alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def row_fingerprint(cols: Sequence[str], seed: int) -> Column:
    """Seeded 64-bit xxhash of the given columns, nulls told apart from values."""
    parts: list[Column] = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit(seed), *parts)


def uniform_from_hash(h: Column) -> Column:
    """Map a 64-bit hash to a double uniform on [0, 1)."""
    mask = (1 << _MANTISSA_BITS) - 1
    return h.bitwiseAND(F.lit(mask)).cast("double") / F.lit(float(1 << _MANTISSA_BITS))
