"""Reproducible random draws keyed by (seed, purpose, row id).

A draw hashes its key with xxHash64, so the value of a row never depends on how the rows are
partitioned or on which executor computes them, unlike ``rand(seed)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1_000_000


def draw(seed: int, purpose: str, row_id, n: int) -> Column:
    """Uniform integer in ``0 .. n-1``."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), rid), F.lit(n)).cast("int")


def chance(seed: int, purpose: str, row_id, p: float) -> Column:
    """True with probability ``p``."""
    return draw(seed, purpose, row_id, _SCALE) < F.lit(int(round(p * _SCALE)))


def pick(values: list[str], seed: int, purpose: str, row_id) -> Column:
    """One of ``values``, uniformly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw(seed, purpose, row_id, len(values)) + 1)
