"""Repeatable random draws.

``uniform`` derives a number in [0, 1) from a hash of the seed, a row key and
a purpose string. Unlike ``rand(seed)`` it does not depend on how rows are
partitioned, so a recomputed task (for example after a lost executor) and a
run at another partition count give the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = float(2 ** 32)


def uniform(seed: int, purpose: str, *keys) -> Column:
    """First 8 hex digits of md5('<seed>:<key...>:<purpose>') divided by 2**32."""
    parts = [F.lit(str(seed))]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    parts.append(F.lit(purpose))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_TO_32)


def draw_int(seed: int, purpose: str, upper, *keys) -> Column:
    """A uniform integer in [0, upper)."""
    upper = F.lit(upper) if isinstance(upper, int) else upper
    return F.floor(uniform(seed, purpose, *keys) * upper).cast("bigint")
