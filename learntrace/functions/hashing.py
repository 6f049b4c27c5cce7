"""Deterministic per-key random numbers, equal in Spark and in SQL engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_from_key(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the md5 of the text ``'seed:key'``.

    The first 8 hex digits of the digest are read as an unsigned integer and
    divided by 2^32, so the value depends only on seed and key, never on
    partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
