"""Deterministic hash-based sampling by key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**48


def in_sample(key: str, rate: float) -> Column:
    """Return true for about `rate` of all keys, consistently across a key's rows and retries."""
    return (
        F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_HASH_BUCKETS))
        < rate * _HASH_BUCKETS
    )
