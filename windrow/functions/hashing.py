"""Deterministic hash-based sampling and bucketing, so task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """Hash `seed` and `cols` to a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *cols), 64 - _DOUBLE_BITS
    )
    return bits / float(2**_DOUBLE_BITS)


def hash_bucket(num_buckets: int, *cols: Column | str) -> Column:
    """Hash `cols` to a uniformly distributed bucket index in [0, `num_buckets`)."""
    return pmod(xxhash64(*cols), num_buckets).cast("int")
