"""Seeded key hash used for samples, shuffles and folds.

The hash of a key is the first 8 hex digits of md5 over the text
``'<seed>:<key>'``, read as an unsigned integer in [0, 2^32). It depends only
on the key, so samples, orders and folds built on it do not change with
partitioning or file layout, and copies of a row (which share the key) always
land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def key_hash(key: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of ``key`` under ``seed``, as bigint."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fold(key: Column | str, folds: int, seed: int = 42) -> Column:
    """Fold number in [0, folds) of ``key``: its hash modulo ``folds``."""
    return F.pmod(key_hash(key, seed), F.lit(folds)).cast("int")
