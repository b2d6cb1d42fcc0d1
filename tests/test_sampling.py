"""Key-hash samples, seeded orders and draws with replacement."""

from __future__ import annotations

import hashlib

from flowlens.functions.hashing import key_hash


def py_hash(key: int, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def keys_frame(spark, keys):
    return spark.createDataFrame([(k, f"row{k}") for k in keys], "k bigint, payload string")


def test_hash_matches_md5_definition(spark):
    keys = [0, 1, 42, 10**12 + 7, -5]
    got = {r.k: r.h for r in keys_frame(spark, keys).select("k", key_hash("k").alias("h")).collect()}
    assert got == {k: py_hash(k) for k in keys}
