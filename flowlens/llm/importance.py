"""Draw documents that resemble a target collection, by importance resampling.

Texts are cut into words by one byte table: it lower-cases A-Z and turns every
separator into a space, which works on UTF-8 as it is. Runs of words are hashed
into buckets, by carrying a word's checksum on into the next one. Buckets that the
target uses more than the documents do add to a document's weight; weights with
seeded Gumbel noise on top give a sample without replacement.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.workers import map_batches
from flowlens.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 2
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


def word_list(text: bytes) -> list[bytes]:
    """Words of ASCII letters and digits and non-ASCII characters, in lower case."""
    return text.translate(_TABLE).split()


def feature_buckets(words: list[bytes], buckets: int = BUCKETS,
                    longest: int = LONGEST_RUN) -> np.ndarray:
    """The bucket of every run of up to ``longest`` words: its CRC-32 modulo ``buckets``."""
    if not words:
        return np.zeros(0, dtype=np.int64)
    runs = list(map(crc32, words))
    found = [runs]
    for more in range(1, min(longest, len(words))):
        runs = list(map(crc32, words[more:], map(crc32, repeat(b" "), runs)))
        found.append(runs)
    return np.array([crc for runs in found for crc in runs], dtype=np.int64) % buckets


def _texts(batch: pa.RecordBatch, place: int) -> Iterator[bytes]:
    for text in batch.column(place).cast(pa.large_binary()):
        buffer = text.as_buffer()
        yield buffer.to_pybytes() if buffer else b""


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket (``bucket``, ``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for value in _texts(batch, 0):
                total.update(feature_buckets(word_list(value), buckets).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())],
            names=["bucket", "n"])

    return map_batches(docs.select(F.col(text)), count, "bucket int, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """What a feature of each bucket adds to a document's weight.

    This is the logarithm, in thousandths, of how much more often the target
    uses the bucket; each bucket counts one feature more than it has. The list
    has ``buckets`` entries, however large the tables are.
    """
    s, t = np.zeros(buckets), np.zeros(buckets)
    for rows, counts in ((docs, s), (target, t)):
        for bucket, n in bucket_counts(rows, buckets=buckets).collect():
            counts[bucket] = n
    odds = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(odds)).astype(np.int64).tolist()


def weigh(docs: DataFrame, gains: list[int], id_column: str = "doc_id") -> DataFrame:
    """Each document's ``n_words``, ``n_features`` and ``weight``, the floored mean of its gains."""
    shared = docs.sparkSession.sparkContext.broadcast(np.array(gains, dtype=np.int64))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = []
            for value in _texts(batch, 1):
                words = word_list(value)
                found = feature_buckets(words, len(gain))
                rows.append((len(words), len(found), int(gain[found].sum()) // max(len(found), 1)))
            counts = np.array(rows, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.ascontiguousarray(counts.T))],
                names=["id", "n_words", "n_features", "weight"])

    return map_batches(
        docs.select(F.col(id_column).cast("bigint").alias("id"), "text"), sum_up,
        "id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel-distributed noise in thousandths, decided by the seed and the key."""
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED,
             least_words: int = LEAST_WORDS, id_column: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents, those like ``target`` more often.

    Returns every document's id, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3... by falling score for drawn documents, ties by id;
    null for others. Documents with fewer than ``least_words`` words are not
    drawn and don't count for the percentage. Null texts have no words. Rows
    with the same id have the same noise, and null ids come last in ties. With
    an empty target all buckets count as equally wanted.
    """
    weighed = weigh(docs, bucket_gains(docs, target), id_column)
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))
    able = F.col("n_words") >= least_words
    # Scores are whole thousandths, so there are some ten thousand of them at most.
    steps = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranked = steps.select(
        F.col("score").alias("s"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(every) * percent / 100).alias("drawn")).where("before < drawn")
    tied = Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last(), "weight", "n_features")
    candidates = scored.join(F.broadcast(ranked), able & (F.col("score") == F.col("s")), "left")
    chosen = candidates.where("s IS NOT NULL").withColumn(
        "place", F.col("before") + F.row_number().over(tied))
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    return chosen.select(*columns, F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias(
        "rank")).unionByName(candidates.where("s IS NULL").select(
            *columns, F.lit(None).cast("bigint").alias("rank")))
