"""Exact search for the vectors with the largest inner products.

Vectors and queries are dealt over a grid of tasks. Each task holds one shard of
the vectors in memory and lets its queries pass by: tiles of the shard are
multiplied with a block of queries, and only products that beat a query's list so
far are looked at. The lists that a query gets from all shards are merged as a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.workers import map_batches
from flowlens.session import materialize

#: Components are kept as whole multiples of 1 / SCALE.
SCALE = 1024
SHARD_BYTES = 128_000_000
QUERIES_AT_ONCE = 1024
FIRST_TILE, LARGEST_TILE = 256, 8192
#: So many lists of a query are merged at once.
MERGED = 16
#: A longer vector's product with another could pass 64 bits.
_LONGEST = float(2 ** 31)


def _usable(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """Id and scaled vector of the rows that can take part, as whole doubles."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector), lambda x: F.coalesce(
        F.abs(x.cast("double")) * scale < _LONGEST, F.lit(False)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return vectors.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(id_column).cast("bigint").alias("id"), whole.alias("vector")).where(
        length < _LONGEST ** 2)


def _grid(vectors: int, queries: int, bytes_each: int, tasks: int) -> tuple[int, int]:
    """Shards and groups of queries, so that shards fit in memory and little is sent twice."""
    groups = max(1, round(math.sqrt(tasks * queries / max(vectors, 1))))
    return max(math.ceil(tasks / groups), math.ceil(vectors * bytes_each / SHARD_BYTES)), groups


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt((vectors * vectors).sum(axis=1).max(initial=0)))


def _exact_kind(largest: float) -> type:
    """The fastest number type in which sums of products up to ``largest`` are exact."""
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


class Shard:
    """Vectors in ascending id order that queries are compared with."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors, self._longest = ids, vectors, _longest(vectors)

    def top(self, own: np.ndarray, queries: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` largest products of each query, without those with the query's own id.

        Returns query number, vector id and product, ordered by query and rank.
        """
        kind = _exact_kind(self._longest * _longest(queries))
        never = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        queries, n = queries.astype(kind), len(self._ids)
        row, found, score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.full(len(queries), never, dtype=kind)
        low, size = 0, FIRST_TILE
        while low < n:
            ids = self._ids[low:low + size]
            products = queries @ self._vectors[low:low + size].astype(kind).T
            first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
            for i in np.flatnonzero(first < last):
                products[i, first[i]:last[i]] = never
            # Later vectors have larger ids, so they need more than the list's last product.
            r, c = np.nonzero(products > least[:, None])
            row, found = np.concatenate([row, r]), np.concatenate([found, ids[c]])
            score = np.concatenate([score, products[r, c].astype(np.int64)])
            order = np.lexsort((found, -score, row))
            counts = np.bincount(row, minlength=len(queries))
            starts = np.cumsum(counts) - counts
            order = order[np.arange(len(order)) - np.repeat(starts, counts) < k]
            row, found, score = row[order], found[order], score[order]
            ends = np.cumsum(np.minimum(counts, k))
            full = np.flatnonzero(counts >= k)
            least[full] = score[ends[full] - 1]
            low, size = low + size, min(2 * size, LARGEST_TILE)
        return row, found, score


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE,
                       id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Components are first turned into ``floor(scale * x)``, so products are
    exact whole numbers. Returns ``query_id``, ``rank`` (from 1), the vector's
    id and ``score``; ties go to the smaller id. A vector isn't compared with a
    query of the same id. With fewer vectors, all are listed.

    Rows without an id, null vectors, vectors with a null, NaN or infinite
    component, and those too long for products of 64 bits take no part. Of
    vectors of different lengths, the shorter ends in zeros. Rows that share an
    id are candidates each; equal queries are answered once.
    """
    some = _usable(vectors, id_column, vector, scale)
    asked = materialize(_usable(queries, id_column, vector, scale).distinct())
    n, width = some.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_asked, longest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, longest or 0)
    shards, groups = _grid(n, n_asked, 8 * width + 8,
                           2 * vectors.sparkSession.sparkContext.defaultParallelism)

    def dealt(rows: DataFrame, own: str, others: str, query: bool) -> DataFrame:
        """Each row to its own line of the grid, and to all tasks on it."""
        count = {"shard": shards, "queries": groups}
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count[own])).cast("int")).withColumn(
            others, F.explode(F.sequence(F.lit(0), F.lit(count[others] - 1)))).select(
            (F.col("shard") * groups + F.col("queries")).cast("int").alias("task"), "shard",
            F.lit(query).alias("query"), "id", "vector",
            (F.xxhash64("vector") if query else F.lit(None).cast("bigint")).alias("key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        shard = None
        for batch in batches:
            held = int(np.count_nonzero(~batch.column(2).to_numpy(zero_copy_only=False)))
            if held:  # the shard's own vectors come first
                part = batch.slice(0, held)
                parts.append((part.column(3).to_numpy(), _matrix(part.column(4), width)))
            if held < batch.num_rows and shard is None:
                shard = Shard(np.concatenate([np.zeros(0, np.int64), *(i for i, _ in parts)]),
                              np.concatenate([np.zeros((0, width)), *(m for _, m in parts)]))
                parts.clear()
            for low in range(held, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(low, QUERIES_AT_ONCE)
                row, found, score = shard.top(
                    part.column(3).to_numpy(), _matrix(part.column(4), width), k)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                top = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array(score), pa.array(-found)], names=["score", "before"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), part.column(3), part.column(5), top],
                    names=["shard", "id", "key", "top"])

    placed = dealt(some, "shard", "queries", False).unionByName(
        dealt(asked, "queries", "shard", True)).repartitionById(shards * groups, F.col("task"))
    lists = map_batches(
        placed.sortWithinPartitions("query", "id"), search,
        "shard int, id bigint, key bigint, top array<struct<score:bigint,before:bigint>>")
    while True:
        lists = lists.groupBy("id", "key", F.floor(F.col("shard") / MERGED).alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("top")), asc=False), 1, k).alias("top"))
        shards = math.ceil(shards / MERGED)
        if shards <= 1:
            break
    return lists.select(F.col("id").alias("query_id"), F.posexplode("top").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), (-F.col("hit.before")).alias(id_column),
        "hit.score")
