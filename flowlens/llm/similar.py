"""Exact near-duplicate groups by word-shingle similarity, with T-occurrence search.

Documents are similar when their sets of 5-word shingles have a Jaccard
similarity of 0.75 or more. The search narrows down in exact steps:

1. Documents with equal sets count once.
2. Inverted lists tell which shingles occur in several sets. A document can
   only have a partner if three quarters of its shingles do.
3. Documents that share one of their first shingles (rarest first, as many as a
   partner could lack, and one more) form families; similar ones are always in
   the same family. Passages that many documents quote come last in this order,
   so they don't tie unrelated documents together.
4. Inside a family, each document searches the inverted lists: the short ones
   are merged, and candidates with enough occurrences are looked up in the
   long ones by binary search. Lists that many of the sets share are counted for
   all pairs at once. Only links that join two groups are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import words as W
from flowlens.llm.graph import connected_components
from flowlens.llm.passages import keyed
from flowlens.llm.workers import map_batches
from flowlens.session import materialize

SHINGLE = 5
#: Similar means 100 * common >= PERCENT * united.
PERCENT = 75
FAMILY_BLOCK = 1024
#: Shingles that over one in so many sets of a search hold are counted as a matrix product,
WIDE_SHARE = 32
#: with so many columns at a time.
WIDE_AT_ONCE = 1024
#: Slots that tell how common shingles are; a slot takes one byte in each worker.
RARITY_SLOTS = 1 << 23
#: Shingles in fewer sets all count as equally rare.
COMMON = 4
_SHARED = -1  # stands for the documents of a slice that hold a shingle together


def _least_common(size: np.ndarray) -> np.ndarray:
    """How many shingles a set of ``size`` must share with any similar set."""
    return -(-PERCENT * size // 100)


def _shingle_sets(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, shingle) pairs of a slice, sorted."""
    at, grams = words.grams(SHINGLE)
    doc = words.doc_of()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    grams = np.concatenate([grams, W.span_hashes(
        words.hash, words.first[short], words.first[short + 1])])
    doc = np.concatenate([doc, short])
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return doc[new], grams[new]


def _set_keys(doc: np.ndarray, grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit hash of each document's set; the hash is never negative."""
    size = np.bincount(doc, minlength=n)
    total = np.concatenate([[np.uint64(0)], np.cumsum(W.mix(grams), dtype=np.uint64)])
    ends = np.concatenate([[0], np.cumsum(size)])
    key = W.mix(total[ends[1:]] - total[ends[:-1]] + size.astype(np.uint64)) >> np.uint64(1)
    return size, key.astype(np.int64)


def shingle_counts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document's number of distinct shingles and the key of its set.

    Columns ``id``, ``text_key`` (a hash of the text), ``size`` and ``key``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch), fold_case=True):
                size, key = _set_keys(*_shingle_sets(words), len(words.rows))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(int(words.rows[0]), len(size)) for c in (0, 1)),
                     pa.array(size), pa.array(key)], names=["id", "text_key", "size", "key"])

    return map_batches(keyed(docs, id_column), count,
                       "id bigint, text_key bigint, size bigint, key bigint")


def _packed(bucket: np.ndarray, key: np.ndarray, size: np.ndarray,
            grams: np.ndarray) -> pa.RecordBatch:
    """Postings as one row per bucket, with their columns as packed 64-bit numbers."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    found, heads = np.unique(bucket, return_index=True)
    offsets = pa.py_buffer((np.append(heads, len(bucket)) * 8).astype(np.int32))
    columns = [pa.BinaryArray.from_buffers(pa.binary(), len(found), [
        None, offsets, pa.py_buffer(np.ascontiguousarray(c[order]).view(np.uint8))])
        for c in (key, size, grams.view(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *columns],
                                      names=["bucket", "key", "size", "gram"])


_PACKED = "bucket int, key binary, size binary, gram binary"


def _unpacked(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The key, size and gram columns of all postings of a partition."""
    parts: list[list[np.ndarray]] = [[], [], []]
    for batch in batches:
        for column, part in zip(batch.columns[1:], parts):
            part.extend(np.frombuffer(v.as_buffer(), dtype=np.int64) for v in column)
    return [np.concatenate(part) if part else np.zeros(0, np.int64) for part in parts]


def _is_file_scan(docs: DataFrame) -> bool:
    """Whether rows come straight from files, at most filtered and projected."""
    plan = docs._jdf.queryExecution().optimizedPlan()
    if not plan.deterministic():
        return False
    while plan.getClass().getSimpleName() in ("Project", "Filter"):
        plan = plan.children().head()
    return (plan.getClass().getSimpleName() == "LogicalRelation"
            and plan.relation().getClass().getSimpleName() == "HadoopFsRelation")


@contextmanager
def _steady_splits(spark: SparkSession) -> Iterator[None]:
    """Cut files alike in all readings, even if executors come or go between them."""
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(name)


def _postings(docs: DataFrame, buckets: int, shared: bool) -> DataFrame:
    """Postings of all sets, in two kinds.

    Shingles that several documents of one slice hold are known to be shared;
    with ``shared`` their postings go straight to their documents' buckets.
    Without it the others go to the shingles' buckets, and of the shared ones
    a single posting per slice, so that frequent shingles stay small there.
    Both readings must cut ``docs`` into the same slices.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch), fold_case=True):
                doc, grams = _shingle_sets(words)
                size, key = _set_keys(doc, grams, len(words.rows))
                once = np.zeros(len(size), dtype=bool)
                once[np.unique(key, return_index=True)[1]] = True
                doc, grams = doc[once[doc]], grams[once[doc]]
                if not len(doc):
                    continue
                _, first, which, times = np.unique(
                    grams, return_index=True, return_inverse=True, return_counts=True)
                many = times[which] > 1
                if shared:
                    doc, grams = doc[many], grams[many]
                    if len(doc):
                        yield _packed(key[doc] % buckets, key[doc], size[doc], grams)
                    continue
                owner = np.where(many, _SHARED, key[doc])
                use = ~many
                use[first] = True
                yield _packed(grams[use] % np.uint64(buckets), owner[use], size[doc][use], grams[use])

    return map_batches(docs.select("text").select(F.lit(0).alias("none"), "text"), post, _PACKED)


def _shared_sets(docs: DataFrame, buckets: int) -> DataFrame:
    """The sets that can have a partner: key, size and their shared shingles in hash order.

    Computed once. The texts are read twice; unless they come straight from
    files, they are kept first, as a shuffle may deal them out anew.
    """
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, size, gram = _unpacked(batches)
        if not len(key):
            return
        order = np.lexsort((key, gram))
        key, size, gram = key[order], size[order], gram[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = gram[1:] != gram[:-1]
        heads = np.flatnonzero(new)
        # Sorted by key, a shingle has several owners if its first and last differ.
        last = np.append(heads[1:], len(key)) - 1
        several = (key[heads] != key[last]) | (key[heads] == _SHARED)
        use = several[np.cumsum(new) - 1] & (key != _SHARED)
        if use.any():
            yield _packed(key[use] % buckets, key[use], size[use], gram[use])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, size, gram = _unpacked(batches)
        gram = gram.view(np.uint64)
        order = np.lexsort((gram, key))
        key, size, gram = key[order], size[order], gram[order]
        new = np.ones(len(key), dtype=bool)  # equal sets in different slices post twice
        new[1:] = (key[1:] != key[:-1]) | (gram[1:] != gram[:-1])
        key, size, gram = key[new], size[new], gram[new]
        keys, heads, counts = np.unique(key, return_index=True, return_counts=True)
        for i in np.flatnonzero(counts >= _least_common(size[heads])) if len(keys) else ():
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i]]), pa.array([size[heads[i]]]),
                 pa.array([gram[heads[i]:heads[i] + counts[i]].view(np.int64)])],
                names=["key", "size", "grams"])

    docs = docs.select("text")
    if not _is_file_scan(docs):
        docs = materialize(docs)
    lists = _postings(docs, buckets, shared=False).repartition(buckets, "bucket")
    found = map_batches(lists, share, _PACKED).unionByName(_postings(docs, buckets, shared=True))
    with _steady_splits(docs.sparkSession):
        return materialize(map_batches(found.repartition(buckets, "bucket"), gather,
                                       "key bigint, size bigint, grams array<bigint>"))


def _common_in_wide_lists(owner: np.ndarray, gram: np.ndarray, wide: np.ndarray, n: int) -> np.ndarray:
    """How many of the ``wide`` shingles every two sets share, as a matrix product."""
    column = np.cumsum(wide) - 1
    use = wide[gram]
    order = np.argsort(column[gram[use]], kind="stable")
    owner, column = owner[use][order], column[gram[use]][order]
    common = np.zeros((n, n), dtype=np.float32)
    for low in range(0, int(wide.sum()), WIDE_AT_ONCE):
        part = slice(*np.searchsorted(column, (low, low + WIDE_AT_ONCE)))
        held = np.zeros((n, WIDE_AT_ONCE), dtype=np.float32)
        held[owner[part], column[part] - low] = 1
        common += held @ held.T
    return common


def search_links(sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets, as few as join them to the same groups.

    ``sets`` hold each set's shared shingles; ``sizes`` count all shingles.
    Shingles that a good part of the sets hold are counted for all pairs at
    once; near copies have mostly such shingles.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    order = np.argsort(gram, kind="stable")
    lists = owner[order]
    length = np.bincount(gram)
    start = np.cumsum(length) - length
    wide = (length > 16) & (length * WIDE_SHARE > n)
    in_wide = _common_in_wide_lists(owner, gram, wide, n) if wide.any() else None
    group, links = np.arange(n), []
    for x in range(1, n):
        mine = gram[bounds[x]:bounds[x + 1]]
        needed = int(_least_common(sizes[x]))
        if in_wide is None:
            known = np.zeros(x, dtype=np.int64)
        else:
            known, mine = in_wide[x, :x].astype(np.int64), mine[~wide[mine]]
        mine = mine[np.argsort(length[mine], kind="stable")]
        long = min(needed - 1, int((length[mine] > 16).sum()))
        short, probed = mine[:len(mine) - long], mine[len(mine) - long:]
        seen = known + np.bincount(lists[W.expand(start[short], length[short])], minlength=n)[:x]
        found = np.flatnonzero((seen >= needed - long) & (group[:x] != group[x]))
        if not len(found):
            continue
        common = seen[found]
        if len(found) * len(probed) * 4 < int(length[probed].sum()):
            for g in probed:
                part = lists[start[g]:start[g] + length[g]]
                at = np.minimum(np.searchsorted(part, found), len(part) - 1)
                common = common + (part[at] == found)
        elif len(probed):
            common = common + np.bincount(
                lists[W.expand(start[probed], length[probed])], minlength=n)[found]
        similar = found[100 * common >= PERCENT * (sizes[x] + sizes[found] - common)]
        for y in similar:
            if group[y] != group[x]:
                links.append((x, int(y)))
                group[group == group[y]] = group[x]
    return links


def _rarity(sets: DataFrame) -> np.ndarray:
    """By slot, how common the shingles are that fall into it: the logarithm of their sets.

    The table has one size for all inputs. Where shingles share a slot, the
    most common one decides; that changes the order of a search, never its result.
    """
    common = sets.select(F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.count("*").alias("n")).where(F.col("n") >= COMMON)
    found = common.groupBy(F.pmod("gram", F.lit(RARITY_SLOTS)).cast("int").alias("slot")).agg(
        F.max(F.floor(F.log2("n"))).cast("tinyint").alias("level")).toArrow()
    levels = np.zeros(RARITY_SLOTS, dtype=np.int8)
    levels[found.column("slot").to_numpy()] = found.column("level").to_numpy()
    return levels


def _first_shingles(sets: DataFrame) -> DataFrame:
    """Each set's first shingles (``key``, ``gram``), rarest first.

    There is one more than a similar set could lack; shingles that no other
    set holds come before all others and are left out.
    """
    levels = sets.sparkSession.sparkContext.broadcast(_rarity(sets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(1).to_numpy()
            held = batch.column(2).value_lengths().to_numpy()
            gram = batch.column(2).flatten().to_numpy()
            of = np.repeat(np.arange(len(size)), held)
            order = np.lexsort((gram, levels.value[gram % RARITY_SLOTS], of))
            place = np.arange(len(gram)) - np.repeat(np.cumsum(held) - held, held)
            first = order[place < np.maximum(1, held - _least_common(size) + 1)[of]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of[first])), pa.array(gram[first])],
                names=["key", "gram"])

    return map_batches(sets.select("key", "size", "grams"), cut, "key bigint, gram bigint")


def _family_links(sets: DataFrame) -> DataFrame:
    """Links between the sets of each family (``a``, ``b``).

    A family of more than ``FAMILY_BLOCK`` sets is cut into blocks, and every
    two blocks are searched together in a task of their own.
    """
    heads = materialize(_first_shingles(sets))
    lowest = heads.groupBy("gram").agg(F.min("key").alias("b"), F.max("key").alias("c")).where("b < c")
    families = connected_components(heads.join(lowest, "gram").select(F.col("key").alias("a"), "b"))
    blocks = families.groupBy(F.col("root").alias("r")).agg(
        F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    members = sets.join(families, F.col("key") == F.col("node")).join(
        blocks, F.col("root") == F.col("r")).select(
        "root", "key", "size", "grams", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
                F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))).alias("pair"))

    def link(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy()
        grams = group.column("grams").combine_chunks()
        links = search_links(group.column("size").to_numpy(), [
            g.values.to_numpy() for g in grams]) if len(keys) > 1 else []
        return pa.table({"a": pa.array([keys[x] for x, _ in links], pa.int64()),
                         "b": pa.array([keys[y] for _, y in links], pa.int64())})

    return members.groupBy("root", "pair").applyInArrow(link, "a bigint, b bigint")


def _with_roots(docs: DataFrame, id_column: str, buckets: int | None = None) -> DataFrame:
    """The counted documents with the ``root`` that all sets of their group share."""
    spark = docs.sparkSession
    buckets = buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = connected_components(_family_links(_shared_sets(docs, buckets)))
    counted = materialize(shingle_counts(docs, id_column))
    return counted.join(groups, F.col("key") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "key"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                          buckets: int | None = None) -> DataFrame:
    """Each document's number of shingles and the smallest id linked to it, directly or not.

    Returns the id, ``n_shingles`` and ``component_id``. Words are told apart
    without the case of A-Z. Texts of fewer than five words are one shingle;
    null texts and texts without words have none and are linked with nothing.
    Rows without an id are grouped like others and get the smallest id of
    their group, if there is one. ``buckets`` (two per shuffle partition by
    default) sets how finely the inverted lists are spread.
    """
    named = _with_roots(docs, id_column, buckets)
    lowest = named.where("size > 0").groupBy(F.col("root").alias("r")).agg(
        F.min("id").alias("lowest"))
    return named.join(lowest, (F.col("root") == F.col("r")) & (F.col("size") > 0), "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents with their own columns, one row of each near-duplicate group.

    The row with the smallest id stays; rows without an id come last. Of
    different texts with that id, the one with the smallest hash stays, and of
    rows equal in both, the smallest as JSON. Documents without words are in
    no group and all stay.
    """
    named = _with_roots(docs, id_column).where("size > 0")
    first = named.groupBy(F.col("root").alias("r")).agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("first"))
    gone = ~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key")))
    marked = materialize(named.join(first, F.col("root") == F.col("r")).groupBy(
        F.col("id").alias("m_id"), F.col("text_key").alias("m_key"), gone.alias("m_gone")).agg(
        F.count("*").alias("m_times")).where("m_gone OR m_times > 1"))
    same = docs[id_column].cast("bigint").eqNullSafe(F.col("m_id")) & (
        F.xxhash64(docs["text"]) == F.col("m_key"))
    kept = docs.join(marked, same, "left_anti")
    repeated = marked.where("NOT m_gone")
    if repeated.isEmpty():  # saves reading the texts once more
        return kept
    one = docs.join(repeated, same, "left_semi").select(F.struct("*").alias("document")).groupBy(
        F.col(f"document.{id_column}"), F.xxhash64("document.text")).agg(
        F.min_by("document", F.to_json("document")).alias("document"))
    return kept.unionByName(one.select("document.*"))
