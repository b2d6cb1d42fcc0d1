"""Repeated passages and near-duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import similar, substrings, suffixes
from flowlens.llm.graph import connected_components

from .conftest import words

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def removed(rows):
    """For each row, which words lie in a 50-word window of a document with a smaller id."""
    first = {}
    for doc_id, text in rows:
        w = words(text)
        for i in range(len(w) - 49):
            if doc_id is not None:
                key = tuple(w[i:i + 50])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - 49):
            found = first.get(tuple(w[i:i + 50]))
            if found is not None and (doc_id is None or found < doc_id):
                gone[i:i + 50] = [True] * 50
        out.append((doc_id, w, gone))
    return out


def components(rows):
    sets = []
    for _, text in rows:
        w = words((text or "").translate(FOLD))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for x in range(len(rows)):
        for y in range(x):
            common = len(sets[x] & sets[y])
            if common and 100 * common >= 75 * len(sets[x] | sets[y]):
                old, new = group[x], group[y]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            lowest[g] = min(lowest.get(g, doc_id), doc_id)
    return [(row[0], len(s), lowest.get(g) if s else row[0])
            for row, s, g in zip(rows, sets, group)]


@pytest.fixture(scope="module", params=["made up", "stored"])
def table(request, spark, documents, data_root):
    if request.param == "made up":
        return documents
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def test_repeated_words_are_removed_exactly(table):
    rows = [(r.doc_id, r.text) for r in table.collect()]
    expect = sorted(((d, len(w), sum(gone), hashlib.sha256(" ".join(
        x for x, g in zip(w, gone) if not g).encode()).hexdigest())
        for d, w, gone in removed(rows)), key=repr)
    got = substrings.remove_repeats(table).drop("kept").collect()
    assert sorted(map(tuple, got), key=repr) == expect


def test_sorted_suffixes_find_the_same_passages(table):
    rows = {(r.doc_id, r.text) for r in table.collect()}
    expect = {}
    for doc_id, _, gone in removed(sorted(rows, key=repr)):
        expect[doc_id] = expect.get(doc_id, 0) + sum(gone)
    got = {}
    for row in suffixes.repeated_passages(table).collect():
        got[row.doc_id] = got.get(row.doc_id, 0) + row.n_words
    assert got == {doc_id: n for doc_id, n in expect.items() if n}


def test_texts_lose_only_repeated_passages(table):
    rows = [(r.doc_id, r.text) for r in table.collect()]
    out = suffixes.without_passages(table)
    assert out.columns == table.columns
    left = sorted((repr(d), " ".join(x for x, g in zip(w, gone) if not g))
                  for d, w, gone in removed(rows) if not w or not all(gone))
    assert sorted((repr(r.doc_id), " ".join(words(r.text))) for r in out.collect()) == left


def test_groups_equal_brute_force(table):
    rows = [(r.doc_id, r.text) for r in table.collect()]
    got = sorted(map(tuple, similar.near_duplicate_groups(table).collect()), key=repr)
    assert got == sorted(components(rows), key=repr)


def test_groups_do_not_depend_on_how_a_reading_deals_the_rows(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    texts, folder = [text, text + " end"], str(tmp_path)

    def deal(batches):
        """Both texts in the first partition at first, one in each when read again."""
        for batch in batches:
            for part in batch.column(0).to_pylist():
                seen = os.path.join(folder, str(part))
                held = [part] if os.path.exists(seen) else [[0, 1], []][part]
                open(seen, "w").close()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.int64()), pa.array([texts[i] for i in held], pa.string())],
                    names=["doc_id", "text"])

    table = spark.range(0, 2, 1, 2).mapInArrow(deal, "doc_id bigint, text string")
    got = similar.near_duplicate_groups(table).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(0, 0), (1, 0)]


def test_only_files_are_read_twice(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    assert similar._is_file_scan(docs.where("doc_id > 3").select("text"))
    for other in (docs.repartition(3), docs.where("rand() < 0.5"), docs.distinct()):
        assert not similar._is_file_scan(other.select("text"))


def test_near_copies_do_not_merge_all_their_lists(monkeypatch):
    # 300 sets with 80 common shingles; the last 30 tell three groups of 100 apart.
    sets = [np.concatenate([np.arange(80), 100 * (i % 3 + 1) + np.arange(30)]) for i in range(300)]
    merged, expand = [], similar.W.expand

    def counting(start, length):
        merged.append(int(length.sum()))
        return expand(start, length)

    monkeypatch.setattr(similar.W, "expand", counting)
    links = similar.search_links(np.full(300, 110), sets)
    assert len(links) == 297
    assert all(x % 3 == y % 3 for x, y in links)
    assert sum(merged) <= sum(map(len, sets))


def test_one_row_of_each_group_stays(table):
    rows = [(r.doc_id, r.text) for r in table.collect()]
    sets = components([(i, text) for i, (_, text) in enumerate(rows)])
    groups = {}
    for (doc_id, _), (place, size, group) in zip(rows, sets):
        groups.setdefault(group if size else ("no words", place), []).append(doc_id)
    expect = [min(ids, key=lambda i: (i is None, i or 0)) for ids in groups.values()]
    out = similar.one_of_each_group(table)
    assert out.columns == table.columns
    assert sorted((r.doc_id for r in out.collect()), key=repr) == sorted(expect, key=repr)


def test_repeated_and_missing_ids_leave_one_row_of_each_group(spark):
    # Texts made up for the test; "loads" tells equal documents apart.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(3, a, 1), (3, a, 2), (5, a, 1), (5, b, 1), (None, b, 1), (None, c, 2), (None, c, 1),
            (8, d, 1), (8, d, 1), (9, "", 1), (9, "", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, loads int").repartition(4)
    got = sorted(map(tuple, similar.one_of_each_group(table).collect()), key=repr)
    assert got == sorted([(3, a, 1), (5, b, 1), (None, c, 1), (8, d, 1), (9, "", 1), (9, "", 1)],
                         key=repr)


def test_empty_tables(no_documents):
    assert substrings.remove_repeats(no_documents).count() == 0
    assert suffixes.repeated_passages(no_documents).count() == 0
    assert suffixes.without_passages(no_documents).count() == 0
    assert similar.near_duplicate_groups(no_documents).count() == 0
    assert similar.one_of_each_group(no_documents).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == (
        {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)})
