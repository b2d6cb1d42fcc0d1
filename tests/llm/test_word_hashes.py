"""Word hashes depend on a word's bytes alone, not on where it stands or how texts are cut."""

from __future__ import annotations

import pyarrow as pa
import pytest

from flowlens.llm import words as W

TEXTS = ["to be or not to be", None, "", " \t ", "x" * 500 + " be", "é 字 TO\nbe", "to " * 90]


@pytest.mark.parametrize("stretch", [1, 7, 64, 1 << 17])
@pytest.mark.parametrize("fold_case", [False, True])
def test_equal_words_have_equal_hashes(monkeypatch, stretch, fold_case):
    monkeypatch.setattr(W, "HASHED_BYTES", stretch)
    (found,) = W.slices(pa.array(TEXTS, pa.large_string()), fold_case=fold_case)
    expected = [w.encode() for text in TEXTS for w in (text or "").split()]
    expected = [w.lower() if fold_case else w for w in expected]
    assert len(found.hash) == len(expected)
    by_word = dict(zip(expected, found.hash.tolist()))
    assert [by_word[w] for w in expected] == found.hash.tolist()
    assert len(set(by_word.values())) == len(by_word)
