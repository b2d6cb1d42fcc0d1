"""Documents made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random
import re

import pytest

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return SPACE.findall(text or "")


def made_up_rows():
    """(doc_id, text, source, n_words, row): copies, near copies, shared passages, odd texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß字", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage, base = prose(60), prose(200)
    texts = [base, base, base.replace(" ", "  ", 3), " ".join(base.split()[:-9] + ["new"] * 3),
             prose(40) + "\n" + passage + " " + prose(30), passage + "\n\n" + prose(80),
             prose(10) + " " + " ".join(passage.split()[:49]), prose(300),
             "", None, " \n\t ", "one", "one two three", "one two three", "x " * 500,
             prose(4) + " GNU General Public License v3", "Licensed under CC BY-NC 4.0.",
             "a###b $$ " * 30, ("same line here\n" * 40), prose(20000), "\x00 \x1f\x85   end",
             "Ünïcode ÀÉ A a", base.upper()]
    rows = [(i * 3, text, [None, "b", "a", "é"][i % 4], 1, i) for i, text in enumerate(texts)]
    return rows + [rows[4], (None, base, "a", 2, 1), (None, None, None, None, None)]


SCHEMA = "doc_id bigint, text string, source string, n_words int, id int"


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
