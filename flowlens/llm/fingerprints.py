"""Bottom-k fingerprints of documents.

A fingerprint keeps the ``SKETCH_SIZE`` smallest hashes of a text's distinct
word shingles. Two fingerprints estimate resemblance, containment and shingle
counts, and the fingerprint of a document in parts is the merge of its parts'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.llm.text_sql import let, window_hashes, words

SHINGLE = 5
SKETCH_SIZE = 128
#: Hashes are kept as 40-bit numbers, ten hexadecimal digits each.
HASH_BITS = 40
_DIGITS = HASH_BITS // 4


def shingle_hashes(text: Column, shingle: int = SHINGLE) -> Column:
    """Hashes of all word shingles; of the whole word sequence if it is shorter than one."""
    def hashes(tokens: Column) -> Column:
        whole = F.when(F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(
            F.array().cast("array<bigint>"))
        return F.transform(
            F.when(F.size(tokens) < shingle, whole).otherwise(window_hashes(tokens, shingle)),
            lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
    return let(words(text), hashes)


def sketch(text: Column, size: int = SKETCH_SIZE, shingle: int = SHINGLE) -> Column:
    """The smallest distinct shingle hashes, ascending; empty for a text without words."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, shingle))), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of the two sketches' shingle sets together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    top = F.element_at(a, -1)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * F.lit(float(1 << HASH_BITS)) / top)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two documents, 0 to 1.

    The share of the joint sketch that both sketches hold. Two documents
    without words resemble each other fully, one without words and one with
    words not at all.
    """
    def share(joint: Column) -> Column:
        common = F.size(F.array_intersect(joint, F.array_intersect(a, b)))
        return F.when(F.size(joint) == 0, F.lit(1.0)).otherwise(common / F.size(joint))
    return let(merge(a, b, size), share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first document's shingles that the second one holds."""
    joint = distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(
        F.lit(1.0), resemblance(a, b, size) * joint / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as one string of fixed-width hexadecimal numbers."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), _DIGITS, "0")), "")
