"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores one failure bit
per rule beside the measurements it was taken from; policies (versioned sets
of rules) and ablations are then bitwise operations on the ledger and never
touch a text again.

Null, empty and blank texts have no words and fail ``few_words``. Rules are
only ever appended, so a stored ledger keeps its meaning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text_sql import WORD, let, window_hashes, words

REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

#: Rule names with the SQL condition, over the measurements, under which a document fails.
#: The position in the list is the rule's bit.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "n_words > 0 AND (word_chars < 3 * n_words OR word_chars > 10 * n_words)"),
]
BITS = {name: 1 << bit for bit, (name, _) in enumerate(RULES)}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules; a document passes if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[rule] for rule in self.rules)


BASE_POLICY = Policy("base", 1, ("few_words", "repeated_passages"))
TRAINING_POLICY = Policy("training", 1, tuple(BITS))


def _words_in_repeated_windows(tokens: Column) -> Column:
    """How many words lie in an 8-word window that the text holds at least twice."""
    def covered(ordered: Column) -> Column:
        def repeated(entry: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ordered, i - 1)["h"] == entry["h"])
            return F.coalesce(before, F.lit(False)) | F.coalesce(
                F.get(ordered, i + 1)["h"] == entry["h"], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(ordered, repeated), lambda e: e["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last"))
        return F.aggregate(starts, first, lambda seen, at: F.struct(
            (seen["n"] + F.least(F.lit(REPEAT_WINDOW), at - seen["last"])).alias("n"),
            at.alias("last")), lambda seen: seen["n"])

    def count(windows: Column) -> Column:
        # Most texts repeat no window; only the others pay for the sort.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(F.array_sort(F.transform(windows, lambda h, i: F.struct(
                h.alias("h"), i.alias("i")))), covered))

    return let(window_hashes(tokens, REPEAT_WINDOW), count)


def measurements(text: Column) -> dict[str, Column]:
    """The expressions behind the measurements, by column name.

    ``word_counts`` and ``line_counts`` are structs, so that a text is cut
    into words and into lines only once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "word_counts": let(words(text), lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            _words_in_repeated_windows(w).alias("n_repeat_words"))),
        "line_counts": let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, f"{SYMBOLS}+", "")),
    }


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One ledger entry per document: measurements and failure bits.

    Returns ``document`` (the input row as a struct, so no column can clash),
    the measurements as bigints and ``failures``, the bitmask of failed rules.
    """
    taken = docs.select(F.struct("*").alias("document"), *[
        column.alias(name) for name, column in measurements(F.col(text)).items()])
    flat = taken.select("document", *[F.col(path).cast("bigint").alias(name) for name, path in [
        ("n_words", "word_counts.n_words"), ("word_chars", "word_counts.word_chars"),
        ("n_symbols", "n_symbols"), ("n_lines", "line_counts.n_lines"),
        ("n_dup_lines", "line_counts.n_dup_lines"),
        ("n_repeat_words", "word_counts.n_repeat_words")]])
    bits = [F.when(F.expr(fails), F.lit(BITS[name])).otherwise(0) for name, fails in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return flat.withColumn("failures", failures.cast("bigint"))


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether a ledger entry passes a policy."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) == 0


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The documents that pass, with their own columns."""
    return ledger.where(passes(policy)).select("document.*")


def ablations(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """What each rule of each policy contributes.

    One row per policy and rule: ``rejected`` documents fail the rule,
    ``rejected_alone`` fail no other rule of the policy and would be kept
    without it. The ledger is first counted by bitmask, of which there are at
    most two to the number of rules.
    """
    masks = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    rows = F.array(*[
        F.struct(F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"),
                 F.lit(rule).alias("rule"), F.lit(BITS[rule]).cast("bigint").alias("bit"),
                 F.lit(p.mask).cast("bigint").alias("mask"))
        for p in policies for rule in p.rules])
    fails = F.col("failures").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")
    return (masks.select("failures", "n", F.inline(rows))
            .groupBy("policy", "version", "rule")
            .agg(F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("rejected_alone")))
