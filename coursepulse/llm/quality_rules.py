"""Quality rules as a ledger: every rule is evaluated once, policies only read its bits.

A document gets its measurements and a bitmask of the rules it fails. A policy is
a set of rules with a version; applying one, comparing several, or asking what a
rule alone rejects are bitwise operations on the stored masks, without a look at
the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Rules in bit order: a document fails a rule whose condition on its measurements holds.
#: Append new rules at the end, so that stored masks keep their meaning.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """A version and the names of the rules it enforces."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", BASE_RULES)
CURRENT = Policy("2024-1", tuple(RULES))


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = rows.select(
        "doc_id", F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    # A hash for each window of five words, where there are that many.
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")))
    rows = rows.withColumn("windows", F.transform(
        starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).drop("hashes")
    # Only texts with an equal pair of windows need to know where they start.
    rows = rows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.transform("ordered", lambda x, j: F.when(
        (F.get("ordered", j - 1)["h"] == x["h"]) | (F.get("ordered", j + 1)["h"] == x["h"]), x["i"]))
    rows = rows.drop("windows").withColumn("at", F.sort_array(F.filter(twice, lambda i: i.isNotNull()))).drop("ordered")
    # A repeated window adds its words up to the start of the next repeated window.
    added = F.transform("at", lambda i, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("at", j + 1) - i, F.lit(WINDOW))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda x, y: x + y)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("at")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every document and ``failed``, the bitmask of the rules it fails.

    Words are separated by ASCII blanks. A null or empty text has no words and so
    fails ``few_words``. Repeated rows get a row each. Only doc_id and text are read.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return _measured(docs).withColumn("failed", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policies: Sequence[Policy] = (BASE, CURRENT)) -> DataFrame:
    """Per policy and rule, documents that fail the rule and those that no other rule rejects.

    The second number is what dropping the rule from the policy would let in. The
    ledger shrinks to one row per distinct mask before anything is compared.
    """
    masks = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("docs"))
    cases = F.array(*[
        F.struct(F.lit(p.version).alias("version"), F.lit(rule).alias("rule"), F.lit(p.mask).alias("mask"),
                 F.lit(1 << list(RULES).index(rule)).alias("bit"))
        for p in policies for rule in p.rules])
    rows = masks.select("failed", "docs", F.explode(cases).alias("case")).select("failed", "docs", "case.*")
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return rows.groupBy("version", "rule").agg(
        F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("failed"),
        F.sum(F.when(hit == F.col("bit"), F.col("docs")).otherwise(0)).alias("failed_alone"))
