"""Heuristic quality rules, with failures recorded as a bitmask per document.

Scanning the texts is expensive, so it happens once: ``compute_quality_signals`` records each
document's metrics and sets one bit per failed rule. Policies, policy comparisons and ablations are
bitwise operations on that small table. Everything here uses Spark's built-in functions.

The rules follow Rae et al., "Scaling Language Models" (2021), excluding the English-specific ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_count,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    named_struct,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.measures import or_zero
from tillhouse.llm.words import split_words

WINDOW_WORDS = 8

# Failure condition for each rule. Order determines the stored bit positions, so append new rules.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "mostly_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_distinct_words": "n_distinct_words * n_distinct_words < least(2 * n_words, 10000)",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules, raising ``KeyError`` for an unknown name."""
    return sum({RULE_BITS[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """A filter that allows no ``hard`` rule failures and up to ``tolerated`` ``soft`` failures."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these ``failure_bits`` passes the policy."""
        hard, soft = (
            failure_bits.bitwiseAND(rule_mask(rules))
            for rules in (self.hard, self.soft)
        )
        return (hard == 0) & (bit_count(soft) <= self.tolerated)


BASE_POLICY = Policy(1, hard=("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    hard=(*BASE_POLICY.hard, "mostly_symbols", "shouting", "few_distinct_words"),
    soft=(
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "bullet_list",
        "cut_off_lines",
    ),
    tolerated=1,
)


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each row of ``docs``.

    Texts of any length are processed in full, without a shuffle. A null or blank text gets 0 for
    every metric and fails only ``too_few_words``. Null and duplicate ids are passed through, and
    other columns are ignored. Empty input produces no rows.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = docs.select(
        "doc_id",
        inline(array(_evaluate_once(split_words(text), _word_metrics))),
        inline(array(_evaluate_once(lines, _line_metrics))),
        regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    bits = sum(
        expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", bits)


def apply_policy(signals: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the quality signals."""
    return signals.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def compare_policies(signals: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count ``documents`` and ``words`` by old (``was_kept``) and new (``kept``) policy result."""
    bits = col("failure_bits")
    grouped = signals.groupBy(
        old.keeps(bits).alias("was_kept"), new.keeps(bits).alias("kept")
    )
    return grouped.agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))


def compute_rule_ablations(
    signals: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count the failures of each ``rule`` and the documents and words recovered by disabling it.

    ``implied_bits`` is the mask of other rules that every failing document also fails, which helps
    identify redundant rules. It is null if no document fails. Empty input produces no rows.
    """
    mask_counts = signals.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
        for name in RULES
    ]
    bits = col("failure_bits")
    rule_bit = col("bit")
    fails_rule = bits.bitwiseAND(rule_bit) != 0
    is_recovered = (
        fails_rule & ~policy.keeps(bits) & policy.keeps(bits.bitwiseXOR(rule_bit))
    )
    return (
        mask_counts.select("*", inline(array(*rules)))
        .groupBy("rule")
        .agg(
            or_zero(F.sum(when(fails_rule, col("documents")))).alias(
                "failing_documents"
            ),
            or_zero(F.sum(when(is_recovered, col("documents")))).alias(
                "regained_documents"
            ),
            or_zero(F.sum(when(is_recovered, col("words")))).alias("regained_words"),
            bit_and(when(fails_rule, bits.bitwiseXOR(rule_bit))).alias("implied_bits"),
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of query plan rewrites."""
    return transform(array(value), lambda x: func(x))[0]


def _counts_struct(**counts: Column) -> Column:
    fields = [(lit(name), count.cast("long")) for name, count in counts.items()]
    return named_struct(*chain.from_iterable(fields))


def _line_metrics(lines: Column) -> Column:
    return _counts_struct(
        n_lines=size(lines),
        n_dup_lines=size(lines) - size(array_distinct(lines)),
        n_bullet_lines=size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        n_ellipsis_lines=size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    )


def _word_metrics(words: Column) -> Column:
    # Most texts have no repeated n-grams, and a hash pre-check is much cheaper than an exact count.
    repeats = when(
        _may_have_repeated_window(words), _count_words_in_repeated_windows(words)
    )
    return _counts_struct(
        n_words=size(words),
        word_chars=length(concat_ws("", words)),
        n_distinct_words=size(array_distinct(words)),
        n_letterless_words=size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        n_repeat_words=or_zero(when(size(words) > WINDOW_WORDS, repeats)),
    )


def _may_have_repeated_window(words: Column) -> Column:
    def double_ngram_width(hashes: Column, width: int) -> Column:
        def combine_hashes(half_hashes: Column) -> Column:
            count = size(half_hashes) - width
            left = F.slice(half_hashes, 1, count)
            right = F.slice(half_hashes, width + 1, count)
            return zip_with(left, right, lambda first, second: xxhash64(first, second))

        return _evaluate_once(hashes, combine_hashes)

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while 2 * width <= WINDOW_WORDS:
        hashes, width = double_ngram_width(hashes, width), 2 * width
    return size(array_distinct(hashes)) <= size(words) - width


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return named_struct(lit("text"), text, lit("start"), start)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(get(ngrams, i - 1).text, get(ngrams, i + 1).text)

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    all_ngrams = transform(sequence(lit(0), size(words) - WINDOW_WORDS), build_ngram)
    return _evaluate_once(
        _evaluate_once(sort_array(all_ngrams), find_duplicate_starts),
        count_covered_words,
    )
