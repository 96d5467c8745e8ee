"""Rule-based quality filtering: a table of thresholds compiled into a single projection with no UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.corpus import (
    WORD_PATTERN,
    TempColumns,
    let,
    text_or_empty,
    split_words,
)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that for it was with on as by be this are at have from or not".split(),
    *"der die und den von das zu sich mit des auf für nicht im ist dem ein eine als auch".split(),
    *"de la le et les en un du une que est pour qui dans par au sur pas ne il ce".split(),
    *"el y los las se del por con no una es al para lo su como".split(),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_shouted",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_ALL_CAPS_PATTERN = r"\p{Lu}{2,}"
_WINDOW_WORDS = 3


class Rule(NamedTuple):
    """A threshold rule that passes if ``count`` (divided by ``per``, if set) is within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
    Rule("word_length", "word_chars", "n_words", low=3, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.06),
    Rule("shouting", "n_shouted", "n_words", high=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("short_lines", "n_words", "n_lines", low=2),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``failed_rules`` (names in rule order) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, and ``n_shouted`` the runs of two or more uppercase letters. ``n_lines`` counts lines containing a
    word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs at least twice in the text; trigrams are compared by 64-bit hash. No shuffle is required.

    Null or empty text has all counts 0, and a 0/0 ratio passes. Rows are evaluated independently, so duplicate rows
    get identical results and ids are ignored. Text is never truncated: its words and trigrams are held on the
    executor heap, using tens of bytes per input byte. Empty input returns an empty DataFrame.
    """
    if unknown_counts := {name for rule in rules for name in (rule.count, rule.per)} - {
        *COUNT_COLUMNS,
        None,
    }:
        raise ValueError(f"rules use unknown counts: {sorted(unknown_counts)}")

    def evaluate_rules(counts: Column) -> Column:
        failures = F.array(
            *(F.when(~_passes_rule(rule, counts), rule.name) for rule in rules)
        ).cast("ARRAY<STRING>")
        return F.struct(
            counts.alias("counts"), F.array_compact(failures).alias("failed")
        )

    temp = TempColumns(docs)
    evaluated_df = temp.add(
        docs, result=let(_counts(text_or_empty(), stop_words), evaluate_rules)
    )
    counts = {name: temp["result"]["counts"][name] for name in COUNT_COLUMNS}
    failed = temp["result"]["failed"]
    return temp.finish(
        evaluated_df, **counts, failed_rules=failed, kept=F.size(failed) == 0
    )


def _passes_rule(rule: Rule, counts: Column) -> Column:
    count = counts[rule.count]
    denominator = counts[rule.per] if rule.per else F.lit(1)
    passes = F.lit(True)
    if rule.low is not None:
        passes &= count >= denominator * rule.low
    if rule.high is not None:
        passes &= count <= denominator * rule.high
    return passes


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            F.size(F.filter(words, lambda word: F.lower(word).isin(*stop_words))),
            F.regexp_count(text, F.lit(_ALL_CAPS_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.struct(split_words(text).alias("words"), non_blank_lines.alias("lines")),
        compute_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting on hash and comparing adjacent entries."""

    def hash_ngram(_: Column, start: Column) -> Column:
        ngram_words = (F.get(words, start + offset) for offset in range(_WINDOW_WORDS))
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, i - 1)["hash"], F.get(ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    return let(
        let(F.sort_array(F.transform(start_words, hash_ngram)), find_repeated_starts),
        _count_covered_words,
    )


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
