"""Licence detection with prioritised regex rules, using only Spark's built-in functions.

A rule's pattern is evaluated only on texts that contain its keyword, so a text without keywords costs one pass
regardless of the number of rules. Rows are scanned independently, with no shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    map_keys,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.llm.columns import index_range, let, with_struct_fields, words
from tillroll.llm.license_rules import RULES, LicenseRule

RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<rule:int, label:string, priority:int, confidence:double, pattern:string>>>"


def detect_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Scan the full ``text`` for licences and add ``n_words``, ``detections``, ``labels`` and ``score``.

    ``detections`` lists every match by start position: ``first_word`` and ``last_word`` (zero-based), ``rule`` (its
    index in ``rules``), ``label``, ``priority``, ``confidence`` and ``suppressed``. A match is suppressed by an
    overlapping match of higher priority, or by one of equal priority that contains it; for identical spans, the
    earlier rule breaks the tie. ``labels`` holds the sorted distinct labels of the unsuppressed matches, and ``score``
    is their highest confidence, or 0 if there are none.

    Null text is treated as empty. Every row is scanned, including duplicates. Other columns are preserved unless
    their names collide with the four output columns.
    """

    def summarise(tokens: Column, detections: Column) -> Column:
        accepted = F.filter(
            detections, lambda match: ~match["suppressed"] & match["label"].isNotNull()
        )
        return struct(
            size(tokens).cast("long").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(accepted["label"])).alias("labels"),
            coalesce(array_max(accepted["confidence"]), lit(0.0)).alias("score"),
        )

    def scan_tokens(tokens: Column) -> Column:
        return let(
            let(_matches(tokens, rules), _with_suppression),
            lambda detections: summarise(tokens, detections),
        )

    return with_struct_fields(documents, let(words(col("text")), scan_tokens))


def _matches(tokens: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules whose keywords appear in ``tokens``, sorted by start position."""
    rules_by_keyword: dict[str, list[dict]] = {}
    for rule_index, rule in enumerate(rules):
        overrides = {
            "rule": rule_index,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        rules_by_keyword.setdefault(rule.keyword, []).append(vars(rule) | overrides)
    lookup = from_json(lit(json.dumps(rules_by_keyword)), RULES_BY_KEYWORD_SCHEMA)
    prefiltered = flatten(
        transform(
            array_intersect(tokens, map_keys(lookup)), lambda keyword: lookup[keyword]
        )
    )

    def search(text: Column, candidates: Column) -> Column:
        matching_rules = F.filter(
            candidates, lambda rule: regexp_like(text, rule["pattern"])
        )
        return sort_array(
            flatten(
                transform(matching_rules, lambda rule: _find_match_spans(text, rule))
            )
        )

    def apply_rules(candidates: Column) -> Column:
        return let(
            when(size(candidates) > 0, array_join(tokens, " ")),
            lambda text: search(text, candidates),
        )

    return let(prefiltered, apply_rules)


def _find_match_spans(text: Column, rule: Column) -> Column:
    """Find the word spans of a rule's matches by marking them with angle brackets, which never occur in a token."""

    def build_detection(first_word: Column, last_word: Column) -> Column:
        rule_fields = (
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        )
        return struct(
            first_word.alias("first_word"), last_word.alias("last_word"), *rule_fields
        )

    def extract_spans(marked_tokens: Column) -> Column:
        starts = F.filter(
            index_range(size(marked_tokens)), lambda i: marked_tokens[i].startswith("<")
        )
        ends = F.filter(
            index_range(size(marked_tokens)), lambda i: marked_tokens[i].endswith(">")
        )
        return zip_with(starts, ends, build_detection)

    return let(
        split(regexp_replace(text, rule["pattern"], lit("<$0>")), " "), extract_spans
    )


def _with_suppression(matches: Column) -> Column:
    """Add a ``suppressed`` flag to each match, comparing it only with neighbours close enough to overlap it."""

    def rank_key(match: Column) -> Column:
        return array(
            match["priority"], match["last_word"] - match["first_word"], -match["rule"]
        )

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            match["first_word"] <= other["last_word"]
        )
        contains = (other["first_word"] <= match["first_word"]) & (
            match["last_word"] <= other["last_word"]
        )
        return overlaps & (other["priority"] > match["priority"]) | contains & (
            rank_key(other) > rank_key(match)
        )

    def flag_matches(radius: Column) -> Column:
        def flag_match(match: Column, index: Column) -> Column:
            neighbours = sequence(
                greatest(index - radius, lit(0)),
                least(index + radius, size(matches) - 1),
            )
            return match.withField(
                "suppressed",
                exists(neighbours, lambda i: suppresses(matches[i], match)),
            )

        return transform(matches, flag_match)

    # At most one match per rule starts at any word, and overlapping matches start fewer than max_length words apart.
    max_length = array_max(
        transform(matches, lambda match: match["last_word"] - match["first_word"] + 1)
    )
    return let(max_length * size(array_distinct(matches["rule"])), flag_matches)
