"""Scanning texts for licence signatures, with built-in functions only and no shuffle.

A text's words are first looked up among the rules' keywords, and only the rules found that way are
run; most texts meet none. Rules run on a copy of the text in which every word follows its number,
so that a match tells its own place.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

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
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from martkit.functions import ColumnOrName, as_column, materialize_once
from martkit.llm.columns import let, empty_if_null
from martkit.llm.license_rules import RULES, LicenseRule

# Lower-case letters, digits and everything beyond ASCII. Java tests the ranges in this order.
_WORD_PATTERN = r"[a-z0-9\P{ASCII}]++"
_WORD_INDEX_PATTERN = r"(?:<\d+>)"
_RULES_BY_KEYWORD_SCHEMA = """
    map<string, array<struct<rule int, label string, priority int, base boolean, pattern string>>>
"""


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Scan every whole text: (doc_id, n_words, detections, labels, score).

    `detections` lists all matches in text order, each with its `first_word` and `last_word` from 0,
    its rule's `label`, `priority` and `base` flag, and whether it is `suppressed`. A match is
    suppressed by an overlapping one of higher priority, or by one of equal priority that contains
    it; on the very same words, the earlier rule wins. `labels` are those of the matches that stand
    and of all base matches, and `score` is the highest priority found, from 0 to 1.

    Null and empty texts have no words, no labels and score 0. Rows are independent: null ids and
    repeats pass through, and no rows give no rows.
    """
    lowered = translate(empty_if_null(text), ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)
    rows = documents.select(
        as_column(doc_id).alias("doc_id"), materialize_once(words).alias("words")
    )
    rows = rows.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        materialize_once(
            let(_find_matches(col("words"), rules), _resolve_overlaps)
        ).alias("detections"),
    )
    reported = F.filter(
        "detections", lambda found: found["base"] | ~found["suppressed"]
    )
    return rows.withColumns(
        {
            "labels": distinct_labels(reported),
            "score": coalesce(array_max("detections.priority") / 100, lit(0.0)),
        }
    )


def distinct_labels(detections: Column) -> Column:
    """The labels of an array of detections, sorted and without repeats."""
    return sort_array(array_distinct(detections["label"]))


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """All matches of the rules whose keywords are among `words`, by first word."""
    by_keyword = defaultdict(list)
    for number, rule in enumerate(rules):
        facts = {
            "rule": number,
            "label": rule.label,
            "priority": rule.priority,
            "base": rule.base,
        }
        by_keyword[rule.keyword].append(
            facts | {"pattern": _to_indexed_word_pattern(rule.pattern)}
        )
    table = from_json(lit(json.dumps(by_keyword)), _RULES_BY_KEYWORD_SCHEMA)
    numbered = array_join(
        transform(words, lambda word, n: concat(lit("<"), n, lit(">"), word)),
        "",
    )

    def run_gated(keywords: Column) -> Column:
        gated = flatten(transform(keywords, lambda keyword: table[keyword]))
        found = let(
            numbered, lambda text: transform(gated, lambda rule: _run(rule, text))
        )
        return when(size(keywords) > 0, sort_array(flatten(found))).otherwise(array())

    return let(array_intersect(words, map_keys(table)), run_gated)


def _to_indexed_word_pattern(pattern: str) -> str:
    """A rule's expression for text like <0>these<1>two, matching whole words only."""
    body = (
        re.sub(r"\((?!\?)", "(?:", pattern)
        .replace(r"\S+", "[^<]+")
        .replace(" ", _WORD_INDEX_PATTERN)
    )
    return f"{_WORD_INDEX_PATTERN}(?:{body})(?![^<])"


def _run(rule: Column, numbered: Column) -> Column:
    def detection(match: Column) -> Column:
        return struct(
            regexp_extract(match, r"^<(\d+)>", 1).cast("bigint").alias("first_word"),
            regexp_extract(match, r"<(\d+)>[^<]*$", 1)
            .cast("bigint")
            .alias("last_word"),
            *[rule[name].alias(name) for name in ("rule", "label", "priority", "base")],
        )

    return transform(regexp_extract_all(numbered, rule["pattern"], 0), detection)


def _resolve_overlaps(matches: Column) -> Column:
    """Mark the suppressed among sorted `matches`, comparing each only with those near it.

    Matches that overlap begin less than the longest match apart, and a rule matches at most once
    per word. That bounds how far apart they can be in the array.
    """
    longest = array_max(
        transform(matches, lambda m: m["last_word"] - m["first_word"] + 1)
    )
    bound = least(longest * size(array_distinct(matches["rule"])), size(matches))

    def mark(reach: Column) -> Column:
        def marked(match: Column, at: Column) -> Column:
            near = F.slice(matches, greatest(at + 1 - reach, lit(1)), 2 * reach + 1)
            return match.withField(
                "suppressed", exists(near, lambda other: _suppresses(other, match))
            )

        return transform(matches, marked)

    return let(bound.cast("int"), mark)


def _suppresses(one: Column, other: Column) -> Column:
    def strength(match: Column) -> Column:
        return array(match["last_word"] - match["first_word"], -match["rule"])

    overlaps = (one["first_word"] <= other["last_word"]) & (
        other["first_word"] <= one["last_word"]
    )
    contains = (one["first_word"] <= other["first_word"]) & (
        other["last_word"] <= one["last_word"]
    )
    return when(
        one["priority"] == other["priority"],
        contains & (strength(one) > strength(other)),
    ).otherwise(overlaps & (one["priority"] > other["priority"]))
