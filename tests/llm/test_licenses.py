"""Tests for license detection."""

import random
import re

import pytest
from hypothesis import given, settings, strategies

from martkit.llm import jobs
from martkit.llm.license_rules import RULES, LicenseRule
from martkit.llm.licenses import scan_licenses
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import make_documents, with_conflicting_columns

BASE_LICENSE_LABELS = {"gnu general public license": "gpl", "apache license": "apache"}
BASE_LICENSE_LABELS |= {"cc by": "cc-by", "mit license": "mit"}

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    "under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    "of the Font Software": ["ofl"],
    "the 3-Clause BSD License. All Rights Reserved.": [
        "bsd-3-clause",
        "rights-reserved",
    ],
    "Tous droits réservés": ["rights-reserved"],
    "Er kam mit dem Apache-Hubschrauber. Submit licenses; acc by noon; a creative art.": [],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def reference_report(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_LICENSE_LABELS.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_notices_get_their_most_specific_labels(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, list(NOTICES)))
    )
    assert rows_of(scanned_df, "doc_id", "labels") == list(enumerate(NOTICES.values()))
    assert not re.search(
        "Exchange|Python|Arrow|from_json", get_physical_plan(scanned_df)
    )


def test_base_phrases_match_whole_consecutive_words(spark, tmp_path, odd_corpus_dir):
    texts = [
        "MIT_License;mit\n\nLICENSE, cc cc by by; Apache-License",
        "mit licensé, émit license, mit\u00a0license, MİT license, gnu general public licenses",
        "<3>cc<4>by " + "filler " * 100_000 + "GNU general public license",
        "cc by " * 20_000,
        " ".join(f"cc{chr(code_point)}by" for code_point in range(300)),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (str(tmp_path), odd_corpus_dir):
        rows = rows_of(jobs.read_corpus_table(spark, data_dir), "doc_id", "text")
        report = rows_of(jobs.report_licenses(spark, data_dir).drop("labels", "score"))
        assert report == [reference_report(*row) for row in rows]


def test_job_keeps_base_labels_and_scores_only_labeled_documents(spark, sample_dir):
    rows = rows_of(jobs.read_corpus_table(spark, sample_dir), "doc_id", "text")
    for (*base_fields, labels, score), row in zip(
        rows_of(jobs.report_licenses(spark, sample_dir)), rows
    ):
        assert tuple(base_fields) == reference_report(*row)
        assert set(base_fields[-1].split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1 and bool(score) == bool(labels)


def test_overlap_resolution_matches_brute_force(spark):
    patterns = ["a b", "a b", "a b c", "b c", "b", r"a (\S+ ){0,6}d d", "c a", "d"]
    priorities = [50, 50, 50, 70, 90, 70, 50, 70]
    rules = [
        LicenseRule(f"r{n}", p[0], p, priority)
        for n, (p, priority) in enumerate(zip(patterns, priorities))
    ]
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=60)) for _ in range(30)]
    scanned_df = scan_licenses(make_documents(spark, texts), rules)
    for doc_id, detections in rows_of(scanned_df, "doc_id", "detections"):
        matches = sorted(
            (match.start() // 2, match.end() // 2, rule_index)
            for rule_index, pattern in enumerate(patterns)
            for match in re.finditer(pattern, texts[doc_id])
        )
        assert [tuple(detection[:3]) for detection in detections] == matches
        for detection, (start, end, rule_index) in zip(detections, matches):
            assert detection.suppressed == any(
                priorities[other_index] > priorities[rule_index]
                or priorities[other_index] == priorities[rule_index]
                and other_start <= start <= end <= other_end
                and (
                    (other_start, other_end) != (start, end) or other_index < rule_index
                )
                for other_start, other_end, other_index in matches
                if other_start <= end and start <= other_end
            )


@pytest.mark.parametrize("part", range(4))
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(data=strategies.data())
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in RULES[part::4]:
        match_strategy = strategies.from_regex(
            rule.pattern.replace(r"\S+", "x"), fullmatch=True
        )
        example = data.draw(match_strategy)
        assert (
            rule.keyword in split_words(example)
            and " ".join(split_words(example)) == example
        ), rule


def test_preserves_null_ids_and_duplicates_and_handles_empty_input(spark):
    docs_df = make_documents(spark, ["mit license", "mit license", None], [1, 1, None])
    assert rows_of(scan_licenses(docs_df), "doc_id", "labels", "score") == [
        (None, [], 0.0),
        (1, ["mit"], 0.7),
        (1, ["mit"], 0.7),
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()
