"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "don't they're we'll 'r 'l 'S it's''s\n's",
    "12 345,67 ½ ²",
    "Ünïcödé İstanbul ǅ straße 漢字かな 😀\u200d😀 e\u0301",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00null",
    "a<|endoftext|>b <|endoftext|><|endoftext|> c<|endof",
    "text|> that finishes a special token of the row before",
    "long words " * 30_000,
    "x" * 5_000,
]

# Column names that the operators use internally, plus some that need quoting.
_CONFLICTING_COLUMNS = """
    row key hash content size shard slot tie point offset epochs epoch cut weight count fingerprint
    component_id keep_id kept score rejected labels words payload head record_id part id vector
    n_tokens _ _word _bits _hot _salt _cell a.b
""".split()


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents table from `texts`, numbered from 0 unless `ids` are given."""
    labels = [("en", "web"), ("de", "books"), (None, None)]
    rows = [
        (doc_id, text, *labels[i % 3], text and len(text) or 0)
        for i, (doc_id, text) in enumerate(
            zip(ids or range(len(texts)), texts, strict=True)
        )
    ]
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to `df` that test for name collisions with the operators' internal columns."""
    return df.select("*", *[lit("extra").alias(name) for name in _CONFLICTING_COLUMNS])


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re mi no ku sel var din op ath"
) -> str:
    """Generate random words from `syllables`; each syllable set simulates a different language."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
