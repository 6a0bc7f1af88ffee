"""Validate and standardise customer-entered contact details."""

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.patterns import regex_match, regex_replace
from martkit.sources.tables import read_table

# Validation patterns for contact fields.
EMAIL = r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
CANONICAL_PHONE = r"\+[0-9]{13}"
CYRILLIC_LETTER = r"[\x{0400}-\x{04FF}]"

# Patterns and their replacements, applied in order.
WHITESPACE_REPLACEMENTS = {r"[ \t\r\n\x{00A0}]+": " ", r"\A | \z": ""}
KEEP_DIGITS = {"[^0-9]+": ""}
PHONE_FORMAT_REPLACEMENTS = {
    r"\A([0-9]{3})([0-9]{3})([0-9]{3})([0-9]{2})([0-9]{2})\z": "+$1 ($2) $3-$4-$5"
}


def flag_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag emails and phones that match the expected format, and names that contain Cyrillic."""
    return (
        read_table(spark, data_dir, "shoppers")
        .transform(regex_match, "email", EMAIL, "email_ok")
        .transform(regex_match, "phone", CANONICAL_PHONE, "phone_canonical")
        .transform(
            regex_match,
            "full_name",
            CYRILLIC_LETTER,
            "name_has_cyrillic",
            anywhere=True,
        )
        .select("customer_id", "email_ok", "phone_canonical", "name_has_cyrillic")
    )


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise names and phone numbers. The transformation is idempotent."""
    return (
        read_table(spark, data_dir, "shoppers")
        .transform(regex_replace, "full_name", WHITESPACE_REPLACEMENTS, "clean_name")
        .transform(regex_replace, "phone", KEEP_DIGITS, "phone_digits")
        .transform(
            regex_replace, "phone_digits", PHONE_FORMAT_REPLACEMENTS, "phone_formatted"
        )
        .select("customer_id", "clean_name", "phone_digits", "phone_formatted")
    )
