"""Normalize free-form labels, addresses, phone numbers and URLs for comparison."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, unlike ``lower``."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def tidy(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return nullif(lower_ascii(trim(text)), lit(""))


def phone_digits(phone: Column | str) -> Column:
    """Extract the digits of a phone number, or null if it has none."""
    return nullif(regexp_replace(phone, "[^0-9]", ""), lit(""))


def url_host(url: Column | str) -> Column:
    """Extract a ``scheme://`` URL's lowercased host without a leading ``www.``; null if missing."""
    host = lower_ascii(regexp_extract(url, "^[A-Za-z]+://([^/:?#]*)", 1))
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))
