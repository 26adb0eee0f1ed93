"""Regex patterns that extract candidate PII spans, and the labelers that vote on them.

The patterns run in linear time and use no recursion, so a very long run of letters or digits
cannot stall a task or cause a stack overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-ÖØ-Þ]\p{Ll}++"
_HONORIFIC_PATTERN = r"(?:Mrs?|Ms|Dr|Prof|Sra?|Mme)\."

# Kind -> (cheap guard pattern that matches any text containing such a span, span pattern).
CANDIDATE_PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": ("[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    "local_phone": ("[0-9]", r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
    "national_id": ("[0-9]", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"),
    "iban": ("[0-9]", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "account": ("[0-9]", r"(?<![\w.])\d{8,19}+(?!\w)"),
    "birth_date": (
        "[0-9]",
        r"(?<![\d.])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)",
    ),
    "address": (
        "[0-9]",
        rf"(?<![\w.-])\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
    ),
    "api_key": (
        "[0-9]",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?![\d-]++(?!\w))[\w-]++",
    ),
    "credential": ("[=:]", r"""[=:] ?["']?(?!//)[^\s"',;]{6,}+"""),
    "masked_email": (
        r"at[\])]",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    "name": (
        " ",
        rf"(?=[A-ZÀ-Þ])(?:{_HONORIFIC_PATTERN}|{_CAPITALISED_WORD_PATTERN})(?: {_CAPITALISED_WORD_PATTERN})++",
    ),
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Prefix of a credential match that belongs to the context rather than the value.
ASSIGNMENT_PATTERN = r"""^[=:] ?["']?"""

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_STRICT_PATTERNS = {
    "email": r"^[\w.%+-]{1,64}@.{1,250}\.[A-Za-z]{2,}$",
    "ip": r"^[1-9]\d{0,2}(?:\.(?:0|[1-9]\d{0,2})){3}$",
    "card": r"^(?:\d{14,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})$",
    "phone": r"^\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\))?[\d .-]{6,15}$",
    "local_phone": r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-\d{4}$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "masked_email": r"[A-Za-z]{2}$",
    "name": f"^{_HONORIFIC_PATTERN}",
}
# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Catherine Charles Claire Daniel
    David Elena Elizabeth Emily Emma Francisco François George Hans Isabel Jacques James Jane Javier
    Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis
    Manuel Maria María Marie Mark Mary Matthew Michael Michel Miguel Monika Nicolas Olivia Patricia
    Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang
""".split()
# Per kind: top-level domains, card issuers, calling codes, countries, street types, key prefixes.
_GAZETTEERS = {
    "email": r"\.(?:com|de|edu|es|eu|fr|gov|io|net|org|uk)$",
    "card": r"^(?:3[47]|4|5[1-5]|6011|65)",
    "phone": r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "address": r" (?:Ave|Avenue|Boulevard|Court|Drive|Lane|Place|Rd|Road|Rue|St|Street|Way)\b",
    "api_key": r"^(?:AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-)",
    "name": rf"(?:^| )(?:{'|'.join(_GIVEN_NAMES)}) ",
}
# Per kind: placeholder values, and words that indicate an organisation or place, not a person.
_STOP_LISTS = {
    "ip": r"^(?:0\.0\.0\.0|127\.|255\.255\.)",
    "credential": r"(?i)^(?:changeme|default|example|false|none|null|redacted|your|[<${*])",
    "name": r"\b(?:Airport|Bank|Church|City|College|Company|Hospital|Inc|Ltd|Museum|University)\b",
}
# Per kind: context words that typically precede a value of that kind.
_POSITIVE_CUES = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|host|client",
    "card": "card|visa|mastercard|karte|carte|tarjeta",
    "phone": "call|phone|tel|telefon|téléphone|teléfono|mobile|fax",
    "local_phone": "call|phone|tel|telefon|téléphone|teléfono|mobile|fax",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "account": "account|acct|passport|routing|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "address|lives? at|ship to|adresse|dirección",
    "api_key": "key|token|secret|bearer",
    "credential": r"\w*(?:password|passwd|pwd|passwort|secret|token|api_?key)(?=\W{1,5}$)",
    "masked_email": "e-?mail|contact|write to",
    "name": "name|named|dear|signed|sincerely|patient|herr|frau|monsieur|madame|señora?",
}
# Context words that typically precede a non-PII value.
_NEGATIVE_CUES = (
    "build|checksum|commit|invoice|isbn|md5|model|order|part|serial|sha\\d*|sku|version"
)


def is_base_span() -> Column:
    """Return whether a match is of a base kind and passes validation, so always counts as PII."""
    num_digits = length(_digits())
    checks = {
        "email": lit(True),
        "ip": col("value").rlike(rf"^(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
        "card": _passes_luhn(),
        "phone": num_digits.between(10, 15),
    }
    return _by_kind(checks).eqNullSafe(True)


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote, based on a span's ``kind``, ``value`` and ``before`` context.

    A vote is 1 for PII, -1 for non-PII, or 0 to abstain.
    """
    checksum_valid = _by_kind({"card": _passes_luhn(), "iban": _passes_mod_97()})
    is_filler = col("value").rlike(r"^(\p{L}++) \1(?: |$)|^(\w)(?:\W?\2)++$")
    cue_patterns = {
        kind: _trailing_cue_pattern(cue) for kind, cue in _POSITIVE_CUES.items()
    }
    stop_listed = _matches_kind_pattern("value", _STOP_LISTS)
    return {
        "shape": _matches_kind_pattern("value", _STRICT_PATTERNS),
        "checksum": coalesce(2 * checksum_valid.cast("int") - 1, lit(0)),
        "filler": -is_filler.cast("int"),
        "gazetteer": _matches_kind_pattern("value", _GAZETTEERS),
        "stop_list": -stop_listed,
        # Cues precede placeholders as well as real values, so ignore them for stop-listed values.
        "cue": _matches_kind_pattern("before", cue_patterns) * (1 - stop_listed),
        "counter_cue": -col("before")
        .rlike(_trailing_cue_pattern(_NEGATIVE_CUES))
        .cast("int"),
    }


def _trailing_cue_pattern(cues: str) -> str:
    """Build a regex matching text that ends with one of the cues and at most two more words."""
    return rf"(?iU)\b(?:{cues})\b\W*+(?:\w++\W++){{0,2}}$"


def _matches_kind_pattern(column: str, patterns: dict[str, str]) -> Column:
    is_match = _by_kind(
        {kind: col(column).rlike(pattern) for kind, pattern in patterns.items()}
    )
    return is_match.eqNullSafe(True).cast("int")


def _by_kind(cases: dict[str, Column]) -> Column:
    return coalesce(*(when(col("kind") == kind, case) for kind, case in cases.items()))


def _digits() -> Column:
    return regexp_replace("value", "[^0-9]", "")


def _passes_luhn() -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(
        regexp_extract_all(reverse("value"), lit("[0-9]"), 0), weight_digit
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_digits()).between(14, 19), total % 10 == 0)


def _passes_mod_97() -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace("value", "^(.{4})(.*)", "$2$1")
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )
