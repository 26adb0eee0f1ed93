"""Normalize text to a template of lowercase tokens, with typed placeholders for its parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    split,
    when,
    zip_with,
)

from ordermill.llm.columns import text_or_empty

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Kana and Han are written without spaces, so each of their characters is a token.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
_TOKEN_PATTERN = (
    r"[a-zA-ZÀ-ÖØ-öø-\u024F\u0300-\u036F]++"
    r"|[0-9]++(?:[.,/:][0-9]++)*+"
    rf"|[$%£¥°€{_CJK_RANGES}]"
    rf"|(?=[^\x00-\x7F])[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]++"
)
# English numerals.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
""".split()
# Units of money, length, mass, volume, time, speed and temperature.
_UNITS = """
    $ £ ¥ € % ° percent cent cents dollar dollars euro euros pound pounds yen rupee rupees
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz lb lbs
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit kelvin
""".split()
# Common sentence starters in English, German, French and Spanish. Capitalized, they are not names.
_SENTENCE_STARTERS = """
    a after all an and are as at be but by calculate each every find for from he her his how if in
    is it of on she so that the then there they this to was we what when where which who why with
    das dem den der des die ein eine er es im ist mit nicht sie und von wenn wie zu
    au dans de du elle en est et il la le les pour que qui si un une
    al con del el las los no para por se su una
""".split()


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two arrays of equal length: lowercase ``tokens`` and ``template``.

    Each token is classified independently of its neighbors, so a passage produces the same
    template regardless of surrounding text or punctuation.
    """
    df = df.withColumn(
        "raw", regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)
    )
    df = df.withColumn("tokens", split(F.lower(array_join("raw", " ")), " "))
    return df.withColumn(
        "template", zip_with("raw", "tokens", _canonicalize_token)
    ).drop("text", "raw")


def is_slot(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.startswith("<")


def _canonicalize_token(raw: Column, lower: Column) -> Column:
    is_proper_noun = (
        (raw != lower) & ~lower.isin(_SENTENCE_STARTERS) & raw.rlike(r"^\p{Lu}\p{Ll}")
    )
    return (
        when(raw.between("0", ":") | lower.isin(_NUMBER_WORDS), NUMBER)
        .when(lower.isin(_UNITS), UNIT)
        .when(is_proper_noun, NAME)
        .otherwise(lower)
    )
