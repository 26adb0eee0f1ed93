"""Flag documents whose metrics under public tokenisers are outliers for their language and script.

Tables, markup, all-caps text, mojibake and gibberish all affect tokeniser fertility: characters per
token, the byte fallback rate, or token entropy (see ``fertility``). Normal values vary by language,
so tolerance bands are computed from the corpus for each language and script.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    least,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    when,
)

from ordermill.llm.batches import map_text_chunks
from ordermill.llm.columns import PassthroughColumns, document_key
from ordermill.llm.fertility import METRICS_SCHEMA, TextMetricsCalculator
from ordermill.llm.tables import written
from ordermill.llm.word_tokens import read_tokenizer_file
from ordermill.operators.joins import salted_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a metric ``below`` and ``above`` its group median; None is unbounded.

    The band is at least ``spreads`` times the distance from the median to the nearer quartile, the
    one less affected by outliers. It widens by ``noise`` divided by the square root of the text's
    token count.
    """

    below: float | None
    above: float | None
    noise: float
    spreads: float = 6.0

    def excludes(self, value: Column, quartiles: Column) -> Column:
        """Return whether ``value`` is outside the band, given its group's three quartiles."""
        spread = self.spreads * least(
            quartiles[1] - quartiles[0], quartiles[2] - quartiles[1]
        )
        margin = self.noise / sqrt(greatest("n_tokens", lit(1)))
        is_outlier = lit(False)
        deviation = value - quartiles[1]
        for width, distance in (self.below, -deviation), (self.above, deviation):
            if width is not None:
                is_outlier |= distance > greatest(spread, lit(width)) + margin
        return is_outlier


DEFAULT_BANDS = MappingProxyType(
    {
        "chars_per_token": ToleranceBand(below=0.25, above=1.0, noise=3.0),
        "chars_per_byte_token": ToleranceBand(below=0.25, above=1.0, noise=3.0),
        "fallback_share": ToleranceBand(below=None, above=0.05, noise=0.5),
        "token_entropy": ToleranceBand(below=0.4, above=2.5, noise=10.0),
    }
)


def evaluate_quality(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    bands: Mapping[str, ToleranceBand] = DEFAULT_BANDS,
) -> DataFrame:
    """Add the ``fertility.METRICS_SCHEMA`` columns, ``base_failed``, ``out_of_band`` and ``kept``.

    A text fails the base rules if it has too few words, or too many words in repeated n-grams.
    ``out_of_band`` lists the metrics outside their tolerance bands. Quartiles are exact to three
    decimal places and computed over all distinct texts that pass the base rules.

    Null or empty text has no words and fails. If ``lang`` is missing or null, rows are grouped by
    script alone. Duplicate rows get the same result and count once.
    """
    tokenizer_files = [
        read_tokenizer_file(name, tokenizer_dir)
        for name in (SENTENCEPIECE_MODEL_FILE, BYTE_BPE_RANKS_FILE)
    ]
    vocabularies = docs.sparkSession.sparkContext.broadcast(tokenizer_files)
    lang = (col("lang") if "lang" in docs.columns else lit(None)).cast("string")
    join_key = document_key().withField("lang", lang).alias("document")
    metrics_struct = map_text_chunks(
        lambda: TextMetricsCalculator(*vocabularies.value), METRICS_SCHEMA
    ).alias("measures")
    metrics = written(
        docs.select(join_key, metrics_struct)
        .select("document", "measures.*")
        .distinct()
    )
    output_columns = [*metrics.columns[1:], "base_failed", "out_of_band", "kept"]

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics = metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )
    metrics = metrics.withColumn("group", struct("document.lang", "script"))
    evaluated = salted_join(
        metrics, _compute_quartiles(metrics, bands), ["group"], "document", how="left"
    )
    violations = [
        when(band.excludes(col(name), col(f"quartiles.{name}")), name)
        for name, band in bands.items()
    ]
    evaluated = evaluated.withColumn("out_of_band", array_compact(array(*violations)))
    evaluated = evaluated.withColumn(
        "kept", ~col("base_failed") & (size("out_of_band") == 0)
    )

    passthrough = PassthroughColumns(docs, without=output_columns)
    joined = docs.select(*passthrough.hidden(), join_key).join(evaluated, "document")
    return joined.select(*passthrough.restored(), *output_columns)


def _compute_quartiles(
    metrics: DataFrame, bands: Mapping[str, ToleranceBand]
) -> DataFrame:
    """Compute quartiles per group. Rounding bounds the aggregation buffer for any group size."""
    valid_metrics = metrics.where("NOT base_failed").select(
        "group", "document.text_hash", *bands
    )
    quartiles = [
        percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name) for name in bands
    ]
    return (
        valid_metrics.distinct()
        .groupBy("group")
        .agg(struct(*quartiles).alias("quartiles"))
    )
