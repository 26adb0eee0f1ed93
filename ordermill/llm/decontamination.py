"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Items and documents are normalized to templates (see ``templates``), whose sliding windows are
joined by hash. Windows that align with an item at the same offset form a match. A match counts if
its slots are substituted consistently: a value repeated in the item always maps to the same value,
and distinct names stay distinct. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.columns import PassthroughColumns, document_key
from ordermill.llm.screened_join import bloom_filter_join
from ordermill.llm.tables import broadcast_if_small, written, materialize_with_cleanup
from ordermill.llm.templates import NAME, is_slot, with_template

CONTAMINATION_COLUMNS = (
    "contaminated",
    "n_items",
    "item_id",
    "coverage",
    "reparameterised",
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item."""

    window: int = 8
    """Tokens per window. A shorter item is a single window and must match its original values."""
    min_item_tokens: int = 4
    """Shorter items, such as a bare "yes", are not evidence of contamination and are ignored."""
    min_tokens: int = 13
    min_coverage: float = 0.8
    """Matches must cover ``min_tokens`` of the item's tokens, or this fraction of them."""
    min_consistency: float = 0.8
    """The fraction of a match's substitutions that must be free of conflicts."""


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per ``document`` (ID and text hash) and ``item_id`` found in it.

    ``coverage`` is the fraction of the item's tokens matched, and ``reparameterised`` indicates
    whether any slot value differs. Null or empty items and texts never match. Duplicate items and
    documents count once; null IDs match like any others.
    """

    def find_matches() -> DataFrame:
        item_windows_df = written(_build_benchmark_windows(benchmark_df, rules))
        widths = sorted(
            row.width for row in item_windows_df.select("width").distinct().collect()
        )
        widths = widths or [rules.window]
        keyed_df = docs_df.select(document_key().alias("document"), "text")

        # Prefilter by hash, so most documents only need their window hashes computed.
        hashes_df = _explode_windows(
            with_template(keyed_df).drop("tokens"), widths
        ).select("document", "hash")
        hits_df = bloom_filter_join(
            hashes_df,
            written(item_windows_df.select("hash").distinct()),
            "hash",
            "document",
        )
        hits_df = broadcast_if_small(written(hits_df.select("document").distinct()))
        candidates_df = written(
            keyed_df.join(hits_df, "document", "left_semi").dropDuplicates(["document"])
        )

        windows_df = _add_match_keys(
            _explode_windows(with_template(candidates_df), widths), rules
        )
        windows_df = windows_df.select("document", "key", "start", "values")
        return _aggregate_hits(
            bloom_filter_join(windows_df, item_windows_df, "key", "document"), rules
        )

    return materialize_with_cleanup(docs_df.sparkSession, find_matches)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add ``CONTAMINATION_COLUMNS``: the matched item count and the item with the highest coverage.

    Ties are broken by the lowest item ID. A clean document has a null ``item_id``.
    """
    ranked_match = struct(
        (-col("coverage")).alias("rank"), "item_id", "reparameterised", "coverage"
    )
    contamination = find_contamination(docs_df, benchmark_df, rules).groupBy("document")
    contamination = contamination.agg(
        count("*").alias("n_items"), F.min(ranked_match).alias("best")
    )
    passthrough = PassthroughColumns(docs_df, without=CONTAMINATION_COLUMNS)
    keyed_df = docs_df.select(*passthrough.hidden(), document_key().alias("document"))
    return keyed_df.join(contamination, "document", "left").select(
        *passthrough.restored(),
        isnotnull("best").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the rest unchanged."""
    contaminated_df = broadcast_if_small(
        find_contamination(docs_df, benchmark_df, rules).select("document")
    )
    passthrough = PassthroughColumns(docs_df)
    keyed_df = docs_df.select(*passthrough.hidden(), document_key().alias("document"))
    return keyed_df.join(contaminated_df, "document", "left_anti").select(
        passthrough.restored()
    )


def _explode_windows(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each template into one row per window, with its ``start``, ``width`` and ``hash``."""
    df = df.withColumn("width", explode(lit(widths)))
    last_start = size("template") - col("width")
    df = df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    tokens = [
        expr(f"IF({n} < width, template[start + {n}], NULL)")
        for n in range(max(widths))
    ]
    return df.withColumn("hash", xxhash64(*tokens))


def _add_match_keys(windows_df: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Add each window's ``values``, ``kinds`` and join ``key``.

    A short window, or one that is mostly slots, would match any table of numbers or list of names,
    so its key also includes its values.
    """
    windows_df = windows_df.withColumn(
        "values", expr("slice(tokens, start + 1, width)")
    )
    windows_df = windows_df.withColumn(
        "kinds", expr("slice(template, start + 1, width)")
    )
    num_slots = size(F.filter("kinds", is_slot))
    needs_exact_match = (col("width") < rules.window) | (2 * num_slots > rules.window)
    return windows_df.withColumn(
        "key", xxhash64("hash", when(needs_exact_match, col("values")))
    )


def _build_benchmark_windows(
    benchmark_df: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Build windows for the original and lowercased text of each benchmark item.

    Both are indexed because a lowercased copy has no name slots in its template.
    """
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    case_variants = explode(array("text", lower("text"))).alias("text")
    items_df = written(with_template(benchmark_df.select(item, case_variants)))
    windows_df = _explode_windows(
        items_df, [*range(rules.min_item_tokens, rules.window), rules.window]
    )
    windows_df = windows_df.where(
        col("width") == least(size("template"), lit(rules.window))
    )
    keyed_df = _add_match_keys(windows_df, rules).select(
        "item",
        "hash",
        "key",
        "width",
        "kinds",
        size("template").alias("item_tokens"),
        col("start").alias("item_start"),
        col("values").alias("item_values"),
    )
    return keyed_df.distinct()


def _aggregate_hits(hits_df: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Aggregate window hits into the document-item pairs that meet the thresholds.

    The arrays aggregated for each match or pair are bounded by the length of the item.
    """
    aligned = arrays_zip("kinds", "item_values", "values")
    slots = F.filter(aligned, lambda token: is_slot(token["kinds"]))
    positions = sequence("item_start", col("item_start") + col("width") - 1)
    offset = col("start") - col("item_start")
    matches_df = hits_df.groupBy("document", "item", "item_tokens", offset).agg(
        _collect_array_union(slots).alias("slots"),
        _collect_array_union(positions).alias("places"),
    )
    has_changed_slot = exists(
        "slots", lambda slot: slot["item_values"] != slot["values"]
    )
    coverage_df = (
        matches_df.where(_slot_consistency(col("slots")) >= rules.min_consistency)
        .groupBy("document", "item", "item_tokens")
        .agg(
            size(_collect_array_union(col("places"))).alias("covered"),
            F.max(has_changed_slot).alias("changed"),
        )
        .withColumn("coverage", col("covered") / col("item_tokens"))
    )
    meets_threshold = (col("covered") >= rules.min_tokens) | (
        col("coverage") >= rules.min_coverage
    )
    return coverage_df.where(meets_threshold).select(
        "document", "item.item_id", "coverage", col("changed").alias("reparameterised")
    )


def _slot_consistency(slots: Column) -> Column:
    """Return 1 minus the fraction of distinct substitutions that conflict with another."""

    def count_duplicates(entries: Column, field: str) -> Column:
        distinct = array_distinct(transform(entries, lambda slot: slot[field]))
        return size(entries) - size(distinct)

    name_slots = F.filter(slots, lambda slot: slot["kinds"] == NAME)
    conflicts = count_duplicates(slots, "item_values") + count_duplicates(
        name_slots, "values"
    )
    return 1 - conflicts / greatest(size(slots), lit(1))


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))
