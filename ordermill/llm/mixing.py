"""Mix sources to target weights by weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit in its target. The remainder is sampled
as in Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document
gets an exponential key divided by its quality, and the lowest keys are selected up to the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from ordermill.llm.columns import (
    PassthroughColumns,
    text_or_empty,
    deterministic_uniform,
    words,
)
from ordermill.llm.prefix_sums import compute_slice_offsets, with_exclusive_prefix_sum
from ordermill.llm.tables import get_shuffle_partitions, written
from ordermill.operators.ordered import OrderedGroups, row_number, running_sum

MIX_COLUMNS = ("size", "source_size", "target", "taken", "copies")
MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix. Adds ``MIX_COLUMNS``.

    A budget of ``budget_ratio`` times the corpus size is allocated across sources by ``weights``
    (``source``, ``weight``). Each source is capped at ``max_epochs`` times its own size, and the
    excess is redistributed to the others. A source's sampled size is within half a document of its
    ``target``. ``size`` defaults to the word count and ``quality`` to :func:`prose_quality`.

    A null source is treated as a separate source. Sources without a positive weight or size
    contribute nothing. A null or empty text has size 0, and a null quality is treated as the
    minimum. Duplicate rows count separately; they tie, so any of them may get the extra copy.
    """
    size = F.size(words()) if size is None else size
    quality = prose_quality() if quality is None else quality
    quality = greatest(nanvl(quality, lit(0)), lit(MIN_QUALITY))
    quality = least(quality, lit(MAX_QUALITY))
    passthrough = PassthroughColumns(docs, without=MIX_COLUMNS)
    keyed_df = docs.select(
        *passthrough.hidden(),
        _source_group(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        (-log(deterministic_uniform(seed, "doc_id", text_or_empty())) / quality).alias(
            "key"
        ),
    )
    # The log of an exponential key has a density of at most 1/e, regardless of the quality scores.
    keyed_df = keyed_df.withColumn(
        "slice", floor(log("key") * get_shuffle_partitions(docs))
    )
    keyed_df = keyed_df.fillna(0, "slice")

    offsets = written(compute_slice_offsets(keyed_df, col("size")))
    sources = offsets.select("group", "group_total").distinct()
    budgets = offsets.join(
        _allocate_source_budgets(sources, weights, budget_ratio, max_epochs), "group"
    )
    ranked_df = with_exclusive_prefix_sum(
        keyed_df, budgets, ["key", "size"], col("size")
    )

    full_epochs = coalesce(floor(try_divide("target", "group_total")), lit(0))
    remainder = col("target") - full_epochs * col("group_total")
    copies = full_epochs + (col("before") + col("size") / 2 < remainder).cast("long")
    return ranked_df.select(
        *passthrough.restored(),
        "size",
        col("group_total").alias("source_size"),
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, **settings: float | Column
) -> DataFrame:
    """Return each input row, unchanged, repeated as many times as :func:`plan_mix` specifies."""
    plan = plan_mix(docs.withColumn("original_row", struct("*")), weights, **settings)
    return plan.select(inline(array_repeat("original_row", col("copies"))))


def prose_quality() -> Column:
    """Score plain prose as 1, decaying towards 0 as the fraction of markup and ``!`` grows."""
    text = text_or_empty()
    noise_ratio = regexp_count(text, lit(r"[#*$%&|<>{}\\^~!]")) / (length(text) + 1)
    return exp(-10 * noise_ratio)


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = OrderedGroups.of(sources, [], ["unnamed", "source"]).with_columns(
        place=row_number()
    )
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return ranked.rows.select("source", weight.alias("weight"))


def _source_group() -> Column:
    return struct(col("source").cast("string").alias("source")).alias("group")


def _allocate_source_budgets(
    sources: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``min(cap, level * weight)``.

    Sources are sorted by descending cap-to-weight ratio, so those capped last come first. Treating
    each prefix as the uncapped set gives a candidate level. The highest candidate is the level at
    which the allocations sum to the budget.
    """
    weights = weights.groupBy(_source_group()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = sources.join(weights.where("weight > 0"), "group", "left").withColumn(
        "cap",
        when(col("weight") > 0, col("group_total") * float(max_epochs)).otherwise(0.0),
    )
    weighted_df = weighted_df.withColumn("tightness", -col("cap") / col("weight"))
    ordered = OrderedGroups.of(weighted_df, [], ["tightness", "group"])
    corpus_size, total_cap = ordered.rows.agg(
        F.sum("group_total"), F.sum("cap")
    ).first()
    shortfall = budget_ratio * (corpus_size or 0) - (total_cap or 0)
    prefixes = ordered.with_columns(
        free_cap=running_sum("cap"), free_weight=running_sum("weight")
    )
    level = prefixes.rows.agg(
        F.max((col("free_cap") + shortfall) / col("free_weight"))
    ).first()
    target = least("cap", col("weight") * (level[0] or 0.0))
    return ordered.rows.select("group", target.alias("target"))
