"""Cluster near-duplicate documents by word shingle similarity, with no false negatives.

This is a pigeonhole similarity join on parity sketches (see ``parity``), in four steps. A text's
``slack`` is the largest symmetric difference it can have with a match.

1. *Prefilter.* A text with more than ``slack`` unshared signatures cannot have a match. This prunes
   most texts with one aggregation. Identical texts are treated as one ``node`` throughout.
2. *Bucket.* Each remaining text is assigned to the buckets of its ``slack + 1`` rarest signatures.
   Similar texts then share a bucket, while common passages do not create large buckets.
3. *Verify pivots.* Each text is verified against the most typical text in its buckets. This
   connects a group of near-duplicates with one comparison per member.
4. *Merge.* In buckets that still span several components, texts outside the largest component are
   compared with all others, tile by tile, by the Hamming distance of their bit sketches.

Every edge is verified on the actual shingles. Pairs already in one component are never generated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    inline_outer,
    isnull,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordermill.llm.columns import WORD_PATTERN, PassthroughColumns, text_or_empty
from ordermill.llm.parity import ParityScheme
from ordermill.llm.tables import broadcast_if_small, written, materialize_with_cleanup
from ordermill.llm.text_sketches import Sketcher
from ordermill.operators.components import connected_components
from ordermill.operators.joins import salted_join

CLUSTER_COLUMNS = ("n_shingles", "component_id")
PREFILTER_PASSES = 2
TILE_ROWS = 512
TILE_BYTES = 4 << 20
FIRST_PASS_PAIRS = 8


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A text that is null or has no words matches nothing and forms its own component. Duplicate rows
    get the same result. A document with a null id can still match, but ``component_id`` is null
    only if the component has no other id.
    """
    passthrough = PassthroughColumns(docs, without=CLUSTER_COLUMNS)
    df = docs.select(*passthrough.hidden(), "doc_id", _text_digest())
    df = salted_join(
        df,
        _cluster_distinct_texts(docs, width, percent),
        ["digest"],
        spread_by="doc_id",
    )
    component_id = expr("IF(n_shingles = 0, doc_id, leader.doc_id)").alias(
        "component_id"
    )
    return df.select(*passthrough.restored(), "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each component, plus all rows without words."""
    passthrough = PassthroughColumns(docs)
    representatives = _cluster_distinct_texts(docs, width, percent).where(
        "digest = leader.digest AND n_shingles > 0"
    )
    representatives = representatives.select(
        struct("leader.doc_id", "digest").alias("key")
    )
    df = docs.select(
        *passthrough.hidden(), struct("doc_id", _text_digest()).alias("key")
    )
    deduped_df = df.dropDuplicates(["key"]).join(representatives, "key", "left_semi")
    return deduped_df.select(passthrough.restored()).union(
        docs.where(~text_or_empty().rlike(WORD_PATTERN))
    )


def _cluster_distinct_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each distinct text's ``digest``, ``n_shingles`` and representative (``leader``)."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "The percentage must lie in 1..100 and the width must be positive."
        )
    sketcher = Sketcher(ParityScheme(percent), width)
    df = docs.select("doc_id", "text", _text_digest()).withColumn(
        "node", xxhash64("digest")
    )

    def build_clusters() -> DataFrame:
        sizes = written(_sizes(df, sketcher))
        candidates = written(_prefilter_candidates(df, sizes, sketcher))
        texts = df.join(
            broadcast_if_small(candidates.select("node")), "node", "left_semi"
        )
        texts = written(texts.drop("doc_id").dropDuplicates(["node"]))

        entries = written(_build_bucket_entries(texts, candidates, sketcher))
        entries = written(_merge_buckets_by_pivot(entries))
        components = connected_components(
            _verify_pairs(written(_build_star_pairs(entries)), texts, sketcher)
        )
        components = _merge_linked_components(entries, texts, components, sketcher)
        return _with_representative(
            sizes, _with_component(texts.select("digest", "node"), components)
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def _sizes(df: DataFrame, sketcher: Sketcher) -> DataFrame:
    df = df.withColumn("sized", sketcher.sizes())
    texts = df.groupBy("digest", "node", "sized").agg(F.min("doc_id").alias("doc_id"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    return texts.select("digest", "node", "sized.*", sort_key.alias("first"))


def _prefilter_candidates(
    df: DataFrame, sizes: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return the (node, band) pairs that may have a match, keyed by ``visit``.

    ``odd`` is an outlier score that grows with the text's unshared signatures in that band.
    Signatures are disjoint across bands, so bands are processed in separate passes to limit how
    many shuffle files exist at once.
    """

    def count_unshared(pass_index: int) -> DataFrame:
        return written(
            _explode_bands(df, sketcher.signatures(pass_index, PREFILTER_PASSES))
            .select(_node_band_key(), explode("signatures").alias("signature"))
            .groupBy("signature")
            .agg(F.min("visit").alias("visit"), F.max("visit").alias("last_visit"))
            .where("visit = last_visit")
            .groupBy("visit")
            .agg(count("*").alias("own"))
        )

    unshared_counts = reduce(
        DataFrame.union, map(count_unshared, range(PREFILTER_PASSES))
    )
    candidates = sizes.select("node", inline("bands")).select("*", _node_band_key())
    candidates = (
        candidates.join(unshared_counts, "visit", "left")
        .fillna(0, "own")
        .where("own <= slack")
    )
    return candidates.selectExpr(
        "visit", "node", "band", "slack", "own / (slack + 1) AS odd"
    )


def _build_bucket_entries(
    texts: DataFrame, candidates: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Assign each candidate to the buckets of its rarest signatures.

    Signatures found in the same candidates share a ``bucket``, identified by the XOR of those
    candidates' keys.
    """
    signatures = _explode_bands(texts, sketcher.signatures()).select(
        _node_band_key(), "signatures"
    )
    signatures = written(
        signatures.join(
            broadcast_if_small(candidates.select("visit")), "visit", "left_semi"
        )
    )
    postings = signatures.select("visit", explode("signatures").alias("signature"))
    buckets = postings.groupBy("signature").agg(
        count("*").alias("holders"), bit_xor("visit").alias("bucket")
    )
    entries = salted_join(postings, buckets, ["signature"], spread_by="visit")
    entries = (
        entries.groupBy("visit", "holders", "bucket").count().join(candidates, "visit")
    )
    rarest_first = Window.partitionBy("visit").orderBy("holders", "bucket")
    entries = entries.withColumn(
        "rarer", F.sum("count").over(rarest_first) - F.col("count")
    )
    return entries.where("rarer <= slack AND holders > 1").select(
        "node", "band", "odd", "bucket"
    )


def _merge_buckets_by_pivot(entries: DataFrame) -> DataFrame:
    """Merge buckets that share a ``pivot``, the member with the lowest outlier score.

    A group of near-duplicates produces many buckets with almost the same members. Merging them
    preserves every candidate pair and avoids repeated comparisons.
    """
    pivots = entries.groupBy("bucket").agg(F.min(struct("odd", "node")).alias("pivot"))
    entries = salted_join(entries, pivots, ["bucket"], spread_by="node")
    merged_bucket = xxhash64("pivot.node", "band").alias("bucket")
    return entries.select("node", "band", "pivot", merged_bucket).distinct()


def _build_star_pairs(entries: DataFrame) -> DataFrame:
    """Pair each text with the pivot that has the lowest outlier score across its buckets."""
    return (
        entries.groupBy("node")
        .agg(F.min("pivot")["node"].alias("other"))
        .where("node != other")
    )


def _merge_linked_components(
    entries: DataFrame, texts: DataFrame, components: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Merge all components that are connected by a matching pair.

    Two large components may have many matching pairs, but one is enough to merge them. Each pass
    therefore verifies only a text's closest candidates, and the limit grows until none are skipped.
    """
    sketches = _explode_bands(texts, sketcher.bit_sketches())
    limit = FIRST_PASS_PAIRS
    while True:
        members = _filter_multi_component_buckets(
            written(_with_component(entries, components))
        )
        tiles = _tile_buckets(members.join(sketches, ["node", "band"]))
        candidate_pairs = written(sketcher.close_pairs(tiles, limit))
        max_candidates = candidate_pairs.agg(F.max("candidates")).first()[0]
        if max_candidates is None:
            return components
        edges = _verify_pairs(
            candidate_pairs.select("node", "other").distinct(), texts, sketcher
        )
        components = connected_components(components.unionByName(edges))
        if max_candidates <= limit:
            return components
        limit *= 32


def _filter_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket spans multiple components.

    Adds the bucket's largest component (``main``) and its entry count (``total``).
    """
    mixed_buckets = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("main"),
            F.sum("count").alias("total"),
        )
        .where("total > main.count")
    )
    return salted_join(entries, mixed_buckets, ["bucket"], spread_by="node")


def _tile_buckets(members: DataFrame) -> DataFrame:
    """Split each bucket's pairwise comparisons into a grid of tiles.

    Rows hold the texts outside the largest component (``strays``); columns hold all ``members``.
    """
    tile_size = expr(f"greatest(least({TILE_ROWS}, shiftright({TILE_BYTES}, band)), 1)")
    n_rows = ceil((F.col("total") - F.col("main.count")) / tile_size)
    n_cols = ceil(F.col("total") / tile_size)

    def make_tile(row: Column, col: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), col.alias("column"), lit(is_probe).alias("stray")
        )

    column_tiles = transform(
        sequence(lit(0), n_rows - 1),
        lambda row: make_tile(row, pmod("node", n_cols), False),
    )
    row_tiles = transform(
        sequence(lit(0), n_cols - 1),
        lambda col: make_tile(pmod("node", n_rows), col, True),
    )
    tiles = when(expr("component = main.component"), column_tiles).otherwise(
        concat(column_tiles, row_tiles)
    )
    member = struct("node", "component", "size", "sketch").alias("member")
    return (
        members.select("bucket", "band", member, inline(tiles))
        .groupBy("bucket", "band", "row", "column")
        .agg(
            collect_list(when(F.col("stray"), F.col("member"))).alias("strays"),
            collect_list(when(~F.col("stray"), F.col("member"))).alias("members"),
        )
        .select("strays", "members")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the pairs that meet the threshold, as edges from the higher node id to the lower."""
    texts = texts.select("node", "text")
    pairs = salted_join(
        pairs, texts.toDF("other", "other_text"), ["other"], spread_by="node"
    )
    matches = pairs.join(texts, "node").where(
        sketcher.are_similar("text", "other_text")
    )
    return matches.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )


def _with_representative(sizes: DataFrame, members: DataFrame) -> DataFrame:
    members = members.join(sizes.select("digest", "first"), "digest")
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(members, representatives, ["component"], "node").select(
        "digest", "leader"
    )
    representative = coalesce("leader", "first").alias("leader")
    return sizes.join(assignments, "digest", "left").select(
        "digest", "n_shingles", representative
    )


def _explode_bands(texts: DataFrame, per_band: Column) -> DataFrame:
    return texts.select("node", per_band.alias("bands")).select(
        "node", inline_outer("bands")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    df = df.join(components, "node", "left")
    return df.withColumn("component", coalesce("parent", "node")).drop("parent")


def _node_band_key() -> Column:
    return xxhash64("node", "band").alias("visit")


def _text_digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")
