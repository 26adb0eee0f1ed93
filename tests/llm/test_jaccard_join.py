"""Sketch-based pruning has no false negatives compared with a brute-force Jaccard join."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries, tables
from ordermill.llm.jaccard_join import cluster_near_duplicates
from ordermill.llm.parity import ParityScheme
from tests.llm.corpora import (
    WORD,
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def brute_force_components(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> Counter:
    shingle_sets = []
    for _, text, *_ in rows:
        words = WORD.findall(ascii_lower(text or ""))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                for member in (merged := components[left] | components[right]):
                    components[member] = merged
    return Counter(
        (
            row[0],
            len(shingles),
            min({rows[i][0] for i in component} - {None}, default=None),
        )
        for row, shingles, component in zip(rows, shingle_sets, components)
    )


def make_adversarial_rows() -> list[tuple]:
    """Build variants around the threshold and band boundaries, plus chains and shared passages."""
    rng, texts = random.Random(5), []
    for length in (1, 3, 5, 8, 9, 14, 33, 37, 66, 70, 135, 260):
        words = generate_text(length, length).split()
        for variant in range(14):
            edited = (
                words[: rng.randint(length * 3 // 4, length)]
                if variant % 2
                else list(words)
            )
            for _ in range(rng.randint(0, 1 + length // 50)):
                edited.insert(rng.randint(0, len(edited)), f"x{rng.random()}")
            texts.append(" ".join(edited))
    chain = generate_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        generate_text("passage", 60) + " " + generate_text(n, n % 15 + 4)
        for n in range(60)
    ]
    texts += [
        texts[100].upper(),
        texts[100].replace(" ", "\n "),
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
    ]
    texts += [texts[120]] * 30
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, texts[0]), (3, texts[50])]


def count_result_rows(rows: list[dict]) -> Counter:
    return Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in rows
    )


def test_job_matches_brute_force(spark, shop_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(shop_dir, "documents")]
    assert count_result_rows(
        queries.near_duplicates(spark, shop_dir).collect()
    ) == brute_force_components(rows)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_pairs_at_threshold_pass_prefix_and_bit_sketch_filters(
    overlap, threshold_pct, split_ratio, seed
):
    scheme = ParityScheme(threshold_pct)
    difference = overlap * (100 - threshold_pct) // threshold_pct
    rng = np.random.default_rng(seed)
    tokens = rng.integers(2**64, size=overlap + difference, dtype=np.uint64)
    offset = round(split_ratio * difference)
    small, large = sorted(
        (np.sort(tokens[: offset + overlap]), np.sort(tokens[offset:])), key=len
    )

    band = scheme.bands(len(small))[-1][0]
    slacks = [dict(scheme.bands(len(token_set)))[band] for token_set in (small, large)]
    small_sigs, large_sigs = (
        set(scheme.signatures(s, band, k)) for s, k in zip((small, large), slacks)
    )
    assert (
        small_sigs & large_sigs
        and len(small_sigs - large_sigs) <= slacks[0]
        and len(large_sigs - small_sigs) <= slacks[1]
    )
    sketches = [
        int.from_bytes(scheme.bit_sketch(token_set, band))
        for token_set in (small, large)
    ]
    assert (sketches[0] ^ sketches[1]).bit_count() <= scheme.max_difference(
        len(small), len(large)
    )
