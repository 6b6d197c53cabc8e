"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter

import pytest

from reelwise.llm import jobs, jobs_sql, near_duplicates
from reelwise.llm.near_duplicates import (
    ChosenPathSettings,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
    run_sql,
    shingles,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def assert_matches_brute_force(
    spark, texts: dict, settings: ChosenPathSettings
) -> Counter:
    docs = with_clashing_columns(
        documents(spark, texts), "node", "root", "cell", "first", "component_id"
    )
    rows = find_near_duplicate_components(docs, settings).collect()
    expected = find_connected_components(
        texts, settings.shingle_words, settings.percent
    )
    assert sorted(rows) == sorted(
        (i, len(shingles(texts[i], settings.shingle_words)), root, i == root)
        for i, root in expected.items()
    )
    return Counter(Counter(expected.values()).values())


def test_report_matches_sql_on_sample_data(spark, sample):
    assert_same_rows(
        jobs.near_duplicate_report(spark, sample),
        run_sql(jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL, sample),
    )


def test_handles_edge_cases_duplicates_chains_and_threshold_boundary(spark):
    long_text = generate_text(1, 60_000)
    chain_words = generate_text(2, 400).split()
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        "TWO\n words",
        "😀 É é \x00 ▁",
        long_text,
        replace_random_words(long_text, 1, 50),
        long_text[:20_000],
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    # In each triple, the first text has 100 shingles; the second shares 85 of them and the third 84.
    for seed in range(100, 200):
        words = [f"w{seed}x{i}" for i in range(102)]
        texts += [" ".join(words), " ".join(words[:87]), " ".join(words[-86:])]
    size_counts = assert_matches_brute_force(
        spark,
        dict(enumerate(texts, -5)),
        ChosenPathSettings(shingle_words=3, percent=85),
    )
    assert size_counts[50] == 1 and size_counts[2] > 100


def test_large_clusters_near_threshold_are_split_into_blocks_without_losing_edges(
    spark, tighten
):
    tighten(links_per_task=150)
    dense_base = generate_text(1, 300)
    sparse_base = generate_text(2, 150)
    shared_passage = generate_text(3, 60)
    texts = [replace_random_words(dense_base, seed, 1) for seed in range(200)]
    texts += [
        replace_random_words(sparse_base, seed, 2 + seed % 3) for seed in range(200)
    ]
    texts += [
        replace_random_words(texts[200 + seed], 1000 + seed, 1)
        for seed in range(2, 200, 3)
    ]
    texts += [f"{generate_text(seed, 30)} {shared_passage}" for seed in range(10, 110)]
    size_counts = assert_matches_brute_force(
        spark,
        dict(enumerate(texts)),
        ChosenPathSettings(small_node=4, rounds=2, block_bytes=150_000),
    )
    assert size_counts[200] == 1 and size_counts[2] > 10 and size_counts[1] >= 100


def test_templated_documents_avoid_all_pairs_block_comparison_without_losing_edges(
    spark, monkeypatch
):
    def make_templated_text(seed: int, n_words: int) -> str:
        return " ".join(
            [generate_text(1, 204), *(f"own{seed}x{i}" for i in range(n_words))]
        )

    # All texts share 200 template shingles. Jaccard similarity is 77% with 30 unique shingles each and 63% with 60.
    texts = [make_templated_text(seed, 30 + 30 * (seed % 2)) for seed in range(600)]
    texts += [f"{texts[seed]} more" for seed in range(0, 100, 5)]
    # The text with 22 unique shingles just meets the threshold against those with 28 and matches no others.
    texts += [
        make_templated_text(1000, 22),
        make_templated_text(1001, 28),
        make_templated_text(1002, 28),
    ]
    row_counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def confirmed_links_spy(blocks, settings):
        row_counts.append(blocks.count())
        return original_confirmed_links(blocks, settings)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirmed_links_spy)
    size_counts = assert_matches_brute_force(
        spark, dict(enumerate(texts)), ChosenPathSettings(block_bytes=250_000)
    )
    assert size_counts == {1: 580, 2: 20, 3: 1}
    # The texts span 16 blocks, so comparing all block pairs would replicate every text 32 times.
    assert len(row_counts) == 2 and row_counts[1] < 6 * len(texts)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(1, 200)
    records = [
        (5, text),
        *[(3, replace_random_words(text, 1, 1))] * 2,
        (7, text.upper()),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(documents(spark, records), "root")
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        docs.collect()[i] for i in (1, 4, 5, 6)
    )


def test_empty_table(spark):
    assert not find_near_duplicate_components(documents(spark, {})).collect()


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert ChosenPathSettings(percent=100).trees == 1
    assert (
        ChosenPathSettings(recall=0.9).trees
        < ChosenPathSettings().trees
        < ChosenPathSettings(percent=60).trees
    )
    with pytest.raises(ValueError, match="percent"):
        ChosenPathSettings(percent=10)
