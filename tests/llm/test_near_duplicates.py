"""Tests for weighted MinHash clustering against brute-force weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shelfmark.llm import near_duplicates, queries
from shelfmark.llm.components import connected_components
from shelfmark.llm.minhash import NUM_CELLS, WeightedMinHashSampler, hash_shingles
from shelfmark.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from shelfmark.schemas import BIGINT, schema
from shelfmark.sources.scratch import create_local_df, materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_in_doc_order,
    random_text,
    table,
    random_words,
)
from tests.support import assert_rows_equal, to_multiset


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def pairwise_similarities(texts: list[str], to_terms) -> dict[tuple[int, int], float]:
    """Return the weighted Jaccard similarity of each pair, with IDF over ``to_terms(shingles)``."""
    tokenized = [text.lower().split() for text in texts]
    counts = [
        Counter(" ".join(w[n : n + 5]) for n in range(max(len(w) - 4, 1)))
        for w in tokenized
    ]
    shingles = list(set().union(*counts))
    terms = dict(zip(shingles, to_terms(shingles)))
    doc_freq = Counter(
        term for doc_counts in counts for term in set(map(terms.get, doc_counts))
    )
    idf = {
        s: 1 + math.log(1.01 / (doc_freq[terms[s]] / len(texts) + 0.01)) for s in terms
    }
    totals = [
        sum(n * idf[shingle] for shingle, n in doc_counts.items())
        for doc_counts in counts
    ]

    def weighted_jaccard(a: int, b: int) -> float:
        common_shingles = counts[a].keys() & counts[b].keys()
        intersection = sum(
            min(counts[a][s], counts[b][s]) * idf[s] for s in common_shingles
        )
        return intersection / (totals[a] + totals[b] - intersection)

    return {
        pair: weighted_jaccard(*pair) for pair in combinations(range(len(texts)), 2)
    }


def cells(shingles: list[str]) -> list[int]:
    return [
        int(hashes[0]) % NUM_CELLS for hashes in hash_shingles(pa.array(shingles), 5)
    ]


def brute_force_clusters(texts: list[str]) -> list[int]:
    edges = [
        pair
        for pair, score in pairwise_similarities(texts, cells).items()
        if score >= 0.8
    ]
    return list(smallest_reachable(range(len(texts)), edges).values())


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if n in positions else word for n, word in enumerate(words)
    )


def make_near_duplicate_corpus() -> list[str]:
    """Build a shuffled corpus with several kinds of overlap.

    Includes exact duplicates, edited variants with outliers, a chain of sliding windows, and
    otherwise unrelated texts that share a passage.
    """
    base_words = random_words(200, 1)
    chain_words = random_words(400, 2)
    passage = random_text(100, 3)
    texts = [random_text(60, 4)] * 30
    texts += [
        replace_random_words(base_words, 1 + seed % 5, seed) for seed in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 200, 10)]
    texts += [
        f"{passage} {random_text(4 + seed % 12, seed)}" for seed in range(100, 150)
    ]
    texts += [random_text(40, seed) for seed in range(200, 230)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "limits",
    [{}, {"BLOCK_LOAD": 5_000, "CROWDED_BLOCKS": 1, "REDEAL_BLOCKS": 1}],
    ids=["one block", "blocks of four texts"],
)
def test_clusters_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(near_duplicates, name, value)
    texts = make_near_duplicate_corpus()
    cluster_ids = brute_force_clusters(texts)
    expected = [
        (doc_id, root, cluster_ids.count(root))
        for doc_id, root in enumerate(cluster_ids)
    ]
    assert_rows_equal(
        near_duplicate_classes(make_documents_df(spark, texts)), *expected
    )


def test_exhaustive_block_comparison_alone_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 5_000)
    assign_blocks = near_duplicates._BucketLinker._random_seats
    monkeypatch.setattr(
        near_duplicates._BucketLinker,
        "_random_seats",
        lambda *args: assign_blocks(*args).limit(1),
    )
    texts = make_near_duplicate_corpus()
    cluster_ids = collect_in_doc_order(
        near_duplicate_classes(make_documents_df(spark, texts)), "class_id"
    )
    assert cluster_ids == brute_force_clusters(texts)


@given(st.lists(st.text("aaaaaAé\0 \n\xa0", max_size=60), min_size=1, max_size=20))
def test_shingle_hashes_match_iff_words_match(texts):
    tokenized = [text.lower().encode().split() for text in texts]
    shingles = [
        tuple(w[n : n + 2]) for w in tokenized for n in range(max(len(w) - 1, bool(w)))
    ]
    hashes = np.concatenate(
        hash_shingles(pa.array(["skipped", *texts]).slice(1), 2)
    ).tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_hashed_document_frequencies_approximate_exact_similarity():
    texts = make_near_duplicate_corpus()
    assert pairwise_similarities(texts, cells) == pytest.approx(
        pairwise_similarities(texts, list), abs=0.01
    )


def test_query_finds_near_duplicates_in_sample_corpus(spark, data_dir):
    sample = pq.read_table(data_dir / "sf0.001" / "documents.parquet").sort_by("doc_id")
    cluster_ids = collect_in_doc_order(
        queries.near_duplicates(spark, str(data_dir / "sf0.001")), "class_id"
    )
    doc_ids = sample["doc_id"].to_pylist()
    assert cluster_ids == [
        doc_ids[root] for root in brute_force_clusters(sample["text"].to_pylist())
    ]


def test_edge_case_rows_are_clustered_by_text_only(spark):
    assert_rows_equal(
        near_duplicate_classes(table(spark, EDGE_CASE_ROWS)),
        *[(1, 1, 2), (1, 1, 2), (1, 1, 1), (None, None, 1)],
        *[(None, 4, 3), (4, 4, 3), (5, 4, 3), (6, 6, 1), (7, 7, 1), (8, 8, 1)],
    )


def test_keeps_one_row_per_cluster_with_salted_joins(spark, as_if_huge):
    variant = (9, EDGE_CASE_ROWS[3][1].upper() + " more", "de", "web", 0)
    rows = EDGE_CASE_ROWS + EDGE_CASE_ROWS[:1] * 20 + [variant]
    expected = [EDGE_CASE_ROWS[index] for index in (0, 2, 5, 7, 8, 9)] + [variant]
    assert to_multiset(drop_near_duplicates(table(spark, rows))) == to_multiset(
        expected
    )


def test_duplicate_row_does_not_cause_shuffle_of_other_rows(spark):
    docs_df = make_documents_df(spark, [random_text(30, seed) for seed in range(12)])
    with_duplicate_df = docs_df.unionByName(docs_df.filter("doc_id = 3"))
    materialized_df = materialize(with_duplicate_df).withColumn(
        "home", spark_partition_id()
    )
    deduped_rows = (
        drop_near_duplicates(materialized_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.doc_id for row in deduped_rows) == list(range(12))
    assert all(row.task == row.home for row in deduped_rows if row.doc_id != 3)


@pytest.mark.parametrize("repeats", [1, 3])
def test_signature_match_rate_approximates_weighted_jaccard(repeats):
    sampler = WeightedMinHashSampler(
        np.random.default_rng(1).random(NUM_CELLS) ** 8, 0.01, width=1, samples=2_000
    )
    common = random_words(300, 1)
    texts = [
        " ".join(common + random_words(100, 2)),
        " ".join(common * repeats + random_words(50, 3)),
    ]
    left, right = sampler.weigh(pa.array(texts))
    match_rate = np.mean(sampler.signature(left) == sampler.signature(right))
    assert match_rate == pytest.approx(left.similarity(right), abs=0.035)


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(120), 120)
    edges = [*zip(nodes[:60], nodes[1:61]), *((nodes[70], node) for node in nodes[71:])]
    roots = connected_components(
        create_local_df(spark, edges, schema(node=BIGINT, root=BIGINT))
    )
    expected = smallest_reachable(nodes, edges).items()
    assert_rows_equal(
        roots.rows, *((node, root) for node, root in expected if node != root)
    )
