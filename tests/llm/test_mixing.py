"""Tests for Poisson resampling against the Poisson CDF and the target source weights."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from shelfmark.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from shelfmark.schemas import DOUBLE, schema
from shelfmark.sources.scratch import create_local_df


@pytest.fixture
def corpus(spark):
    """Return a corpus with three sources of 81,000, 36,000 and 1,000 bytes."""
    return spark.range(10_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 8100 THEN 'web' WHEN id < 9900 THEN 'books' END AS source",
        "repeat('x', if(source <=> 'books', 19, 9)) AS text",
    )


def byte_shares(mixed_df) -> dict:
    sizes = mixed_df.groupBy("source").agg(F.sum(length("text") + 1)).collect()
    return {source: size / 118_000 for source, size in sizes}


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = list(product((1e-6, 0.2, 0.5, 0.9, 0.999999), (1e-4, 1.0, 7.5, 3000.0)))
    cases_df = create_local_df(
        spark, cases + [(0.9, 0.0)], schema(u=DOUBLE, mean=DOUBLE)
    )
    result_rows = cases_df.select(poisson_quantile(col("u"), col("mean"))).collect()
    assert [row[0] for row in result_rows] == [
        reference_quantile(*case) for case in cases
    ] + [0]


def test_source_proportions_match_fixed_weights(corpus):
    mixed_df = mix_sources(
        corpus, fixed_weights({"books": 3, None: 1, "absent": 5}), epochs=2
    )
    assert byte_shares(mixed_df) == pytest.approx({"books": 1.5, None: 0.5}, rel=0.04)


def test_tempered_weights_with_too_many_sources_to_broadcast(corpus, as_if_huge):
    weights = {"web": 9, "books": 6, None: 1}
    shares = byte_shares(mix_sources(corpus, tempered_weights(0.5)))
    assert shares == pytest.approx(
        {source: weight / 16 for source, weight in weights.items()}, rel=0.08
    )


def test_output_order_is_random_and_depends_only_on_seed(corpus):
    def collect_mixed_ids(df, seed):
        return [
            row.doc_id
            for row in mix_sources(df, tempered_weights(1), seed=seed).collect()
        ]

    doc_ids = collect_mixed_ids(corpus, 1)
    assert (
        doc_ids
        == collect_mixed_ids(corpus.repartition(7), 1)
        != collect_mixed_ids(corpus, 2)
    )
    assert sum(a < b for a, b in zip(doc_ids, doc_ids[1:])) == pytest.approx(
        len(doc_ids) / 2, rel=0.03
    )
    assert len(set(doc_ids)) == pytest.approx(10_000 * (1 - math.exp(-1)), rel=0.03)


def test_heavy_upsampling_emits_each_copy_exactly_once(corpus):
    mixed_rows = mix_sources(
        corpus.filter("doc_id <= 9901"), fixed_weights({None: 1})
    ).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert all(row.copies == copy_counts[row.doc_id] > 5_000 for row in mixed_rows)
    expected = {
        (doc_id, copy) for doc_id in (9900, 9901) for copy in range(copy_counts[doc_id])
    }
    assert {(row.doc_id, row["copy"]) for row in mixed_rows} == expected


def test_empty_weights_return_no_rows_and_negative_weight_raises(corpus):
    assert mix_sources(corpus, fixed_weights({})).collect() == []
    with pytest.raises(ValueError):
        fixed_weights({"web": -1})
