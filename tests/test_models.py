"""Tests for model holdout accuracy, data leakage and edge-case inputs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from shelfmark.functions.times import time_literal
from shelfmark.models.change import run_change_model
from shelfmark.models.families import name_families, run_name_families
from shelfmark.models.keep import run_keep_model
from shelfmark.models.queries import FORECAST_START, HOLDOUT_START
from shelfmark.operators.inventory import get_rejected_files
from shelfmark.queries import QUERIES
from shelfmark.schemas import BIGINT, DOUBLE, LISTING, REVIEWS, TEXT, schema
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.tables import load, load_snapshots, read_table
from shelfmark.specs import with_definitions
from tests.odd_tables import make_dirty_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    make_listing_df,
)

CHANGED_LATER_SQL = with_definitions(f"""
WITH timed AS (SELECT *, taken_at < TIMESTAMP '{FORECAST_START}' AS is_earlier
               FROM snapshot_valid JOIN usable USING (snapshot_id)),
earlier AS (SELECT * FROM timed WHERE is_earlier),
unseen AS (SELECT * FROM timed ANTI JOIN earlier USING (root, name, mtime) WHERE mtime IS NOT NULL)
SELECT DISTINCT product_id, product_id IN (SELECT product_id FROM unseen) AS changed_later
FROM earlier
""")


def area_under_roc(labeled_scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    positives = [score for label, score in labeled_scores if label]
    negatives = [score for label, score in labeled_scores if label is False]
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )


def test_keep_model_ranks_holdout_reviews_without_label_leakage(
    spark, data_dir, target
):
    reviews_df = load(spark, str(data_dir / "sf0.01"), "cleanup_reviews")
    listing_df = make_listing_df(spark, "4711 (2).jpg", "Thumbs.db", "1.jpg")
    result = run_keep_model(spark, reviews_df, listing_df, target, HOLDOUT_START)

    holdout_df = result.scores.filter("held_out").join(reviews_df, "review_id")
    auc = area_under_roc(holdout_df.select("worth_keeping", "keep_score").collect())
    assert auc >= 0.85
    assert result.quality.area_under_roc == pytest.approx(auc, abs=0.005)
    scored_df = read_table(
        spark, f"{target}/candidates", schema(name=TEXT, keep_score=DOUBLE)
    )
    predictions_df = scored_df.selectExpr("name", "keep_score > 0.5")
    assert_rows_equal(predictions_df, ("4711 (2).jpg", True), ("Thumbs.db", False))

    is_holdout = col("reviewed_at") >= time_literal(HOLDOUT_START)
    flipped_df = reviews_df.withColumn(
        "worth_keeping", col("worth_keeping") != is_holdout
    )
    flipped_result = run_keep_model(
        spark, flipped_df, listing_df, target, HOLDOUT_START
    )
    scores = [
        dict(run.scores.drop("held_out").collect()) for run in (result, flipped_result)
    ]
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize(
    ("verdict", "chance"), [(None, 0.5), (True, 0.75), (False, 0.25)]
)
def test_keep_model_falls_back_to_base_rate(spark, target, verdict, chance):
    reviewed_at = datetime(2023, 5, 1)
    train_rows = [
        (1, "/a", "", reviewed_at, verdict),
        (2, "", "x", reviewed_at, verdict),
    ]
    reviews_df = create_local_df(
        spark, [*train_rows, (3, "/a", "y", HOLDOUT_START, True)], REVIEWS
    )
    result = run_keep_model(
        spark, reviews_df, make_listing_df(spark), target, HOLDOUT_START
    )
    assert_rows_equal(
        result.scores, (1, False, chance), (2, False, chance), (3, True, chance)
    )
    assert result.quality.area_under_roc is None


def test_change_model_predicts_future_changes_without_leakage(spark, data_dir, target):
    folder = data_dir / "sf0.01"
    markers_df, entries_df = load_snapshots(spark, str(folder))
    result = run_change_model(spark, markers_df, entries_df, target, FORECAST_START)
    assert_matches_sql(result.scores.drop("change_score"), folder, CHANGED_LATER_SQL)
    auc = area_under_roc(result.scores.drop("product_id").collect())
    assert auc >= 0.7
    assert result.quality.area_under_roc == pytest.approx(auc, abs=0.005)

    past_markers_df = markers_df.filter(col("taken_at") < time_literal(FORECAST_START))
    past_only_result = run_change_model(
        spark, past_markers_df, entries_df, target, FORECAST_START
    )
    scores = [
        dict(run.scores.drop("changed_later").collect())
        for run in (result, past_only_result)
    ]
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize(
    "tables", [make_dirty_tables(seed=4), {}], ids=["dirty", "empty"]
)
def test_models_score_every_row_of_dirty_or_empty_tables(spark, tmp_path, tables):
    folder = write_tables(tmp_path, tables)
    keep_scores = QUERIES["cleanup_keep_model"](spark, str(folder)).collect()
    assert len(keep_scores) == len(tables.get("cleanup_reviews", []))
    change_scores_df = QUERIES["image_change_model"](spark, str(folder))
    assert_matches_sql(change_scores_df.drop("change_score"), folder, CHANGED_LATER_SQL)
    assert all(0 <= row[-1] <= 1 for row in keep_scores + change_scores_df.collect())


def test_families_group_by_naming_pattern_despite_variable_tokens(spark, target):
    views = ["front", "back", "side", "top", "box", "label", "sem fundo", "商品"]
    names_by_family = {
        "img_<number>.<picture>": ["img_7.PNG", *(f"IMG_{n:04}.jpg" for n in range(5))],
        "prod_<number>.<picture>": [f"prod_{n}.jpeg" for n in range(9)],
        "<number>_<word>.<picture>": [
            f"{n}_{view}.jpg" for n in range(2) for view in views
        ],
        "~<code>.tmp": ["~00a709b2.tmp", "~a1c80471.tmp", "~f0cda3be.tmp"],
        "thumbs.db": ["Thumbs.db", "thumbs.db"],
    }
    members = [
        (name, family) for family, names in names_by_family.items() for name in names
    ]
    result_df = run_name_families(
        spark, make_listing_df(spark, "1.jpg", *dict(members)), target
    )
    assert_rows_equal(result_df.select("name", "family"), *members)
    extracted_df = result_df.filter("name = 'prod_7.jpeg'").selectExpr(
        "regexp_extract(name, pattern, 1)"
    )
    assert_rows_equal(extracted_df, ["7"])
    summary_df = read_table(
        spark, f"{target}/families", schema(family=TEXT, files=BIGINT)
    )
    assert_rows_equal(
        summary_df, *((family, len(names)) for family, names in names_by_family.items())
    )


def test_every_rejected_file_has_one_family_with_matching_pattern(spark, data_dir):
    dirty_df = create_local_df(
        spark, make_dirty_tables(seed=4)["file_listing"], LISTING
    )
    listing_df = load(spark, str(data_dir / "sf0.01"), "file_listing").union(dirty_df)
    members_df = name_families(listing_df).filter("rlike(lower(name), pattern)")
    reject_counts_df = get_rejected_files(listing_df).groupBy("name").count()
    assert to_multiset(members_df.select("name", "files")) == to_multiset(
        reject_counts_df
    )
