"""Predict which product images will change soon, so that they can be checked more often.

To avoid leaking data from after the cutoff, the model is trained on a backtest: the first half of
the passes before the cutoff provides the features, and the second half provides the labels.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, percentile_approx, when

from shelfmark.functions.times import as_utc, seconds_between, time_literal
from shelfmark.history.passes import filter_to_finished_passes
from shelfmark.models.classifier import Classifier, ScoringResult, evaluate
from shelfmark.operators.inventory import get_valid_files
from shelfmark.schemas import ENTRIES, MARKERS
from shelfmark.sources.scratch import materialize
from shelfmark.sources.tables import Source, read_table

_REG_PARAM = 0.01


def product_activity(
    versions: DataFrame, start: datetime, cutoff: datetime
) -> DataFrame:
    """Build the features and label for each product listed before ``cutoff``.

    ``profile`` holds the features as of the cutoff; ``outcome`` is true if the product changed later.

    ``versions`` has one row per distinct root, name and mtime of a valid file, with ``first_seen``.
    Counts are normalized to daily rates since ``start``, so periods of any length are comparable.
    Rounding to one decimal keeps the number of distinct profiles small enough to train on,
    regardless of the number of products.
    """
    days = max((cutoff - start).total_seconds(), 1.0) / 86_400
    start_ts = time_literal(start)
    cutoff_ts = time_literal(cutoff)
    first_seen = col("first_seen")
    mtime = col("mtime")
    seen_before_cutoff = first_seen < cutoff_ts
    modified_before_cutoff = seen_before_cutoff & (mtime < cutoff_ts)
    feature_exprs = (
        f"log1p(arrivals / {days})",
        f"log1p(saves / {days})",
        "log1p(first_files)",
        "double(saves > 0)",
        "coalesce(exp(-idle_seconds / 86400), 0)",
    )
    profile_sql = ", ".join(f"rint(10 * {expr}) / 10" for expr in feature_exprs)
    return (
        versions.groupBy("product_id")
        .agg(
            count_if(seen_before_cutoff & (first_seen <= start_ts)).alias(
                "first_files"
            ),
            count_if(seen_before_cutoff & (first_seen > start_ts)).alias("arrivals"),
            count_if(modified_before_cutoff & (mtime > start_ts)).alias("saves"),
            seconds_between(
                F.max(when(modified_before_cutoff, mtime)), cutoff_ts
            ).alias("idle_seconds"),
            bool_or(~seen_before_cutoff & mtime.isNotNull()).alias("outcome"),
        )
        .filter("first_files + arrivals > 0")
        .selectExpr("product_id", "outcome", f"array({profile_sql}) AS profile")
    )


def run_change_model(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    cutoff: datetime,
) -> ScoringResult:
    """Score the products listed before ``cutoff`` and evaluate the scores on the later passes.

    Publishes ``change_scores`` under ``target``, with the evaluation metrics in its commit notes.
    """
    valid_files = get_valid_files(read_table(spark, listings, ENTRIES))
    versions = materialize(
        filter_to_finished_passes(valid_files, read_table(spark, markers, MARKERS))
        .groupBy("product_id", "root", "name", "mtime")
        .agg(F.min("taken_at").alias("first_seen"))
        .drop("root", "name")
    )
    end = as_utc(cutoff)
    train_versions = versions.filter(col("first_seen") < time_literal(end))
    start, midpoint = _get_backtest_times(train_versions, end)
    features = array_to_vector(col("profile")).alias("features")
    train_df = (
        product_activity(train_versions, start, midpoint)
        .groupBy("profile", "outcome")
        .count()
    )
    classifier = Classifier.fit(train_df.select("*", features), _REG_PARAM, target)
    scoring_df = product_activity(versions, start, end).select("*", features)
    scored_df = classifier.score(scoring_df, "change_score").selectExpr(
        "product_id", "outcome AS changed_later", "change_score"
    )
    return classifier.publish_scores(
        scored_df,
        f"{target}/change_scores",
        lambda scores: evaluate(scores, "change_score", "changed_later"),
    )


def _get_backtest_times(
    train_versions: DataFrame, end: datetime
) -> tuple[datetime, datetime]:
    """Return the first and median training pass times, or ``end`` for both if there are none."""
    upper_median = percentile_approx("first_seen", 0.51)
    pass_times = train_versions.select("first_seen").distinct()
    start, midpoint = pass_times.agg(F.min("first_seen"), upper_median).first()
    return start or end, midpoint or end
