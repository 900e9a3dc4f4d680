"""Predict from past reviews which cleanup candidates are misnamed images rather than junk."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from shelfmark.functions import names
from shelfmark.functions.times import time_literal
from shelfmark.models.classifier import Classifier, ScoringResult, evaluate
from shelfmark.operators.cleanup import find_candidates
from shelfmark.schemas import LISTING, REVIEWS
from shelfmark.session import run_concurrently
from shelfmark.sources.published import publish
from shelfmark.sources.tables import Source, read_table

_NUM_HASHED_FEATURES = 1 << 12
_REG_PARAM = 0.02


def with_traits(files: DataFrame) -> DataFrame:
    """Add ``traits``: categorical features from each file's root and name, with numbers masked."""
    stem = lower(names.file_stem("name"))
    shape = names.name_shape(stem)
    file_type = regexp_replace(names.file_type("name"), "[0-9]+", "9")
    feature_exprs = {
        "shape": shape,
        "stem": regexp_replace(stem, "[0-9]+", "9"),
        "type": file_type,
        "shape and type": concat_ws(".", shape, file_type),
        "root": regexp_replace("root", "[0-9]+", "9"),
    }
    feature_terms = array(
        *(concat(lit(f"{key}="), expr) for key, expr in feature_exprs.items())
    )
    words = regexp_extract_all(stem, lit(r"[\p{L}\p{M}]+"), 0)
    return files.withColumn("traits", concat(feature_terms, words))


def run_keep_model(
    spark: SparkSession,
    reviews: Source,
    listing: Source,
    target: str,
    held_out_from: datetime,
) -> ScoringResult:
    """Train on the reviews before ``held_out_from`` and evaluate on the held-out reviews.

    Publishes ``review_scores``, with one row per review, and ``candidates``: the listing's cleanup
    candidates with their ``keep_score``, for review before a cleanup.
    """
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    is_held_out = col("reviewed_at") >= time_literal(held_out_from)
    reviews_df = with_traits(read_table(spark, reviews, REVIEWS)).withColumn(
        "held_out", is_held_out
    )
    # Aggregate files with identical features and label into one weighted example to keep the
    # training set small.
    train_df = (
        reviews_df.filter("NOT held_out AND worth_keeping IS NOT NULL")
        .groupBy("traits", F.expr("worth_keeping AS outcome"))
        .count()
    )
    classifier = Classifier.fit(hashing_tf.transform(train_df), _REG_PARAM, target)

    def score_reviews() -> ScoringResult:
        scored_df = classifier.score(hashing_tf.transform(reviews_df), "keep_score")
        return classifier.publish_scores(
            scored_df.select("review_id", "held_out", "keep_score", "worth_keeping"),
            f"{target}/review_scores",
            lambda scores: evaluate(
                scores.filter("held_out"), "keep_score", "worth_keeping"
            ),
        )

    candidates = hashing_tf.transform(
        with_traits(find_candidates(read_table(spark, listing, LISTING)))
    )
    candidate_scores = classifier.score(candidates, "keep_score").select(
        "root", "name", "keep_score"
    )
    result, _ = run_concurrently(
        spark, score_reviews, lambda: publish(candidate_scores, f"{target}/candidates")
    )
    return ScoringResult(result.scores.drop("worth_keeping"), result.quality)
