"""Reports on folder contents and the files selected for the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lower,
    split,
    struct,
)

from shelfmark.functions.names import file_extension, file_type
from shelfmark.operators.cleanup import is_candidate
from shelfmark.operators.inventory import (
    get_valid_files,
    latest_file_per_product,
    with_product_id,
)
from shelfmark.operators.ranking import newest_first, rank_within_key
from shelfmark.operators.skew import adaptive_lookup
from shelfmark.sources.scratch import materialize


def folder_health(listing: DataFrame) -> DataFrame:
    """Count the files per root that are valid, removable, or ignored by both sync and cleanup.

    ``winners`` counts the products whose latest file across all roots is in this root.
    """
    removable = isnull("product_id") & is_candidate()
    root_stats = (
        with_product_id(listing)
        .groupBy("root")
        .agg(
            expr("count(*) AS entries"),
            expr("count_if(NOT is_file) AS non_files"),
            expr("count(product_id) AS valid_files"),
            count_if(removable).alias("removable"),
            expr("count(DISTINCT product_id) AS products"),
            expr("max(if(product_id IS NULL, NULL, mtime)) AS newest_mtime"),
        )
    )
    latest_counts = (
        latest_file_per_product(get_valid_files(listing), keep=["root"])
        .groupBy("root")
        .count()
    )
    return root_stats.join(latest_counts, "root", "left").selectExpr(
        "root",
        "entries",
        "non_files",
        "valid_files",
        "removable",
        "entries - non_files - valid_files - removable AS stranded",
        "products",
        "coalesce(count, 0) AS winners",
        "newest_mtime",
    )


def folder_tree(listing: DataFrame) -> DataFrame:
    """Roll up ``folder_health`` to every ancestor folder of the roots, such as shares and volumes.

    ``winners`` is the number of catalog images that an outage of the folder would affect. An
    ancestor that is itself a root also includes its own entries.
    """
    sum_columns = ("entries", "valid_files", "removable", "winners")
    return (
        folder_health(listing)
        .withColumn("segments", split("root", "/"))
        .selectExpr("*", "posexplode(segments) AS (depth, segment)")
        .withColumn("folder", expr("array_join(slice(segments, 1, depth + 1), '/')"))
        .filter("folder <> ''")
        .groupBy("folder")
        .agg(
            count("*").alias("roots"),
            *(F.sum(column).alias(column) for column in sum_columns),
            F.max("newest_mtime").alias("newest_mtime"),
            expr("bool_or(folder <> root) AS is_above"),
        )
        .filter("is_above")
        .drop("is_above")
    )


def extension_mix(listing: DataFrame) -> DataFrame:
    """Return file, case variant and product counts and catalog share per lowercase extension."""
    files = get_valid_files(listing)
    extension_stats = (
        files.groupBy("product_id", file_extension("name").alias("spelling"))
        .count()
        .groupBy(lower("spelling").alias("extension"))
        .agg(
            expr("sum(count) AS files"),
            expr("count(DISTINCT spelling) AS spellings"),
            expr("count(DISTINCT product_id) AS products"),
        )
    )
    latest_counts = (
        latest_file_per_product(files)
        .groupBy(file_type("name").alias("extension"))
        .count()
    )
    latest_counts = materialize(latest_counts.withColumnRenamed("count", "winners"))
    total_products = latest_counts.agg(F.sum("winners")).scalar()
    joined = extension_stats.join(latest_counts, "extension", "left").fillna(
        {"winners": 0}
    )
    return joined.withColumn("catalog_share", col("winners") / total_products)


def superseded_files(listing: DataFrame) -> DataFrame:
    """Return all valid files except each product's latest, with ``age_rank`` starting at 2."""
    valid_files = get_valid_files(listing)
    files = (
        valid_files.groupBy("product_id", "root", "name")
        .agg(F.max("mtime").alias("mtime"))
        .select("product_id", newest_first("mtime", "name", "root").alias("file"))
    )
    ranked = rank_within_key(files, ["product_id"], "file", estimate_from=valid_files)
    return ranked.filter("rank > 1").selectExpr(
        "file.root",
        "file.name",
        "product_id",
        "file.mtime",
        "rank AS age_rank",
        "leader.root AS winner_root",
        "leader.name AS winner_name",
    )


def ambiguous_winners(listing: DataFrame) -> DataFrame:
    """Return products whose latest files tie on mtime but differ in extension. Name breaks ties."""
    files = get_valid_files(listing).withColumn("extension", file_type("name"))
    # A product is ambiguous when the min and max extension at its latest mtime differ. A single
    # aggregation finds those few products, so only their files need a second pass.
    ties = (
        files.groupBy("product_id")
        .agg(
            F.min(newest_first("mtime", "extension")).alias("first"),
            F.max(struct("mtime", "extension")).alias("last"),
        )
        .filter("first.extension <> last.extension")
        .select("product_id", "first.mtime")
    )
    tied_files = adaptive_lookup(
        files, ties, ["product_id", "mtime"], "left_semi", null_safe=True
    )
    return tied_files.groupBy("product_id", "mtime").agg(
        expr("count(DISTINCT root, name) AS tied_files"),
        expr("sort_array(collect_set(extension)) AS extensions"),
        expr("min(name) AS chosen_name"),
    )
