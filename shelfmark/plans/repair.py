"""Deduplicate the catalogs to one row per key, which regular runs never do.

Both jobs append rows with a null product ID to ``quarantine`` and then publish ``catalog`` under
their target. The catalog has an extra ``merged_rows`` column, which later runs ignore. A stream's
catalog can be repaired in place while the stream is stopped; its progress is preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lower

from shelfmark.functions.names import empty_as_null
from shelfmark.operators.ranking import newest_first
from shelfmark.schemas import CATALOG
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.tables import Source, read_table


def deduplicate_by_product(catalog: DataFrame) -> DataFrame:
    """Keep each product's latest row, breaking ties by lowercase extension ascending, nulls last."""
    sort_key = newest_first("updated_at", isnull("extension"), "extension")
    return (
        catalog.filter("product_id IS NOT NULL")
        .withColumn("extension", lower(empty_as_null("extension")))
        .groupBy("product_id")
        .agg(F.min(sort_key).alias("kept"), count("*").alias("merged_rows"))
        .select("product_id", "kept.extension", "kept.updated_at", "merged_rows")
    )


def deduplicate_by_product_extension(catalog: DataFrame) -> DataFrame:
    """Keep the latest timestamp per product and extension, grouping null extensions together."""
    return (
        catalog.filter("product_id IS NOT NULL")
        .groupBy("product_id", "extension")
        .agg(F.max("updated_at").alias("updated_at"), count("*").alias("merged_rows"))
    )


def repair_mirror(spark: SparkSession, catalog: Source, target: str) -> DataFrame:
    """Deduplicate the mirror catalog by product and publish the result."""
    catalog_df = read_table(spark, catalog, CATALOG)
    return _publish_repair(catalog_df, deduplicate_by_product(catalog_df), target)


def compact_last_seen(spark: SparkSession, catalog: Source, target: str) -> DataFrame:
    """Deduplicate the last-seen catalog by product and extension and publish the result."""
    catalog_df = read_table(spark, catalog, CATALOG)
    return _publish_repair(
        catalog_df, deduplicate_by_product_extension(catalog_df), target
    )


def _publish_repair(original: DataFrame, repaired: DataFrame, target: str) -> DataFrame:
    catalog = PublishedTable(
        original.sparkSession, f"{target}/catalog", repaired.schema
    )
    quarantine = PublishedTable(original.sparkSession, f"{target}/quarantine", CATALOG)
    # A retry targets the same catalog version, so this run ID keeps the quarantine append idempotent.
    run_id = f"repair for version {catalog.version.number + 1}"
    if not quarantine.version_of_run(run_id):
        quarantine.append(
            original.filter("product_id IS NULL").hint("rebalance"), run_id=run_id
        )
    catalog.replace(repaired, run_id=run_id)
    return catalog.read()
