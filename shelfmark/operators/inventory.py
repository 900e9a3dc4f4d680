"""Parse and validate product files from a directory listing.

A *valid* file has an untrimmed stem of decimal digits that fits in a bigint, which is its product
id. A product's *latest file* is its most recently modified valid file; ties are broken by
ascending name, then root.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from shelfmark.functions import ColumnOrName, names, times
from shelfmark.operators.ranking import latest_per_key


def filter_regular_files(listing: DataFrame) -> DataFrame:
    """Drop subdirectories, dangling links and other non-file entries."""
    return listing.filter("is_file")


def filter_numeric_files(listing: DataFrame) -> DataFrame:
    """Keep files whose untrimmed stem is all digits, even if it is not a valid product id."""
    return filter_regular_files(listing).filter(names.has_numeric_stem("name"))


def split_file_names(listing: DataFrame) -> DataFrame:
    """Split each file name into its raw ``stem`` and ``extension``, without validation."""
    return filter_regular_files(listing).select(
        names.file_stem("name").alias("stem"),
        names.file_extension("name").alias("extension"),
    )


def parse_names(listing: DataFrame) -> DataFrame:
    """Parse each distinct name into the components and validation results used by the jobs."""
    return (
        listing.select("name")
        .distinct()
        .withColumn("stem", names.file_stem("name"))
        .withColumns(
            {
                "extension": names.file_extension("name"),
                "normalized_extension": names.normalized_extension("name"),
                "trimmed_stem": names.strip_whitespace("stem"),
                "is_digits": names.is_digits("stem"),
                "product_id": names.parse_product_id("stem"),
            }
        )
    )


def with_product_id(listing: DataFrame) -> DataFrame:
    """Add ``product_id``, which is null for entries that are not valid files."""
    is_valid = col("is_file") & names.is_product_name("name")
    return listing.withColumn(
        "product_id", when(is_valid, names.product_id_from_name("name"))
    )


def get_valid_files(listing: DataFrame) -> DataFrame:
    """Return the valid files with a ``product_id`` column added."""
    valid_files = filter_regular_files(listing).filter(names.is_product_name("name"))
    return valid_files.withColumn("product_id", names.product_id_from_name("name"))


def get_rejected_files(listing: DataFrame) -> DataFrame:
    """Return invalid files with a ``reason``: ``bad_key`` for numeric stems, else ``non_numeric``."""
    reason = when(names.has_numeric_stem("name"), "bad_key").otherwise("non_numeric")
    rejected_files = filter_regular_files(listing).filter(
        ~names.is_product_name("name")
    )
    return rejected_files.select("root", "name", reason.alias("reason"))


def parse_assets(listing: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return one typed row per valid file, with its mtime as wall-clock time in ``zone``."""
    return get_valid_files(listing).select(
        "product_id",
        *image_value_columns("name", "mtime", zone=zone, keep_fraction=True),
        "root",
        "name",
    )


def image_value_columns(
    name: ColumnOrName,
    mtime: ColumnOrName,
    *,
    zone: str = "UTC",
    keep_fraction: bool = False
) -> list[Column]:
    """Build the ``extension`` and ``updated_at`` columns stored in the mirror catalog."""
    local_mtime = times.local_time(mtime, zone)
    return [
        names.normalized_extension(name).alias("extension"),
        (local_mtime if keep_fraction else times.truncate_to_second(local_mtime)).alias(
            "updated_at"
        ),
    ]


def latest_file_per_product(
    files: DataFrame, *, per: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``name``, ``mtime`` and ``keep`` columns of each product's latest valid file.

    ``per`` lists additional grouping columns. The root only breaks ties between files with the
    same name and mtime, so it is not read unless it is included in ``keep``.
    """
    keys = [*per, "product_id"]
    tie_breakers = ["name", "root"] if "root" in keep else ["name"]
    return latest_per_key(
        files.select(*keys, "name", "mtime", *keep), keys, "mtime", tie_breakers
    )


def get_last_seen_keys(listing: DataFrame, *keep: str) -> DataFrame:
    """Return each valid file's last-seen catalog key: ``product_id`` and the raw ``extension``."""
    extension = names.empty_as_null(names.file_extension("name"))
    return get_valid_files(listing).select(
        "product_id", extension.alias("extension"), *keep
    )


def get_products_with_images(listing: DataFrame) -> DataFrame:
    """Return the distinct ``product_id`` values that have a valid file."""
    return get_valid_files(listing).select("product_id").distinct()


def run_counts(listing: DataFrame) -> DataFrame:
    """Return one row with the counts of valid files and distinct product ids."""
    return get_valid_files(listing).agg(
        count("*").alias("valid_files"),
        count_distinct("product_id").alias("unique_keys"),
    )
