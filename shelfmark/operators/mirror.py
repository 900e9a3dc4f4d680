"""The mirror rule: keep the catalog in sync with the latest file of each product."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shelfmark.operators import inventory
from shelfmark.operators.merge import delete_unless_empty, merge

KEYS = ("product_id",)
VALUE_COLUMNS = ("extension", "updated_at")


@dataclass(frozen=True)
class MirrorRules:
    """Options for writing file metadata to the catalog and detecting changes.

    Attributes:
        null_safe: Count a change to or from null as a difference.
        stored_zone: The time zone of the wall-clock timestamps stored in the catalog.
        keep_fraction: Store microseconds instead of whole seconds.
    """

    null_safe: bool = False
    stored_zone: str = "UTC"
    keep_fraction: bool = False

    def stored_values(self) -> list[Column]:
        """Build the catalog's ``VALUE_COLUMNS`` from the ``name`` and ``mtime`` columns."""
        return inventory.image_value_columns(
            "name", "mtime", zone=self.stored_zone, keep_fraction=self.keep_fraction
        )


DEFAULT_RULES = MirrorRules()


def get_latest_images(
    listing: DataFrame, rules: MirrorRules = DEFAULT_RULES
) -> DataFrame:
    """Return one catalog row per product, built from its latest valid file."""
    return inventory.latest_file_per_product(inventory.get_valid_files(listing)).select(
        *KEYS, *rules.stored_values()
    )


def sync_catalog(
    listing: DataFrame, catalog: DataFrame, rules: MirrorRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the merge decisions for a mirror pass without writing them.

    A listing with no valid files leaves every row unchanged.
    """
    return merge(
        catalog,
        get_latest_images(listing, rules),
        KEYS,
        VALUE_COLUMNS,
        null_safe=rules.null_safe,
        unmatched=delete_unless_empty(inventory.get_valid_files(listing)),
    )
