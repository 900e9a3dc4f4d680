"""Input table schemas. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the columns of ``parents`` followed by the named ``columns``."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ROOTS = schema(root=TEXT)
LISTING = schema(root=TEXT, name=TEXT, is_file=BOOLEAN, mtime=TIME)
CATALOG = schema(product_id=BIGINT, extension=TEXT, updated_at=TIME)
MARKERS = schema(snapshot_id=BIGINT, taken_at=TIME, listing_path=TEXT, finished_at=TIME)
ENTRIES = schema(schema(snapshot_id=BIGINT), LISTING)
PRODUCTS = schema(product_id=BIGINT, category=TEXT, is_active=BOOLEAN)
REVIEWS = schema(
    review_id=BIGINT, root=TEXT, name=TEXT, reviewed_at=TIME, worth_keeping=BOOLEAN
)
NODES = schema(
    root=TEXT, rel_path=TEXT, kind=TEXT, link_to=TEXT, size_bytes=BIGINT, mtime=TIME
)

TABLES = {
    "file_listing": LISTING,
    "image_catalog": CATALOG,
    "staged_images": CATALOG,
    "seen_catalog": CATALOG,
    "snapshot_markers": MARKERS,
    "snapshot_entries": ENTRIES,
    "disk_nodes": NODES,
    "scan_roots": ROOTS,
    "product_master": PRODUCTS,
    "cleanup_reviews": REVIEWS,
}
