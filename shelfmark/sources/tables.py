"""Read inputs with their declared schemas, as batches or as streams."""

import posixpath
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.types import StructField, StructType

from shelfmark.schemas import BIGINT, ENTRIES, LISTING, TABLES, TEXT, TIME
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.storage import StoragePath, literal_path

Source = str | DataFrame

# Timestamp of the standard ``file_listing``, which the named queries use as the current time.
LISTED_AT = datetime(2024, 3, 11, 12)

_METASTORE_PREFIX = "table:"
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
}
# Sentinel values that never occur in real data, used as defaults for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'/no such column/7f3a9c51e8d24b06/'",
    BIGINT: "-9182736450918273645L",
    TIME: "TIMESTAMP_NTZ '0002-03-04 05:06:07.080910'",
}


class MissingColumnsError(ValueError):
    """A Parquet input is missing declared columns, which Spark would silently read as nulls."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, failing if any is missing."""
    casts = [
        f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    ]
    return df.selectExpr(casts)


def read_table(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read Parquet, a ``.csv`` with a header, a published table or a ``table:<name>``.

    A DataFrame is also accepted, so that jobs can be chained. A missing column raises an error.
    """
    if not isinstance(source, str):
        return conform_to_schema(source, schema)
    if source.startswith(_METASTORE_PREFIX):
        return conform_to_schema(
            spark.table(source.removeprefix(_METASTORE_PREFIX)), schema
        )
    if source.endswith(".csv"):
        return spark.read.csv(source, schema, **_CSV_OPTIONS)
    table = PublishedTable(spark, source, schema)
    if table.has_only_drafts():
        raise FileNotFoundError(f"{source} has never been published")
    if table.version.number:
        for part in table.version.parts[-1:]:
            _require_columns(spark, literal_path(table.path_of(part)), schema)
        return table.read()
    return _read_parquet(spark, source, schema)


def read_snapshots(
    spark: SparkSession, listings: Source, snapshot_ids: Sequence[int]
) -> DataFrame:
    """Read the entries of the given snapshots, pruning partitions if the store is partitioned."""
    if isinstance(listings, str) and not listings.startswith(_METASTORE_PREFIX):
        partition_names = {
            f"snapshot_id={snapshot_id:{padding}}"
            for snapshot_id in snapshot_ids
            for padding in ("d", "010d")
        }
        paths = [f"{listings.rstrip('/')}/{name}" for name in sorted(partition_names)]
        existing_paths = [
            literal_path(path) for path in paths if StoragePath(spark, path).exists()
        ]
        for path in existing_paths:
            _require_columns(spark, path, LISTING)
        if existing_paths:
            reader = spark.read.schema(_with_sentinel_defaults(ENTRIES)).option(
                "basePath", listings
            )
            return _fail_on_missing_columns(
                reader.parquet(*existing_paths), listings
            ).select(ENTRIES.names)
        if StoragePath(spark, listings).last_child("snapshot_id=*"):
            return create_local_df(spark, [], ENTRIES)
    return read_table(spark, listings, ENTRIES).filter(
        col("snapshot_id").isin(list(snapshot_ids))
    )


def read_stream(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream from a Parquet location, a ``table:<name>`` or an existing streaming DataFrame.

    A missing column raises an error either at startup or in the micro-batch that reads the file.
    """
    if not isinstance(source, str):
        return conform_to_schema(source, schema)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.startswith(_METASTORE_PREFIX):
        return conform_to_schema(
            reader.table(source.removeprefix(_METASTORE_PREFIX)), schema
        )
    _require_columns(spark, source, schema)
    if StoragePath(spark, source).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, file_name = posixpath.split(source)
        return reader.schema(schema).parquet(
            posixpath.join(parent_dir, f"{{{file_name}}}")
        )
    return _fail_on_missing_columns(
        reader.schema(_with_sentinel_defaults(schema)).parquet(source), source
    )


def _read_parquet(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    _require_columns(spark, source, schema)
    if StoragePath(spark, source).is_file():
        return spark.read.schema(schema).parquet(source)
    return _fail_on_missing_columns(
        spark.read.schema(_with_sentinel_defaults(schema)).parquet(source), source
    )


def _require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Check that a Parquet footer has every column in the schema, unless there are no files yet."""
    file = StoragePath(spark, path)
    try:
        columns = (
            file.parquet_columns()
            if file.is_file()
            else spark.read.parquet(path).columns
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    actual_columns = {name.lower() for name in columns}
    if missing_columns := [
        name for name in schema.names if name.lower() not in actual_columns
    ]:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """The schema with defaults that Parquet fills in wherever a file lacks the column."""

    def with_sentinel(field: StructField) -> StructField:
        metadata = (
            {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]}
            if field.dataType in _MISSING_COLUMN_SENTINELS
            else None
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(list(map(with_sentinel, schema)))


def _fail_on_missing_columns(df: DataFrame, source: str) -> DataFrame:
    """Fail on rows from files with missing columns, since the footer check covers only one file.

    Booleans have no sentinel, but ``is_file`` is never null in real data, so null means missing.
    Batch reads leave ``snapshot_id`` unchecked so that filters on it can still prune files.
    """
    validated_columns = {}
    for field in df.schema:
        name, column = field.name, col(field.name)
        if name == "is_file":
            is_missing = column.isNull()
        elif field.dataType in _MISSING_COLUMN_SENTINELS and (
            df.isStreaming or name != "snapshot_id"
        ):
            is_missing = column == expr(_MISSING_COLUMN_SENTINELS[field.dataType])
        else:
            continue
        error_expr = raise_error(f"A file in {source} lacks the column {name}")
        validated_columns[name] = when(is_missing, error_expr).otherwise(column)
    return df.withColumns(validated_columns)


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the standard table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the standard tables in ``schemas.TABLES`` from ``folder``."""
    return _read_parquet(spark, table_path(folder, name), TABLES[name])


def load_snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the snapshot markers and snapshot entries from a folder of standard tables."""
    return load(spark, folder, "snapshot_markers"), load(
        spark, folder, "snapshot_entries"
    )
