"""File operations that Spark's writers do not provide, on the same file systems that Spark uses.

Paths go through the Hadoop client, so they use the same schemes and credentials as ``spark.read``.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_path(location: str) -> str:
    """Escape Hadoop glob characters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def read_parquet(spark: SparkSession, schema: StructType, *locations: str) -> DataFrame:
    """Read Parquet from literal paths, without glob expansion, matching how they were written."""
    return spark.read.schema(schema).parquet(*map(literal_path, locations))


class StoragePath:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._path = hadoop_path(location)
        self._as_glob = hadoop_path(literal_path(location))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._as_glob.suffix(f"/{pattern}"))
        return [status.getPath().getName() for status in statuses or ()]

    def last_child(self, pattern: str) -> str | None:
        """Return the last child name, in sort order, that matches a glob pattern, or ``None``."""
        statuses = self._system.globStatus(self._as_glob.suffix(f"/{pattern}"))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def parquet_columns(self) -> list[str]:
        """Read the column names from this Parquet file's footer without running a Spark job."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._system.getConf(), self._path)
        file_schema = footer.getFileMetaData().getSchema()
        return [
            file_schema.getFieldName(index)
            for index in range(file_schema.getFieldCount())
        ]

    def read_bytes(self) -> bytes:
        """Read a small file into memory as bytes."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory as text."""
        return self.read_bytes().decode()

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._path.toString())

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 text file with the same guarantees as ``create_bytes``."""
        self.create_bytes(text.encode())
