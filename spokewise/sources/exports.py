"""CSV and JSON exports that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.sources import filesystem

# By default Spark truncates to milliseconds, trims strings and escapes quotes with a backslash.
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_DIALECT | _TIME_FORMAT, "json": _TIME_FORMAT}
# Gzip files are not splittable, so cap the rows per file to bound the work of each read task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}
# An unquoted empty field is always null. A marker matching no value preserves quoted empty strings.
_NULL_MARKER = uuid.uuid4().hex
_READ_OPTIONS = {
    "csv": _CSV_DIALECT | {"multiLine": True, "nullValue": _NULL_MARKER},
    "json": {},
}

FORMATS = tuple(_WRITE_OPTIONS)


def write_export(
    df: DataFrame, path: str, file_format: str = "csv", *, compressed: bool = False
) -> DataFrame:
    """Overwrite the directory at ``path`` with ``df`` and return the data read back from it.

    Set ``compressed`` to gzip the files, for exports that grow with the number of trips.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose from {FORMATS}"
        )
    options = _WRITE_OPTIONS[file_format] | (_GZIP_OPTIONS if compressed else {})
    df.write.save(path, file_format, mode="overwrite", **options)
    return read_export(df.sparkSession, path, df.schema, file_format)


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read a directory written by :func:`write_export`."""
    reader = spark.read.options(mode="FAILFAST", **_READ_OPTIONS[file_format])
    return reader.load(filesystem.literal(path), file_format, schema)
