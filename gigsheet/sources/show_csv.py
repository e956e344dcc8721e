"""Read and write show tables as CSV: a header per file, ``row_idx`` first and arrays as JSON."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gigsheet.sources.commits import publish, get_published_folder

# Use RFC 4180 quoting. Spark's defaults would escape with backslashes and trim values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

export_logger = logging.getLogger(__name__)


def _is_array_field(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _quoted_column(field: StructField) -> Column:
    """Return a backtick-quoted column reference, since genre flag names may contain dots."""
    return col(f"`{field.name}`")


def write_csv(shows: DataFrame, path: str) -> str:
    """Replace the CSV export at ``path``, then log and return the directory holding its files."""
    columns = [
        (
            to_json(_quoted_column(field)).alias(field.name)
            if _is_array_field(field)
            else _quoted_column(field)
        )
        for field in shows.schema
        if field.name != "row_idx"
    ]
    sorted_shows = shows.select("row_idx", *columns).sortWithinPartitions("row_idx")
    commit_dir = publish(
        shows.sparkSession, path, sorted_shows.write.options(**_CSV_OPTIONS).csv
    )
    export_logger.info("%s is now in %s", path, commit_dir)
    return commit_dir


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema. Empty strings are read as null."""
    csv_schema = StructType(
        [StructField(f.name, StringType()) if _is_array_field(f) else f for f in schema]
    )
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(get_published_folder(spark, path)).withColumns(
        {
            f.name: from_json(_quoted_column(f), f.dataType)
            for f in schema
            if _is_array_field(f)
        }
    )
