"""Read and write report CSVs: UTF-8, one header row, and quotes escaped by doubling.

Text round-trips unchanged. Nulls and empty strings are both written as empty fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from chartlab import filesystem
from chartlab.sources.versions import SNAPSHOT, list_current_versions, write_version

# Spark's defaults would escape with a backslash, trim fields and rewrite embedded line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_file(report_df: DataFrame, output_dir: str, file_name: str) -> None:
    """Write a small report as a single CSV file, overwriting any file with the same name.

    Rows are sorted by ``position``, which is dropped from the output. A single task writes the
    file, so this suits top-k lists and summaries; use ``write_csv_folder`` for full tables.
    """
    spark = report_df.sparkSession
    sorted_df = (
        report_df.repartition(1).sortWithinPartitions("position").drop("position")
    )
    with filesystem.staging_folder(spark, output_dir) as staging_dir:
        _save(sorted_df.write.mode("append"), staging_dir)
        (part_file,) = filesystem.glob(spark, filesystem.join(staging_dir, "part-*"))
        filesystem.copy_file(spark, part_file, filesystem.join(output_dir, file_name))


def write_csv_folder(df: DataFrame, output_dir: str) -> str:
    """Write a DataFrame of any size as a new CSV snapshot and return the snapshot's path."""
    write_version(df, output_dir, SNAPSHOT, _save)
    return list_current_versions(df.sparkSession, output_dir)[-1].path


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files, skipping their header rows. All columns are non-null strings."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true")
        .schema(schema)
        .csv(path)
        .fillna("")
    )


def _save(writer: DataFrameWriter, path: str) -> None:
    writer.options(**_CSV_OPTIONS).csv(path)
