"""CSV exports that round-trip without data loss."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streetdues.sources.folders import Folder
from streetdues.sources.scratch import temporary_folder

# Use RFC 4180 quoting. Spark's defaults would escape with backslashes and trim values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FILE_NAME_PATTERN = re.compile(r"export-\d+\.csv")


def export_csv(df: DataFrame, location: str) -> None:
    """Write ``df`` as CSV files to ``location``, replacing any previous export.

    Files are staged, then moved to fixed names once the write completes. Leftover files from a larger
    export are reduced to a header row. Unlike Spark's overwrite mode, this never clears the
    directory, so a mistyped location or a failed job does not wipe existing data.
    """
    spark = df.sparkSession
    output_dir = Folder(df.sparkSession, location)
    existing_files = set(filter(_FILE_NAME_PATTERN.fullmatch, output_dir.children()))
    with temporary_folder(spark, inside=output_dir.location) as staging_dir:
        df.write.options(**_CSV_OPTIONS).csv(staging_dir)
        staged_files = sorted(
            name
            for name in Folder(spark, staging_dir).children()
            if name.endswith(".csv")
        )
        staged_by_target = {
            f"export-{i:05d}.csv": name for i, name in enumerate(staged_files)
        }
        for target_name, name in staged_by_target.items():
            Folder(spark, f"{staging_dir}/{name}").move_to(
                f"{output_dir.location}/{target_name}"
            )
    for name in existing_files - staged_by_target.keys():
        output_dir.put(name, f"{','.join(df.columns)}\n".encode())


def read_csv_export(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read the CSV export at ``location``, failing on malformed records."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    ).csv(location, schema)
