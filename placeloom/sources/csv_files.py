"""Read and write the CSV delivery format: a header, then one 17-column record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.functions.binding import evaluate_once
from placeloom.functions.text import DECIMAL_PATTERN, is_not_blank
from placeloom.operators.joins import join_table
from placeloom.schemas import DELIVERY_COLUMNS, DELIVERY_SCHEMA, DELIVERY_TYPES
from placeloom.sources.files import count_files
from placeloom.sources.workspace import materialise

HEADER = ",".join(DELIVERY_COLUMNS)

# Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV reader accepts unclosed quotes and numbers such as 'NaN', and drops tab-only lines.
# Lines are therefore read as text and parsed only if they match these patterns.
_FIELD_PATTERNS = {
    "string": r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)',
    "double": rf'(?:"(?: *+{DECIMAL_PATTERN} *+)?+"|(?: *+{DECIMAL_PATTERN} *+)?+)',
}
_RECORD_PATTERN = (
    rf"\A{','.join(_FIELD_PATTERNS[dtype] for dtype in DELIVERY_TYPES.values())}\z"
)

_LINES_PER_FILE = 1_000_000


def read_delivery(
    spark: SparkSession, paths: str | list[str], batch_no: int
) -> DataFrame:
    """Read a delivery's CSV files into a materialized table of `batch_no`, 17 columns and `bad_line`.

    The first line of each file and blank lines are skipped, and empty fields become null. A line with
    an unclosed quote, the wrong number of fields or a non-numeric coordinate is kept verbatim
    in `bad_line`.
    """
    lines_df = spark.read.schema("line string").text(paths, lineSep="\n")
    return _parse_records(lines_df.withColumn("batch_no", F.lit(batch_no)))


def read_deliveries(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> DataFrame:
    """Like `read_delivery`, for a folder of `batch_no=<n>` partitions or just the given `paths` in it."""
    reader = spark.read.schema("line string").option("basePath", folder)
    lines_df = reader.text(paths or folder, lineSep="\n")
    if not count_files(lines_df):
        lines_df = lines_df.withColumn("batch_no", F.lit(None).cast("int"))
    return _parse_records(lines_df)


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines, dropping headers and blank lines.

    Large files stay splittable: the header is identified as the first line of a file's first split.
    """
    record = F.when(
        F.rlike("line", F.lit(_RECORD_PATTERN)),
        F.from_csv("line", DELIVERY_SCHEMA, _CSV_OPTIONS),
    )
    field_exprs = [
        (
            f"nullif(record.{name}, '') AS {name}"
            if dtype == "string"
            else f"record.{name}"
        )
        for name, dtype in DELIVERY_TYPES.items()
    ]
    parsed_df = materialise(
        lines_df.selectExpr(
            "monotonically_increasing_id() AS serial",
            "IF(_metadata.file_block_start = 0, _metadata.file_path, NULL) AS file",
            "batch_no",
            r"IF(endswith(line, '\r'), left(line, len(line) - 1), line) AS line",
        )
        .withColumn("record", evaluate_once(record))
        .withColumn("bad_line", F.expr("IF(record IS NULL, line, NULL)"))
        .selectExpr("serial", "file", "batch_no", *field_exprs, "bad_line")
    )
    headers_df = (
        parsed_df.where("file IS NOT NULL")
        .groupBy("file")
        .agg(F.expr("min(serial) AS serial"))
    )
    return (
        join_table(parsed_df, headers_df.select("serial"), "serial", "left_anti")
        .where(F.isnull("bad_line") | is_not_blank("bad_line"))
        .drop("serial", "file")
    )


def write_delivery(df: DataFrame, folder: str) -> DataFrame:
    """Write the 17 columns as UTF-8 CSV files with headers, and return the rows read back."""
    options = {**_CSV_OPTIONS, "header": "true", "lineSep": "\n"}
    df.select(DELIVERY_COLUMNS).write.options(**options).csv(folder)
    return (
        df.sparkSession.read.schema(DELIVERY_SCHEMA)
        .options(**options)
        .csv(folder, multiLine=True)
    )


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Append archived `(file_id, line_no, batch_no, line)` rows to a folder for `read_deliveries`.

    A very large file is split into parts, each with a header, so no single task writes all of it.
    """
    partition_columns = ["batch_no", "file"]
    lines_df = lines_df.selectExpr(
        "batch_no",
        f"concat('f', file_id, '-', line_no DIV {_LINES_PER_FILE}) AS file",
        "line_no",
        "line",
    )
    headers_df = (
        lines_df.select(partition_columns)
        .distinct()
        .selectExpr("*", "bigint(NULL) AS line_no", f"'{HEADER}' AS line")
    )
    (
        headers_df.unionByName(lines_df.where("line_no != 1"))
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder)
    )
