"""CSV exchange files: written with a header row, read back with declared types.

Reads never infer a schema. Fields are bound by position, quoted fields may
hold commas, and a doubled quote inside quotes stands for one quote (the
`escape='"'` option), which is how the standard CSV dialect writes them.
Empty strings and nulls are kept apart on the round trip: null is written
as an empty field and an empty string as "" (quoted). On reading, an
unquoted empty field is null and a quoted empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}


_UNQUOTED_EMPTY = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row, replacing the folder's contents."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header row and the declared schema; bad fields become null.

    Text may hold line breaks, so a file with text columns is read by one task.
    Files of numbers and dates alone are split over many.
    """
    # The parser hands unquoted empty fields over as `nullValue` and quoted
    # ones as `emptyValue`; a marker that text never holds keeps them apart.
    read_options = {**CSV_OPTIONS, "emptyValue": "", "nullValue": _UNQUOTED_EMPTY, "mode": "PERMISSIVE"}
    read_options["multiLine"] = str(any(isinstance(f.dataType, StringType) for f in schema)).lower()
    return spark.read.schema(schema).options(**read_options).csv(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write a table as CSV with a header row to `<root>/<name>.csv`, replacing a file or folder of that name."""
    write_csv(df, table_path(root, name))


def read_table_csv(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read the CSV table at `<root>/<name>.csv`, a single file or a folder of files."""
    return read_csv(spark, table_path(root, name), schema)
