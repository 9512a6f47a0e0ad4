"""Order lines uploaded by stores as CSV text.

Uploads arrive as one row per text line (file_name, line_number, line). Each
file starts with a header line, then one order line per text line with
comma-separated fields, optionally double-quoted with "" for a quote.

Parsing is done with Spark's own expressions, line by line, so it runs
distributed over any number of files and no file is gathered in one place:

* a final carriage return is dropped and lines then empty are skipped;
* line 1 of every file is the header and is skipped whatever it holds;
* fields are split at commas outside double quotes, quotes are removed and
  doubled quotes undoubled;
* fields bind by position to the declared columns; a field that is empty or
  not a valid literal of its column type is null (`3.0` is not an integer,
  `0,15` is not a number); missing fields are null and extra ones ignored.

`validate_records` sorts the same records into passing ones and rejects with
a reason, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

# One CSV field with the comma that precedes it; the line gets one in front, so
# that no match is empty and an empty first field counts. A field is either a double-quoted field with "" escapes or a run of non-commas. The
# quoted branch is written as an unrolled loop so that long fields do not
# recurse once per character in the regex engine.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
INTEGER_LITERAL = r"^[+-]?[0-9]+$"
DECIMAL_LITERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Columns of an uploaded record, in file order, with their types.
RECORD_COLUMNS: tuple[tuple[str, object], ...] = (
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("discount", DoubleType()),
)


def _unquote(field: Column) -> Column:
    quoted = field.rlike(r'^"(?s:.*)"$')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"((?s:.*))"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _is_literal(field: Column, dtype) -> Column:
    pattern = INTEGER_LITERAL if isinstance(dtype, (LongType, IntegerType)) else DECIMAL_LITERAL
    return field.rlike(pattern) & field.try_cast(dtype).isNotNull()


def _typed(field: Column, dtype) -> Column:
    return F.when(_is_literal(field, dtype), field.try_cast(dtype))


def upload_records(uploads: DataFrame) -> DataFrame:
    """One row per record line: file_name, line_number, the line without its final CR, and its fields."""
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    lines = uploads.select("file_name", "line_number", text.alias("line"))
    records = lines.where((F.col("line_number") > 1) & (F.col("line") != ""))
    return records.withColumn("fields", split_fields(F.col("line")))


def bind_fields(fields: Column) -> list[Column]:
    """The typed columns of a record, bound by position; invalid or missing fields are null."""
    return [
        _typed(F.get(fields, i), dtype).alias(name) for i, (name, dtype) in enumerate(RECORD_COLUMNS)
    ]


def typed_uploads(uploads: DataFrame) -> DataFrame:
    """Every uploaded record as a typed order line, permissively (bad fields become null)."""
    records = upload_records(uploads)
    return records.select("file_name", "line_number", *bind_fields(F.col("fields")))


def reject_reason(fields: Column) -> Column:
    """'field_count', 'bad_value', 'missing_value' or null for a passing record."""
    width = len(RECORD_COLUMNS)
    bad = F.lit(False)
    missing = F.lit(False)
    for i, (_, dtype) in enumerate(RECORD_COLUMNS):
        f = F.get(fields, i)
        bad = bad | ((f != "") & ~_is_literal(f, dtype))
        missing = missing | (f == "")
    return (
        F.when(F.size(fields) != width, F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
        .when(missing, F.lit("missing_value"))
    )


def validate_records(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing records as typed lines, rejected records with their reason and raw line)."""
    records = upload_records(uploads).withColumn("reason", reject_reason(F.col("fields")))
    passing = records.where(F.col("reason").isNull()).select(
        "file_name", "line_number", *bind_fields(F.col("fields"))
    )
    rejected = records.where(F.col("reason").isNotNull()).select("file_name", "line_number", "reason", "line")
    return passing, rejected
