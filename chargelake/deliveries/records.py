"""Parse delivered CSV files into records, resolving columns from each file's own header."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelake.functions import csv_text
from chargelake.functions.text import blank_to_null, quote_identifier
from chargelake.register import schemas

NATIONAL_FEED = "national"
PARIS_FEED = "paris"

_DECLARED_COLUMNS = list(
    dict.fromkeys(schemas.NATIONAL_SCHEMA.names + schemas.PARIS_SCHEMA.names)
)


def with_records(files: DataFrame) -> DataFrame:
    """Add each file's ``records`` array and the ``header`` parsed from its first record."""
    split_files = files.withColumn(
        "records", _split_with_feed_delimiter(csv_text.split_records, F.col("csv_text"))
    )
    return split_files.withColumn("header", parse_record_fields(F.get("records", 0)))


def parse_record_fields(record: Column) -> Column:
    """Split a CSV record into an array of string fields."""
    return _split_with_feed_delimiter(csv_text.split_fields, record)


def parse_record_values(record: Column) -> Column:
    """Split a data record into fields, converting empty fields to null."""
    return F.transform(parse_record_fields(record), blank_to_null)


def parse_file_header() -> Column:
    """Parse only a file's header and return its column names, or null if it has no header."""
    return parse_record_fields(
        _split_with_feed_delimiter(csv_text.first_record, F.col("csv_text"))
    )


def parse_data_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record, with the file's metadata and the requested ``columns``.

    Header matching is case-insensitive. A value is null if the file lacks the column, the record
    is too short or the field is empty. Each row also includes the file's ``header``, a
    ``has_other_columns`` flag, a 1-based ``record_no``, the raw ``record_text``, and the header
    and record field counts, ``expected_fields`` and ``found_fields``.

    Column positions are resolved once per file. There is no shuffle, and ``files`` may be a stream.
    """
    requested = F.lit([name.lower() for name in columns])
    positions = F.transform(
        requested, lambda name: F.array_position("lower_header", name) - 1
    )
    layout_columns = {
        "places": positions.cast("array<int>"),
        "expected_fields": F.size("header"),
        "has_other_columns": F.size(F.array_except("lower_header", requested)) > 0,
    }
    data_records = F.slice("records", 2, F.array_size("records"))
    value_exprs = [
        f"get(fields, get(places, {i})) AS {quote_identifier(name)}"
        for i, name in enumerate(columns)
    ]
    return (
        with_records(files)
        .withColumn("lower_header", F.transform("header", lambda name: F.lower(name)))
        .withColumns(layout_columns)
        .select("*", F.posexplode(data_records).alias("place", "record_text"))
        .withColumn("fields", parse_record_values(F.col("record_text")))
        .selectExpr(
            *[quote_identifier(name) for name in files.columns if name != "csv_text"],
            "header",
            "has_other_columns",
            "place + 1 AS record_no",
            "record_text",
            "expected_fields",
            "size(fields) AS found_fields",
            *value_exprs,
        )
    )


def read_feed(
    files: DataFrame, feed: str, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Parse one feed's records into ``file_id`` and ``columns``, cast to their ``schema`` types."""
    records = parse_data_records(files.filter(F.col("feed") == feed), columns)
    typed_columns = [
        csv_text.field_as(F.col(name), schema[name].dataType).alias(name)
        for name in columns
    ]
    return records.select("file_id", *typed_columns)


def build_landing_records(files: DataFrame) -> DataFrame:
    """Build landing records containing source metadata and all declared fields as strings.

    To avoid data loss, ``header`` and ``record_text`` are retained for ragged records and for files
    with columns in neither register's schema. Both are null for all other records.
    """
    columns = [name for name in _DECLARED_COLUMNS if name not in files.columns]
    has_schema_mismatch = is_ragged() | F.col("has_other_columns")
    raw_columns = {
        name: F.when(has_schema_mismatch, F.col(name))
        for name in ("header", "record_text")
    }
    return (
        parse_data_records(files, columns)
        .withColumns(raw_columns)
        .drop("has_other_columns")
    )


def is_ragged() -> Column:
    """Return whether a record's field count differs from its header's."""
    return F.col("found_fields") != F.col("expected_fields")


def _split_with_feed_delimiter(
    splitter: Callable[[Column, str], Column], text: Column
) -> Column:
    """Apply ``splitter`` with the delimiter of the row's feed; each pattern is compiled once."""
    by_semicolon = splitter(text, schemas.PARIS_DELIMITER)
    by_comma = splitter(text, schemas.NATIONAL_DELIMITER)
    return F.when(F.col("feed") == PARIS_FEED, by_semicolon).otherwise(by_comma)
