"""Replace empty strings and placeholder dates with null, and audit date columns beforehand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.dates import is_placeholder_date, is_missing_date
from chargelake.functions.text import quote_identifier

# A column is treated as a date column if its name contains one of these (case-insensitive).
DATE_KEYWORDS = ("date", "time")

_AUDIT_FIELDS = "column_name string, row_count bigint, bad_count bigint, empty_count bigint, null_count bigint"


def find_date_columns_by_name(rows: DataFrame) -> list[str]:
    """Return column names containing a date keyword. This also matches all ``consolidated*``."""
    return [
        name
        for name in rows.columns
        if any(keyword in name.lower() for keyword in DATE_KEYWORDS)
    ]


def nullify_empty_strings(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    columns = [(quote_identifier(name), dtype) for name, dtype in rows.dtypes]
    return rows.selectExpr(
        *[
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in columns
        ]
    )


def nullify_placeholder_dates(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace empty and placeholder values in ``columns`` with null.

    Defaults to date columns detected by name. Types and all other values are preserved, so the
    operation is idempotent.
    """
    date_columns = find_date_columns_by_name(rows) if columns is None else columns
    values = {name: F.col(quote_identifier(name)) for name in date_columns}
    return rows.withColumns(
        {
            name: F.when(~is_missing_date(value.cast("string")), value)
            for name, value in values.items()
        }
    )


def audit_dates(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the placeholders, empty strings and nulls in each date column.

    Run this before cleaning, which leaves all three as null. All columns are counted in one pass.
    """
    return rows.agg(date_audit_agg(rows, columns).alias("audits")).select(
        F.inline("audits")
    )


def date_audit_agg(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Build an aggregate returning the ``audit_dates`` rows as an array, for auditing on write."""
    date_columns = find_date_columns_by_name(rows) if columns is None else columns
    string_values = {
        name: F.col(quote_identifier(name)).cast("string") for name in date_columns
    }
    audits = [
        F.struct(
            F.lit(name),
            F.count("*"),
            F.count_if(is_placeholder_date(value)),
            F.count_if(value == ""),
            F.count_if(value.isNull()),
        )
        for name, value in string_values.items()
    ]
    return F.array(*audits).cast(f"array<struct<{_AUDIT_FIELDS}>>")
