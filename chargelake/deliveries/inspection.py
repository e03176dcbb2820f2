"""Header validation and schema inference for delivered files, run before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegerType, LongType

from chargelake.deliveries.records import (
    PARIS_FEED,
    parse_file_header,
    parse_record_values,
    with_records,
)
from chargelake.functions.csv_text import field_as
from chargelake.register.schemas import PUBLISHER

# Columns required by the downstream layers, as spelled in the source files.
REQUIRED_COLUMNS = ["date_mise_en_service", "coordonneesXY"]
REQUIRED_NATIONAL_COLUMNS = [
    *REQUIRED_COLUMNS,
    "code_insee_commune",
    "consolidated_commune",
]

# Candidate types in inference order. Each numeric type is wider than the ones before it.
INFERRED_TYPES = ["int", "bigint", "double", "boolean", "string"]
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _STRING = range(len(INFERRED_TYPES))


def check_headers(files: DataFrame) -> DataFrame:
    """Report each file's column count, missing or wrong-case required columns, and loadability."""
    is_paris = F.col("feed") == PARIS_FEED
    required = F.when(is_paris, F.lit(REQUIRED_COLUMNS)).otherwise(
        F.lit(REQUIRED_NATIONAL_COLUMNS)
    )
    unmatched = F.array_except(required, "header")

    def in_header_ignore_case(name: Column) -> Column:
        return F.exists(
            "header", lambda header_name: F.lower(header_name) == F.lower(name)
        )

    return files.withColumn(
        "header", F.coalesce(parse_file_header(), F.array())
    ).select(
        "file_id",
        F.size("header").alias("column_count"),
        F.array_join(
            F.filter(unmatched, lambda name: ~in_header_ignore_case(name)), ","
        ).alias("missing"),
        F.array_join(F.filter(unmatched, in_header_ignore_case), ",").alias(
            "wrong_case"
        ),
        (F.size(unmatched) == 0).alias("loadable"),
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Return file and publisher counts and first and last arrival times per feed and header.

    ``header`` is a JSON array of the original column names, or null for files without a header.
    """
    return files.groupBy("feed", F.to_json(parse_file_header()).alias("header")).agg(
        F.count("*").alias("file_count"),
        F.count_distinct(PUBLISHER).alias("publisher_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-null values.

    ``loses_zeros`` flags columns where that type would drop leading zeros, e.g. 01004 to 1004.
    """
    # Treat the header row as an empty record, so columns with no values still appear in the result.
    fields = F.when(
        F.col("record_no") > 0, parse_record_values(F.col("record"))
    ).otherwise(F.array())
    cells = (
        with_records(files)
        .select(
            "file_id",
            "feed",
            "header",
            F.posexplode("records").alias("record_no", "record"),
        )
        .withColumn("fields", fields)
        .select(
            "file_id", "fields", F.posexplode("header").alias("place", "column_name")
        )
        .withColumn("value", F.get("fields", "place"))
        .withColumn("kind", _narrowest_type_index(F.col("value")))
    )
    max_index = F.max("kind")
    type_index = F.when(
        (max_index <= _DOUBLE) | (F.min("kind") == max_index), max_index
    ).otherwise(_STRING)
    has_leading_zeros = (
        F.count_if((F.col("kind") <= _BIGINT) & F.col("value").rlike(r"^0\d")) > 0
    )
    return cells.groupBy(
        "file_id", (F.col("place") + 1).alias("column_no"), "column_name"
    ).agg(
        F.get(F.lit(INFERRED_TYPES), type_index).alias("inferred_type"),
        F.count("value").alias("value_count"),
        ((type_index <= _BIGINT) & has_leading_zeros).alias("loses_zeros"),
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index of the first matching type in ``INFERRED_TYPES``, or null for null input."""

    def parses_as(data_type: DataType) -> Column:
        return field_as(value, data_type).isNotNull()

    numeric_index = (
        F.when(parses_as(IntegerType()), _INT)
        .when(parses_as(LongType()), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(parses_as(DoubleType()), numeric_index)
        .when(parses_as(BooleanType()), _BOOLEAN)
        .when(value.isNotNull(), _STRING)
    )
