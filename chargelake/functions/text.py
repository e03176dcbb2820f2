"""String helpers: identifier quoting, empty strings, regex extraction and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def first_match(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the first match of ``pattern``, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def fold_case(text: Column) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return blank_to_null(F.lower(F.trim(text)))


def fold_accents(text: Column) -> Column:
    """Lowercase a string and strip its accents, regardless of Unicode normalization form.

    Spark has no built-in Unicode normalization, so this calls its bundled ICU library.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    compatibility_mode = F.lit(False)
    decomposed = F.reflect(normalizer, F.lit("decompose"), text, compatibility_mode)
    return F.regexp_replace(
        F.lower(F.when(text.isNotNull(), decomposed)), r"\p{M}+", ""
    )


def name_key(name: Column) -> Column:
    """Normalize a name to lowercase, unaccented letters and digits. The result may be empty."""
    return F.regexp_replace(fold_accents(name), r"[^\p{L}\p{Nd}]+", "")


def join_matching_labels(conditions: dict[str, Column]) -> Column:
    """Join the labels of all true conditions with commas, in order; empty if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
