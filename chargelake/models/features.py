"""Model features for national listings. Each feature is a string, or null if unknown."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelake.functions.casts import to_boolean
from chargelake.functions.text import first_match
from chargelake.register.schemas import LAST_MODIFIED, STATION_NAME


def modified_before(cutoff: date) -> Column:
    """Check whether a listing predates the training cutoff; false if its timestamp is null."""
    return (F.col(LAST_MODIFIED) < cutoff).eqNullSafe(True)


def parse_boolean(column: str) -> Column:
    """Normalize publishers' boolean spellings, including French ones, to "true" or "false"."""
    text = F.lower(F.trim(column))
    french_boolean = F.when(text == "oui", True).when(text == "non", False)
    return F.coalesce(to_boolean(text), french_boolean).cast("string")


def station_name_first_word() -> Column:
    """Extract the lowercased first word of the station name, such as gare, parking or rue."""
    return F.lower(first_match(F.col(STATION_NAME), r"^\P{L}*+([\p{L}\p{M}]++)"))
