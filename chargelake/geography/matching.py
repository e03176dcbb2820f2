"""Record linkage between the Paris and national registers by station name, address and position.

Matching is an equi-join on match keys. Each rule defines the fields that must agree and a
confidence score. National stations are aggregated to one row per key before the join, so very
common names or addresses cost no more than rare ones and no pairwise comparison is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.text import first_match, fold_accents
from chargelake.geography.positions import with_repaired_position
from chargelake.operators.cleaning import nullify_empty_strings
from chargelake.operators.grid import Grid
from chargelake.operators.latest import get_max_row_per_key
from chargelake.register.listings import COUNTRY_BOUNDS, has_id
from chargelake.register.merge import PARIS_CODE
from chargelake.register.schemas import ADDRESS, COORDINATES, STATION_ID, STATION_NAME
from chargelake.sources.scratch import stored

# Match fields that may be null. A rule can require one to be missing on a given side.
_OPTIONAL_FIELDS = ("name", "position", "department")
_SIDES = ("paris", "national")

# Conditions under which two stations count as being in the same town. The town is assumed to
# match only when neither position nor department can be compared.
_SAME_TOWN_RULES = [
    ("area",),
    ("department",),
    *(
        (f"{side_a}_lacks_position", f"{side_b}_lacks_department")
        for side_a in _SIDES
        for side_b in _SIDES
    ),
]

# Maps the fields that must agree to a confidence score. A name alone is not enough; "gist" is the
# name without stop words. Stations on the same site share an address and position, so those two
# are sufficient only when a name is missing.
MATCH_RULES = {
    ("name", "address", "spot"): 1.0,
    ("name", "address", "block"): 0.97,
    **{("name", "address", *town_rule): 0.93 for town_rule in _SAME_TOWN_RULES},
    ("name", "spot"): 0.9,
    ("gist", "address", "block"): 0.85,
    ("name", "block"): 0.8,
    ("gist", "spot"): 0.75,
    **{("name", "street", *town_rule): 0.7 for town_rule in _SAME_TOWN_RULES},
    **{("address", "spot", f"{side}_lacks_name"): 0.6 for side in _SIDES},
}

# Cell size per grid resolution. Two positions match if they fall in the same or adjacent cells.
CELL_KM = {"spot": 0.015, "block": 0.06, "area": 1.0}

# Confidence multiplier applied when several stations tie for the best match.
AMBIGUITY_FACTOR = 0.5

# Common abbreviations in French addresses.
ABBREVIATIONS = {
    "all": "allee",
    "av": "avenue",
    "ave": "avenue",
    "bd": "boulevard",
    "bld": "boulevard",
    "ch": "chemin",
    "che": "chemin",
    "crs": "cours",
    "fbg": "faubourg",
    "imp": "impasse",
    "pl": "place",
    "qu": "quai",
    "r": "rue",
    "rte": "route",
    "sq": "square",
    "st": "saint",
    "ste": "sainte",
}

# French articles and prepositions, which one register may include and the other omit.
STOP_WORDS = (
    "a",
    "au",
    "aux",
    "d",
    "de",
    "des",
    "du",
    "en",
    "et",
    "l",
    "la",
    "le",
    "les",
    "sur",
)

# Affixes to strip from a name: a network prefix before a pipe, and details after a comma.
_NAME_AFFIX_PATTERN = r"(?s)^[^|]*+\||,.*"
# Suffix to strip from an address: the postal code and town after the street.
_ADDRESS_SUFFIX_PATTERN = r"(?s)(?<=\p{L})[\s.]*?(?:[,;\n]|\d{5}\b).*"
_POSTAL_CODE_PATTERN = r"(?<=[\s,;])(\d\d)\d{3}\b"
_PARIS_SUFFIX_PATTERN = r"(?i)[,;\n]\s*paris\b"


def match_stations(paris: DataFrame, national: DataFrame) -> DataFrame:
    """Return each Paris station with its best ``national_station`` match, if any, and ``score``."""
    national_features = _extract_match_features(national, "national")
    paris_features = _extract_match_features(paris, "paris")
    paris_keys = stored(
        _build_match_keys(paris_features, steps=[-1, 0, 1]), "sought-keys"
    )
    matched_keys = stored(
        _build_match_keys(national_features, steps=[0])
        .groupBy("key")
        .agg(F.min(STATION_ID).alias("first"), F.max(STATION_ID).alias("last"))
        .join(paris_keys.select("key").distinct(), "key", "left_semi"),
        "found-keys",
    )
    candidates = (
        paris_keys.join(matched_keys, "key")
        .groupBy(STATION_ID, "confidence")
        .agg(F.min("first").alias("national_station"), F.max("last").alias("rival"))
    )
    best_matches = get_max_row_per_key(candidates, [STATION_ID], ["confidence"])
    ambiguity_factor = F.when(
        F.col("rival") != F.col("national_station"), AMBIGUITY_FACTOR
    ).otherwise(1.0)
    stations = paris.filter(has_id(STATION_ID)).select(STATION_ID).distinct()
    return stations.join(best_matches, STATION_ID, "left").select(
        STATION_ID,
        "national_station",
        (F.col("confidence") * ambiguity_factor).alias("score"),
    )


def _extract_match_features(register: DataFrame, current_side: str) -> DataFrame:
    """Return normalized name, address and position features for each distinct station variant."""
    variants = register.filter(has_id(STATION_ID))
    variants = variants.select(
        STATION_ID, STATION_NAME, ADDRESS, COORDINATES
    ).distinct()
    normalized = (
        with_repaired_position(variants)
        .select(
            STATION_ID,
            _normalize_and_pad_words(STATION_NAME, without=_NAME_AFFIX_PATTERN).alias(
                "name"
            ),
            _normalize_and_pad_words(ADDRESS, without=_ADDRESS_SUFFIX_PATTERN).alias(
                "address"
            ),
            F.when(F.isnotnull("lon"), F.struct("lon", "lat")).alias("position"),
            _extract_department(F.col(ADDRESS)).alias("department"),
        )
        .withColumn(
            "gist", F.regexp_replace("name", f" (?:{'|'.join(STOP_WORDS)}) ", "")
        )
        .withColumns(
            {
                column: _expand_and_join_words(F.col(column))
                for column in ("name", "gist", "address")
            }
        )
        .withColumn("street", F.regexp_replace("address", r"^\d+", ""))
    )
    # The other side's flags are always true here, so only its own data decides whether they match.
    missing_flags = {
        f"{side}_lacks_{field}": F.when(F.isnull(field) | (side != current_side), True)
        for side in _SIDES
        for field in _OPTIONAL_FIELDS
    }
    return nullify_empty_strings(normalized).withColumns(missing_flags)


def _extract_department(address: Column) -> Column:
    paris_department = F.when(address.rlike(_PARIS_SUFFIX_PATTERN), PARIS_CODE[:2])
    return F.coalesce(first_match(address, _POSTAL_CODE_PATTERN), paris_department)


def _normalize_and_pad_words(column: str, without: str) -> Column:
    """Fold case and accents, strip ``without`` matches and space-pad each word on both sides."""
    text = F.regexp_replace(fold_accents(F.col(column)), without, "")
    return F.concat(
        F.lit(" "), F.regexp_replace(text, r"[^\p{L}\d]+", "  "), F.lit(" ")
    )


def _expand_and_join_words(words: Column) -> Column:
    """Expand abbreviations in space-padded words, then remove all spaces."""
    expanded = words
    for abbreviation, expansion in ABBREVIATIONS.items():
        expanded = F.replace(
            expanded, F.lit(f" {abbreviation} "), F.lit(f" {expansion} ")
        )
    has_abbreviation = words.rlike(f" (?:{'|'.join(ABBREVIATIONS)}) ")
    return F.replace(F.when(has_abbreviation, expanded).otherwise(words), F.lit(" "))


def _build_match_keys(features: DataFrame, steps: list[int]) -> DataFrame:
    """Generate a hashed ``key`` and its ``confidence`` for each rule whose fields are all non-null.

    Position-based rules emit one key per grid cell, using ``steps`` as the offsets on each axis.
    """
    exploded = features.withColumn("dx", F.explode(F.lit(steps)))
    exploded = exploded.withColumn("dy", F.explode(F.lit(steps)))
    for resolution, size_km in CELL_KM.items():
        cell = Grid.reaching(size_km, COUNTRY_BOUNDS).cell("position")
        cell_id = F.shiftleft(cell["x"] + F.col("dx"), 32) + cell["y"] + F.col("dy")
        exploded = exploded.withColumn(resolution, cell_id)

    def build_key_expr(rule_index: int, fields: tuple[str, ...]) -> str:
        conditions = [f"{field} IS NOT NULL" for field in fields]
        if not CELL_KM.keys() & fields:
            conditions.append("dx = 0 AND dy = 0")
        return f"IF({' AND '.join(conditions)}, xxhash64({rule_index}, {', '.join(fields)}), NULL)"

    key_exprs = [
        f"{build_key_expr(rule_index, fields)}, {MATCH_RULES[fields]}D"
        for rule_index, fields in enumerate(MATCH_RULES)
    ]
    stack_expr = f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (key, confidence)"
    return exploded.selectExpr(STATION_ID, stack_expr).dropna(subset="key")
