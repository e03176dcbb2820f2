"""DuckDB SQL fragments for the register rules, shared by each package's ``sql`` module.

Those modules define expected results as reference queries written for clarity rather than
scale. They require one view per table in the data directory and are only run by the tests.
"""

RUN_DATE = "DATE '2025-06-17'"
MERGE_KEEP_CONDITION = "code_insee_commune IS DISTINCT FROM '75056'"
IN_COUNTRY = "coalesce(lon BETWEEN -5 AND 10 AND lat BETWEEN 41 AND 52, false)"

DATE_NAMED_STRING_COLUMNS = (
    "date_mise_en_service",
    "date_maj",
    "consolidated_code_postal",
    "consolidated_commune",
)


def has_id(column: str) -> str:
    return f"coalesce({column} NOT IN ('', 'Non concerné'), false)"


def is_placeholder(expr: str) -> str:
    return f"regexp_matches({expr}, '^000[0-9]')"


def clean_date(expr: str) -> str:
    return f"CASE WHEN {expr} <> '' AND NOT {is_placeholder(expr)} THEN {expr} END"


def parse_date(
    expr: str, pattern: str, groups: tuple[int, int, int] = (1, 2, 3)
) -> str:
    """Return SQL that builds a date from year, month and day capture groups (null if invalid)."""
    year, month, day = (
        f"TRY_CAST(regexp_extract({expr}, '{pattern}', {group}) AS INT)"
        for group in groups
    )
    return f"CASE WHEN {year} BETWEEN 1 AND 9999 THEN TRY(make_date({year}, {month}, {day})) END"


def parse_leading_date(expr: str) -> str:
    return parse_date(expr, r"^\s*(\d+)-(\d+)-(\d+)")


def partition_date(expr: str, default_date: str = RUN_DATE) -> str:
    return f"CASE WHEN {expr} IS NULL THEN {default_date} ELSE {parse_leading_date(expr)} END"


def parse_coordinate(index: int) -> str:
    parts = "string_split(replace(replace(coordonneesxy, '[', ''), ']', ''), ',')"
    return f"TRY_CAST(trim({parts}[{index}]) AS DOUBLE)"


def normalize_name(expr: str) -> str:
    return rf"regexp_replace(lower(strip_accents({expr})), '[^\pL\p{{Nd}}]', '', 'g')"


def distance_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
            * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)
    ))"""


def with_partition_columns(relation: str, default_date: str = RUN_DATE) -> str:
    """Return a subquery that adds ``partition_date``, ``year``, ``month`` and ``day``."""
    partition_date_expr = partition_date("date_mise_en_service", default_date)
    return f"""(
        SELECT *, year(partition_date)::INT AS year, month(partition_date)::INT AS month,
            day(partition_date)::INT AS day
        FROM (SELECT *, {partition_date_expr} AS partition_date FROM {relation})
    )"""


def _cast_to_boolean(expr: str) -> str:
    return f"""CASE WHEN lower(trim({expr})) IN ('t', 'true', 'y', 'yes', '1') THEN true
        WHEN lower(trim({expr})) IN ('f', 'false', 'n', 'no', '0') THEN false END"""


def _cast_to_date(expr: str) -> str:
    padded_date = rf"""trim({expr}) || CASE WHEN regexp_full_match(trim({expr}), '\d+') THEN '-1-1'
        WHEN regexp_full_match(trim({expr}), '\d+-\d+') THEN '-1' ELSE '' END"""
    return parse_date(padded_date, r"^(\d{4})-(\d\d?)-(\d\d?)($|[T ])")


# Casts that the merge applies to national columns to match the Paris schema.
COLUMN_CASTS = {
    "nbre_pdc": r"TRY_CAST(regexp_extract(trim(nbre_pdc), '^([+-]?\d+)(\.\d*)?$', 1) AS INT)",
    "puissance_nominale": "TRY_CAST(trim(puissance_nominale) AS DOUBLE)",
    "prise_type_2": _cast_to_boolean("prise_type_2"),
    "prise_type_combo_ccs": _cast_to_boolean("prise_type_combo_ccs"),
    "gratuit": _cast_to_boolean("gratuit"),
    "date_maj": _cast_to_date("date_maj"),
}


def merge_registers(
    national: str,
    paris: str,
    extra_columns: str = "",
    stays: str = MERGE_KEEP_CONDITION,
) -> str:
    """Return a subquery that merges both relations and tags each row with its source table."""
    shared_columns = """id_pdc_itinerance, id_station_itinerance, nom_operateur, nom_station,
        implantation_station, adresse_station, code_insee_commune, coordonneesxy, nbre_pdc,
        puissance_nominale, prise_type_2, prise_type_combo_ccs, gratuit, condition_acces,
        date_mise_en_service, observations, date_maj"""
    casts = ", ".join(
        f"{cast_expr} AS {name}" for name, cast_expr in COLUMN_CASTS.items()
    )
    return f"""(
        SELECT 'stations' AS source_table, {shared_columns}, consolidated_commune {extra_columns}
        FROM (SELECT * REPLACE ({casts}) FROM {national} WHERE {stays})
        UNION ALL
        SELECT 'paris_stations', {shared_columns}, 'Paris' {extra_columns} FROM {paris}
    )"""


def with_coordinates(relation: str) -> str:
    """Return a subquery that adds ``lon`` and ``lat`` parsed from the coordinate string."""
    return f"(SELECT *, {parse_coordinate(1)} AS lon, {parse_coordinate(2)} AS lat FROM {relation})"


def nullify_empty_strings(relation: str) -> str:
    return rf"""(
        SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "\0" FROM {relation}
    )"""


CLEANED_NATIONAL = f"""(
    SELECT * REPLACE ({", ".join(f"{clean_date(name)} AS {name}" for name in DATE_NAMED_STRING_COLUMNS)})
    FROM stations
)"""
NORMALIZED_NATIONAL = nullify_empty_strings(CLEANED_NATIONAL)
NORMALIZED_PARIS = nullify_empty_strings("paris_stations")

LISTINGS = f"""(
    SELECT *,
        CASE WHEN puissance_nominale > 0 AND puissance_nominale <= 1000
            THEN puissance_nominale END AS kw,
        {parse_leading_date("date_mise_en_service")} AS service_date
    FROM {with_coordinates(merge_registers(nullify_empty_strings("stations"), NORMALIZED_PARIS))}
)"""
IN_SERVICE = f"coalesce(service_date BETWEEN DATE '2000-01-01' AND {RUN_DATE}, false)"
