"""Table names, column names and schemas for the national and Paris registers."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Snapshot date of the national register, used as the default run date for queries.
EDITION_DATE = date(2025, 6, 17)

# Tables.
NATIONAL = "stations"
PARIS = "paris_stations"
CHANGES = "station_changes"
DELIVERIES = "station_files"
COMMUNES = "communes"
NATIONAL_BLOCKS = "national_file"

# Columns that the jobs rely on.
POINT_ID = "id_pdc_itinerance"
STATION_ID = "id_station_itinerance"
STATION_NAME = "nom_station"
ADDRESS = "adresse_station"
SITE_TYPE = "implantation_station"
OPERATOR = "nom_operateur"
COMMUNE_CODE = "code_insee_commune"
CITY = "consolidated_commune"
COORDINATES = "coordonneesxy"
POWER = "puissance_nominale"
TARIFF = "tarification"
SERVICE_DATE = "date_mise_en_service"
LAST_MODIFIED = "last_modified"
PUBLISHER = "publisher_id"
SOURCE_TABLE = "source_table"

NATIONAL_DELIMITER = ","
PARIS_DELIMITER = ";"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Codes are strings to preserve leading zeros (01004) and letters (2A004). National counts, power
# values, flags and dates are also strings because publishers format them inconsistently.
NATIONAL_SCHEMA = _build_schema(
    id_pdc_itinerance=StringType(),
    id_station_itinerance=StringType(),
    nom_amenageur=StringType(),
    nom_operateur=StringType(),
    contact_operateur=StringType(),
    nom_station=StringType(),
    implantation_station=StringType(),
    adresse_station=StringType(),
    code_insee_commune=StringType(),
    coordonneesxy=StringType(),
    nbre_pdc=StringType(),
    puissance_nominale=StringType(),
    prise_type_2=StringType(),
    prise_type_combo_ccs=StringType(),
    gratuit=StringType(),
    condition_acces=StringType(),
    horaires=StringType(),
    tarification=StringType(),
    date_mise_en_service=StringType(),
    observations=StringType(),
    date_maj=StringType(),
    last_modified=TimestampNTZType(),
    publisher_id=LongType(),
    consolidated_code_postal=StringType(),
    consolidated_commune=StringType(),
    consolidated_is_code_insee_modified=BooleanType(),
)

PARIS_SCHEMA = _build_schema(
    id_pdc_local=StringType(),
    statut_pdc=StringType(),
    id_station_itinerance=StringType(),
    nom_station=StringType(),
    code_insee_commune=StringType(),
    implantation_station=StringType(),
    nbre_pdc=IntegerType(),
    date_maj=DateType(),
    condition_acces=StringType(),
    gratuit=BooleanType(),
    observations=StringType(),
    adresse_station=StringType(),
    nom_operateur=StringType(),
    id_pdc_itinerance=StringType(),
    date_mise_en_service=StringType(),
    puissance_nominale=DoubleType(),
    prise_type_2=BooleanType(),
    prise_type_combo_ccs=BooleanType(),
    coordonneesxy=StringType(),
    arrondissement=StringType(),
)
