"""Synthetic test tables with deliberately malformed text and frequent key collisions."""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from chargelake.register.schemas import NATIONAL_SCHEMA, PARIS_SCHEMA

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_MOMENT = pa.timestamp("us")

SCHEMAS = {
    "stations": to_arrow_schema(NATIONAL_SCHEMA),
    "paris_stations": to_arrow_schema(PARIS_SCHEMA),
    "station_changes": pa.schema(
        {
            "change_id": _LONG,
            "id_pdc_itinerance": _TEXT,
            "change_kind": _TEXT,
            "last_modified": _MOMENT,
            "received_at": _MOMENT,
            "publisher_id": _LONG,
            "id_station_itinerance": _TEXT,
            "nom_operateur": _TEXT,
            "code_insee_commune": _TEXT,
            "consolidated_commune": _TEXT,
            "coordonneesxy": _TEXT,
            "puissance_nominale": _TEXT,
            "date_mise_en_service": _TEXT,
        }
    ),
    "station_files": pa.schema(
        {
            "file_id": _LONG,
            "feed": _TEXT,
            "publisher_id": _LONG,
            "file_name": _TEXT,
            "received_at": _MOMENT,
            "csv_text": _TEXT,
        }
    ),
    "communes": pa.schema(
        {
            "code_insee_commune": _TEXT,
            "nom_commune": _TEXT,
            "code_postal": _TEXT,
            "code_departement": _TEXT,
            "nom_region": _TEXT,
            "population": _LONG,
            "centre_lon": _DOUBLE,
            "centre_lat": _DOUBLE,
        }
    ),
}


def _texts(values: str) -> list[str | None]:
    return [None, "", *values.split("|")]


_FLAGS = _texts("true|FALSE|t |Y|no|1|0|oui|2")
_NOTES = _texts(
    ' padded |a,b;c|say "hi"|"|two\nlines|cr\r\nlf|back\\|\\"|#hash|🔌 é|lone\rcr|nul\0|￿|'
    + "long " * 9000
)
# The second timestamp falls in the Europe/Paris daylight saving time gap.
_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 6, 1, 8, 0, 0, 123456),
]

_VALUES_BY_COLUMN = {
    "id_pdc_itinerance": _texts("Non concerné|p1|P1 ")
    + [f"P{n}" for n in range(40)]
    + ["P0"] * 20,
    "id_station_itinerance": _texts("Non concerné|é|😀|￮")
    + [f"S{n}" for n in range(300)],
    "nom_operateur": _texts("Volta|VOLTA |Élan|élan|Elan| "),
    "nom_station": _texts('Gare Nord|"Gare Nord", niveau 2|Paris | Rue Sud|12'),
    "adresse_station": _texts(
        "1 rue Haute, 75001 Paris|1 R. HAUTE; PARIS 1|2 place Basse\n01000 A"
    ),
    "implantation_station": _texts("Voirie|Parking public"),
    "code_insee_commune": _texts(
        "75056|75056|75056 |75101|01004|1004| 1004|2A004|69123|99999| "
    ),
    "consolidated_commune": _texts(
        "Paris|Paris|paris|Évry|Évry|EVRY |Saint-Ouen|saint ouen|Œuilly|--|0001 Ville|😀|￮"
    ),
    "consolidated_code_postal": _texts("00000|01000|00100"),
    "coordonneesxy": _texts(
        "[2.35, 48.85]|2.35,48.85|[2.3501 ,48.8501]|48.85, 2.35|[-0.001, 44.5]|[-5, 41]|[10, 52]"
        "|[4.84, 45.76, 35.0]|[5.01, 46]|[0, 0]|[]|[2.35]|[,48.85]|[2.35;48.85]|[2,35, 48,85]"
        "|[NaN, Infinity]|[x, y]|[844003.5, 6995374.5]|[2e0, 4.5e1]"
    ),
    "nbre_pdc": _texts("1|2| 2|1.0|-3.9|+4|deux|99999999999|2147483647"),
    "puissance_nominale": _texts(
        "7.4|22| 22 |22.0|49.9|50|150|1000|1000.1|0|-5|7,4|22 kW|NaN|1e2|500W|2000 kW"
    ),
    "prise_type_2": _FLAGS,
    "prise_type_combo_ccs": _FLAGS,
    "gratuit": _FLAGS,
    "date_mise_en_service": _texts(
        "2024-11-14|2024-11-15|2025-2-14|2025-02-15| 2023-6-1x|2025-05-31T10:00:00|2025-06-17"
        "|2025-06-18|2000-01-01|21-03-01|1582-10-10|0001-01-01| 0001-01-01|0000-00-00|2023-02-29"
        "|12024-01-01|15/11/2024|01/03/2020|31/02/2020|inconnue"
    ),
    "date_maj": _texts(
        "2024|2024-7|2024-7-6|2024-07-06T08:30:00Z|06/07/2024|0001-01-01|2024-02-30"
    ),
    "observations": _NOTES,
    "tarification": _texts(
        "0,45 €/kWh|0.45€ par kWh; 1€ la session|2€ + 1.2.30 € / KWH|12€parkwh|0,1 €/min|Gratuit| "
    ),
    "last_modified": [None, *_TIMESTAMPS],
    "publisher_id": [1, 1, 1, 2, 2, 3, 2**40],
}
_VALUES_BY_TYPE = {
    _TEXT: _texts("x"),
    _DOUBLE: [None, 7.4, 50.0, 0.0, 2000.0, float("nan")],
    pa.int32(): [None, 2, -1],
    pa.bool_(): [None, True, False],
    pa.date32(): [None, date(1, 1, 1), date(2024, 7, 6)],
}

_COMMUNES = [
    ("75056", "Paris", "75000", "75", "Nord", 2_000_000, 2.34, 48.86),
    ("01004", "Évry", "01000", "01", "Est", 0, 5.0, 46.0),
    ("01003", "Twin", "01000", "01", "Est", None, 5.0, 46.0),
    ("2A004", "Saint-Ouen", None, "2A", "Sud", 70_000, 8.7, 41.9),
    ("69123", "Saint-Ouen", "69000", "69", "Est", 500_000, 4.83, None),
    ("97101", "Outremer", "97100", "97", "Loin", 50_000, -61.5, 16.2),
]

_FILE_TEXTS = [
    None,
    "",
    "﻿",
    "\n\r\n",
    "date_mise_en_service,coordonneesXY,code_insee_commune,consolidated_commune",
    '﻿\r\n"DATE_MISE_EN_SERVICE","coordonneesxy",extra\r\n\r\n2020-1-5,"[1, 2]",007\r\n,,\r\n',
    'observations,code_insee_commune\n"a\r\n\n""b"",\\",01004\n"",+12\n""\n \nx,1,surplus\n" "" ",',
    "nbre_pdc,puissance_nominale,gratuit\n4,7.4,TRUE\n4.0, 22 ,yes\n 4,1e2,false\n-0,NaN, true\n",
    "nbre_pdc,gratuit,a,b\n2147483648,False,9223372036854775808,22f\n1,true,1,1\n",
    "id_pdc_itinerance,date_mise_en_service\n" + "P1,0001-01-01\nP2,05/01/2020\n" * 50,
    'nom_station,observations\n5" plug,"' + 'many ""quotes"" ' * 5000 + '"\n',
]

NATIONAL_FILE = """\
code_insee_commune,consolidated_commune,coordonneesXY,date_mise_en_service,telephone
01004,Ambert,"[5.0, 46.0]",2020-1-5,0100
01004,Ambert,[],0001-01-01,
75056,Paris,"[2.3, 48.8]",2019-01-01,
,,"[NaN, NaN]",05/01/2020,
"""
PARIS_FILE = "coordonneesXY;date_mise_en_service\n" + "[2.3, 48.8];2021-03-01\n" * 3


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all five tables with nulls, duplicates, ties, hot keys and malformed values."""
    rng = random.Random(seed)

    def make_row(table: str, **overrides: object) -> dict:
        def get_value_pool(column: pa.Field) -> list:
            has_column_values = column.name in _VALUES_BY_COLUMN and column.type in (
                _TEXT,
                _LONG,
                _MOMENT,
            )
            return (
                _VALUES_BY_COLUMN[column.name]
                if has_column_values
                else _VALUES_BY_TYPE[column.type]
            )

        random_columns = [
            column for column in SCHEMAS[table] if column.name not in overrides
        ]
        return {
            column.name: rng.choice(get_value_pool(column)) for column in random_columns
        } | overrides

    def make_change_row(change_id: int) -> dict:
        modified_at = rng.choice(_TIMESTAMPS) + timedelta(
            days=rng.choice([0, 0, 1, 29, 30, 31])
        )
        delay = timedelta(
            seconds=rng.choice([-0.5, 0, 60, 86_400, 86_400.5, 86_401, 9e6])
        )
        return make_row(
            "station_changes",
            change_id=change_id,
            change_kind=rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"]),
            last_modified=modified_at,
            received_at=modified_at + delay,
            nom_operateur=rng.choice([None, "Volta"]),
            puissance_nominale=rng.choice(["22", "22", "22", None]),
            consolidated_commune=rng.choice(["Paris"] * 3 + [None, "", "0001", "New"]),
        )

    def make_file_row(file_id: int, feed: str, text: str | None) -> dict:
        return make_row(
            "station_files",
            file_id=file_id,
            feed=feed,
            file_name="bornes.csv",
            received_at=datetime(2025, 6, 30) + timedelta(days=rng.randrange(3)),
            csv_text=text.replace(",", ";") if text and feed == "paris" else text,
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows[:10], k=len(rows) // 4)
        return rng.sample(all_rows, len(all_rows))

    file_specs = list(product(("national", "paris", "other"), _FILE_TEXTS)) * 2
    return {
        "stations": add_duplicates([make_row("stations") for _ in range(300)]),
        "paris_stations": add_duplicates(
            [make_row("paris_stations") for _ in range(40)]
        ),
        "station_changes": add_duplicates(
            [make_change_row(change_id) for change_id in range(200)]
        ),
        "station_files": [
            make_file_row(file_id, *spec) for file_id, spec in enumerate(file_specs)
        ],
        "communes": [
            dict(zip(SCHEMAS["communes"].names, commune)) for commune in _COMMUNES
        ],
    }


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to a data folder. Omitted tables are empty and missing values are null."""
    for table in SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def append_rows(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table in a data folder as a new Parquet part file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), part_path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from a data folder as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the table's schema. Missing values are null."""
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]), schema)
