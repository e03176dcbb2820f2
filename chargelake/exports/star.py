"""Star schema export for BI tools: a fact table with one row per listing, and three dimensions.

Every dimension has an unknown member row with key 0, so inner joins never drop fact rows.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.errors import VerificationError
from chargelake.exports.stations import get_station_names
from chargelake.functions.text import fold_case
from chargelake.operators.frames import create_literal_df
from chargelake.operators.series import Series, earlier_sum
from chargelake.register.listings import with_power
from chargelake.register.merge import PARIS_CODE
from chargelake.register.schemas import (
    COMMUNE_CODE,
    OPERATOR,
    PARIS,
    POINT_ID,
    SOURCE_TABLE,
    STATION_ID,
)
from chargelake.session import run_concurrently
from chargelake.sources.catalog import require_external, warn_if_passing
from chargelake.sources.scratch import stored
from chargelake.sources.storage import join_path
from chargelake.sources.versions import VersionedDataset

log = logging.getLogger(__name__)

FACT_TABLE = "fact_listing"
UNKNOWN_KEY = 0
# Maps each dimension to its natural key column.
DIMENSIONS = {"station": STATION_ID, "operator": "operator", "commune": COMMUNE_CODE}

_COMMUNE_COLUMNS = [COMMUNE_CODE, "nom_commune", "code_departement", "nom_region"]


@dataclass(frozen=True)
class StarSchema:
    """Four external tables in a catalog ``namespace``, stored under ``path``.

    Publishing writes new directories and repoints the tables, so running queries keep their files.
    """

    spark: SparkSession
    path: str
    namespace: str = "default"

    def publish(self, listings: DataFrame, communes: DataFrame) -> int:
        """Replace all four tables, verify referential integrity and return the fact row count."""
        commune_code = F.when(F.col(SOURCE_TABLE) == PARIS, PARIS_CODE).otherwise(
            F.col(COMMUNE_CODE)
        )
        facts = with_power(listings).select(
            POINT_ID,
            F.col("kw").alias("power_kw"),
            STATION_ID,
            fold_case(F.col(OPERATOR)).alias("operator"),
            commune_code.alias(COMMUNE_CODE),
        )
        dimensions = {
            "station": get_station_names(listings),
            "operator": facts.select("operator").dropna().distinct(),
            "commune": communes.select(_COMMUNE_COLUMNS),
        }

        def publish_dimension(name: str) -> None:
            self._replace(f"dim_{name}", _with_surrogate_keys(dimensions[name], name))

        run_concurrently(self.spark, publish_dimension, DIMENSIONS)
        for name, natural_key in DIMENSIONS.items():
            key_lookup = self._table(f"dim_{name}").select(natural_key, f"{name}_key")
            facts = (
                facts.join(key_lookup, natural_key, "left")
                .fillna(UNKNOWN_KEY, f"{name}_key")
                .drop(natural_key)
            )
        self._replace(FACT_TABLE, facts)
        warn_if_passing(self.spark, f"{self.namespace}.{FACT_TABLE}")
        return self.verify()

    def verify(self) -> int:
        """Return the fact count. Raise unless each foreign key matches exactly one dimension row."""
        facts = self._table(FACT_TABLE)

        def check_foreign_key(name: str) -> None:
            key = f"{name}_key"
            unique_keys = (
                self._table(f"dim_{name}").groupBy(key).count().filter("count = 1")
            )
            if (
                violation := facts.select(key)
                .distinct()
                .join(unique_keys, key, "left_anti")
                .first()
            ):
                raise VerificationError(
                    f"{key} {violation[key]} does not find exactly one row"
                )

        run_concurrently(self.spark, check_foreign_key, DIMENSIONS)
        log.info("%s.%s: %d facts", self.namespace, FACT_TABLE, count := facts.count())
        return count

    def read(self) -> DataFrame:
        """Return the fact table joined to every dimension, including the surrogate keys."""
        df = self._table(FACT_TABLE)
        columns = [POINT_ID, "power_kw"]
        for name in DIMENSIONS:
            dimension = self._table(f"dim_{name}")
            df = df.join(dimension, f"{name}_key")
            columns = columns + dimension.columns
        return df.select(columns)

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def _replace(self, name: str, df: DataFrame) -> None:
        table = f"{self.namespace}.{name}"
        dataset = VersionedDataset(self.spark, join_path(self.path, name))
        require_external(self.spark, table)
        df.write.saveAsTable(table, "parquet", "overwrite", path=dataset.next_folder())


def _with_surrogate_keys(dimension: DataFrame, name: str) -> DataFrame:
    """Assign surrogate keys from 1 in natural key order and append the unknown member row."""
    series = Series(["dimension"], [DIMENSIONS[name]])
    key = f"{name}_key"
    chunks = series.split(
        stored(dimension.withColumn("dimension", F.lit(name)), "members")
    )
    numbered = series.with_running(chunks, before=earlier_sum(F.lit(1)))
    known_members = numbered.select(
        (F.col("before") + 1).alias(key), *dimension.columns
    )
    unknown_member = create_literal_df(
        dimension.sparkSession, [(UNKNOWN_KEY,)], f"{key} long"
    )
    return known_members.unionByName(unknown_member, allowMissingColumns=True)
