"""Listing reports by commune, department and region, joined on code as names are not unique."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.operators.ranking import count_by
from chargelake.register.merge import PARIS_CODE
from chargelake.register.schemas import COMMUNE_CODE, PARIS, SOURCE_TABLE

DEPARTMENT = "code_departement"
REGION = "nom_region"


def count_listings_per_commune(listings: DataFrame) -> DataFrame:
    """Count listings per commune code, mapping the Paris source's districts to the Paris code."""
    code = F.when(F.col(SOURCE_TABLE) == PARIS, PARIS_CODE).otherwise(
        F.col(COMMUNE_CODE)
    )
    return count_by(listings.withColumn(COMMUNE_CODE, code), COMMUNE_CODE)


def get_top_communes(
    listings: DataFrame, communes: DataFrame, max_rank: int
) -> DataFrame:
    """Return each department's communes up to ``max_rank``, with their share of its listings."""
    commune_counts = communes.select(COMMUNE_CODE, DEPARTMENT, "nom_commune").join(
        count_listings_per_commune(listings), COMMUNE_CODE
    )
    # Listings are pre-aggregated, so the windows process only one row per commune.
    dept_window = Window.partitionBy(DEPARTMENT)
    return commune_counts.select(
        "*",
        F.rank().over(dept_window.orderBy(F.desc("count"))).alias("department_rank"),
        (F.col("count") / F.sum("count").over(dept_window)).alias("department_share"),
    ).filter(F.col("department_rank") <= max_rank)


def compute_coverage(listings: DataFrame, communes: DataFrame) -> DataFrame:
    """Roll up listings per 100k people and unserved communes by department, region and country."""
    level = (
        F.when(F.grouping(REGION) == 1, "country")
        .when(F.grouping(DEPARTMENT) == 1, "region")
        .otherwise("department")
    )
    aggregations = {
        "commune_count": F.count("*"),
        "unserved_communes": F.count_if(F.col("count") == 0),
        "population": F.sum("population"),
        "row_count": F.sum("count"),
    }
    density = F.try_divide(100_000.0 * F.col("row_count"), "population").alias(
        "rows_per_100k"
    )
    return (
        communes.join(count_listings_per_commune(listings), COMMUNE_CODE, "left")
        .fillna(0, ["count", "population"])
        .rollup(REGION, DEPARTMENT)
        .agg(
            level.alias("level"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .select("level", REGION, DEPARTMENT, *aggregations, density)
    )
