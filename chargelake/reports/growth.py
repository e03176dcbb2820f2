"""Network growth over time. Listings without a valid service date are excluded."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.operators.ranking import with_ranks
from chargelake.register.listings import EARLIEST_SERVICE_DATE, filter_in_service
from chargelake.register.schemas import CITY
from chargelake.sources.scratch import checkpoint


def compute_monthly_growth(listings: DataFrame, run_date: date) -> DataFrame:
    """Compute monthly additions, running total and year-over-year growth since the first listing."""
    num_months = 12 * (run_date.year - EARLIEST_SERVICE_DATE.year) + run_date.month
    calendar = listings.sparkSession.range(num_months, numPartitions=1).select(
        F.add_months(F.lit(EARLIEST_SERVICE_DATE), F.col("id").cast("int")).alias(
            "month_start"
        ),
        F.lit(0).alias("added"),
    )
    additions = filter_in_service(listings, run_date).select(
        F.trunc("service_date", "month").alias("month_start"), F.lit(1).alias("added")
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    month_window = Window.orderBy("month_start")
    running_total = F.col("running_total")
    return (
        additions.unionByName(calendar)
        .groupBy("month_start")
        .agg(F.sum("added").alias("added"))
        .withColumn("running_total", F.sum("added").over(month_window))
        .filter(running_total > 0)
        .withColumn(
            "growth_on_year",
            running_total / F.lag(running_total, 12).over(month_window) - 1,
        )
    )


def rank_cities_by_year(listings: DataFrame, run_date: date) -> DataFrame:
    """Compute yearly additions, running total, rank and rank change from each city's first year."""
    yearly_counts = (
        filter_in_service(listings.dropna(subset=CITY), run_date)
        .groupBy(CITY, F.year("service_date").alias("year"))
        .count()
        .groupBy(CITY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias(
                "by_year"
            )
        )
    )
    # Each city's map and window partition stay small, with at most one entry per calendar year.
    years = F.sequence(F.array_min(F.map_keys("by_year")), F.lit(run_date.year))
    city_window = Window.partitionBy(CITY).orderBy("year")
    totals = (
        yearly_counts.withColumn("year", F.explode(years))
        .selectExpr(CITY, "year", "coalesce(by_year[year], 0) AS added")
        .withColumn("running_total", F.sum("added").over(city_window))
    )
    ranked = with_ranks(checkpoint(totals), within=["year"], city_rank="running_total")
    previous_rank = F.lag("city_rank").over(city_window)
    return ranked.withColumn("places_gained", previous_rank - F.col("city_rank"))
