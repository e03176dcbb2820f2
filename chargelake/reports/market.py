"""Reports on operator market share, charging power and energy prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.text import first_match, fold_case
from chargelake.operators.medians import exact_medians
from chargelake.operators.ranking import weighted_mode
from chargelake.register.listings import FAST_KW, MEDIUM_KW, with_power
from chargelake.register.schemas import CITY, OPERATOR, TARIFF

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_PRICE_PER_KWH = r"(?i)(?<!\d)(\d++(?:[.,]\d++)?+)\h*+€\h*+(?:/|par)\h*+kWh"


def compute_operator_shares(listings: DataFrame) -> DataFrame:
    """Compute each city's operator count, top operator and share, and market concentration (HHI)."""
    row_count, total = F.col("count"), F.sum("count")
    return (
        listings.select(CITY, fold_case(F.col(OPERATOR)).alias("operator"))
        .dropna()
        .groupBy(CITY, "operator")
        .count()
        .groupBy(CITY)
        .agg(
            total.alias("row_count"),
            F.count("*").alias("operator_count"),
            weighted_mode(F.col("operator"), row_count).alias("top_operator"),
            (F.max(row_count) / total).alias("top_share"),
            (F.sum(F.pow(row_count, 2)) / F.pow(total, 2)).alias("concentration"),
        )
    )


def compute_power_mix(listings: DataFrame) -> DataFrame:
    """Count slow, medium, fast and unknown-power listings per city, with total and median power."""
    kw = F.col("kw")
    power_mix = exact_medians(
        with_power(listings).groupBy(CITY, "kw").count(),
        [CITY],
        "kw",
        slow_rows=_sum_counts_where(kw < MEDIUM_KW),
        medium_rows=_sum_counts_where((kw >= MEDIUM_KW) & (kw < FAST_KW)),
        fast_rows=_sum_counts_where(kw >= FAST_KW),
        unknown_rows=_sum_counts_where(kw.isNull()),
        total_kw=F.sum(kw * F.col("count")),
    )
    return power_mix.withColumnRenamed("median", "median_kw")


def estimate_power_quantiles(listings: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of valid power values per operator."""
    quantiles = F.percentile_approx("kw", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        with_power(listings)
        .dropna(subset="kw")
        .groupBy(OPERATOR)
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def summarize_energy_prices(national: DataFrame) -> DataFrame:
    """Count each operator's tariffs with a price per kWh and compute the min, median and max price."""
    tariff, price = F.col(TARIFF), F.col("price")
    parsed_price = F.translate(first_match(tariff, _PRICE_PER_KWH), ",", ".").cast(
        "double"
    )
    # Tariff strings are heavily duplicated, so aggregate before parsing them.
    tariff_counts = national.groupBy(
        fold_case(F.col(OPERATOR)).alias("operator"), TARIFF
    ).count()
    price_counts = tariff_counts.groupBy("operator", parsed_price.alias("price")).agg(
        F.sum("count").alias("count"),
        _sum_counts_where(tariff != "").alias("with_text"),
    )
    price_stats = exact_medians(
        price_counts,
        ["operator"],
        "price",
        row_count=F.sum("count"),
        priced_rows=_sum_counts_where(price.isNotNull()),
        unread_rows=F.sum(F.when(price.isNull(), F.col("with_text")).otherwise(0)),
        min_price=F.min(price),
        max_price=F.max(price),
    )
    return price_stats.select(
        *price_stats.columns[:-2], F.col("median").alias("median_price"), "max_price"
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
