"""Linear trend model of new charge points per city."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.register.listings import filter_in_service
from chargelake.register.schemas import CITY


def forecast_cities(
    listings_df: DataFrame, run_date: date, months: int = 24, horizon: int = 12
) -> DataFrame:
    """Return each city's ``observed`` listing count, trend ``slope`` and ``forecast``.

    A least-squares line is fitted to the last ``months`` full months. The forecast is its sum over
    the next ``horizon`` months, floored at 0. Centring the month index reduces the fit to two sums
    per city, so months without listings need no rows.
    """
    first_month = 12 * run_date.year + run_date.month - 1 - months
    start_date = date(first_month // 12, first_month % 12 + 1, 1)
    end_date = run_date.replace(day=1) - timedelta(days=1)

    month_index = 12 * F.year("service_date") + F.month("service_date") - 1
    centred_month = month_index - (first_month + (months - 1) / 2)
    observed = F.count("*")
    slope = F.sum(centred_month) / (months * (months**2 - 1) / 12)
    forecast = horizon * (observed / months + slope * ((months + horizon) / 2))
    return (
        filter_in_service(listings_df.dropna(subset=CITY), end_date, start_date)
        .groupBy(CITY)
        .agg(
            observed.alias("observed"),
            F.round(slope, 6).alias("slope"),
            F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast"),
        )
    )
