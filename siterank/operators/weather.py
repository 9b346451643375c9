"""Weather-archive responses to daily observations and climate features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import computed_once, is_single_json_object
from ..sources.payloads import CORRUPT, WEATHER_BODY

DAILY_FIELDS = [
    ("time", "date"),
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("precipitation_sum", "precipitation"),
    ("wind_speed_10m_max", "wind_speed"),
]
PEAK_SEASON_MONTHS = (4, 5, 9, 10)
RAMADAN_PERIOD_MONTHS = (3, 4)
RAINY_DAY_MM = 1.0


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """Adds ``outcome`` ('failed', 'malformed', 'unequal' or 'ok'), ``n_days`` and ``daily``."""
    parsed = computed_once(responses, _b=F.when(
        is_single_json_object(F.col("body")), F.from_json("body", WEATHER_BODY, CORRUPT)))
    sizes = [F.size(F.col(f"_b.daily.{src}")) for src, _ in DAILY_FIELDS]
    present = F.lit(True)
    for src, _ in DAILY_FIELDS:
        present = present & F.col(f"_b.daily.{src}").isNotNull()
    equal = F.lit(True)
    for s in sizes[1:]:
        equal = equal & (s == sizes[0])
    outcome = (F.when(F.col("http_status") != 200, F.lit("failed"))
               .when(F.col("_b").isNull() | F.col("_b._corrupt").isNotNull() | ~present, F.lit("malformed"))
               .when(~equal, F.lit("unequal"))
               .otherwise(F.lit("ok")))
    return (parsed.withColumn("outcome", outcome)
            .withColumn("n_days", F.when(F.col("outcome") == "ok", sizes[0]).otherwise(0))
            .withColumn("daily", F.col("_b.daily")).drop("_b"))


def weather_rejections(responses: DataFrame) -> DataFrame:
    """Responses that contribute no observations, with the reason."""
    return parse_weather_responses(responses).where(F.col("outcome") != "ok").select(
        "response_id", "city_id", "http_status", "outcome")


def weather_ingest(responses: DataFrame) -> DataFrame:
    """One row per (response, day) of usable responses, null elements kept."""
    ok = parse_weather_responses(responses).where(F.col("outcome") == "ok")
    zipped = F.arrays_zip(*[F.col(f"daily.{src}").alias(dst) for src, dst in DAILY_FIELDS])
    rows = ok.select("response_id", "city_id", "requested_at", F.inline(zipped))
    return rows.select(
        "response_id", "city_id",
        F.to_date(F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd"))).alias("date"),
        "temp_max", "temp_min", "precipitation", "wind_speed", "requested_at")


def latest_observations(days: DataFrame) -> DataFrame:
    """One row per (city, date): the values of the latest fetch.

    Latest is the highest (requested_at, response_id); a null from the winning
    response is kept, never filled from an older one.
    """
    best = days.where(F.col("date").isNotNull()).groupBy("city_id", "date").agg(
        F.max(F.struct("requested_at", "response_id", "temp_max", "temp_min", "precipitation", "wind_speed")).alias("w"))
    return best.select("city_id", "date", "w.temp_max", "w.temp_min", "w.precipitation", "w.wind_speed",
                       F.col("w.requested_at").alias("collected_at"))


def weather_monthly(obs: DataFrame) -> DataFrame:
    """Per (city, calendar month over all years): mean weather and season flags."""
    m = obs.withColumn("month", F.month("date"))
    out = m.groupBy("city_id", "month").agg(
        F.avg("temp_max").alias("avg_temp_max"), F.avg("temp_min").alias("avg_temp_min"),
        F.avg("precipitation").alias("avg_precip"), F.avg("wind_speed").alias("avg_wind"))
    return out.select(
        "city_id", F.col("month").cast("int").alias("month"), "avg_temp_max", "avg_temp_min", "avg_precip", "avg_wind",
        F.col("month").isin(*PEAK_SEASON_MONTHS).cast("int").alias("is_peak_season"),
        F.col("month").isin(*RAMADAN_PERIOD_MONTHS).cast("int").alias("is_ramadan_period"))


def weather_summary(obs: DataFrame) -> DataFrame:
    """Per city: mean daily maximum, rainy-day count and peak-season length.

    ``rainy_days_per_year`` counts days with more than 1 mm over the whole
    covered range; despite its name it is not divided by the number of years.
    """
    return obs.groupBy("city_id").agg(
        F.avg("temp_max").alias("avg_annual_temp"),
        F.count_if(F.col("precipitation") > F.lit(RAINY_DAY_MM)).cast("bigint").alias("rainy_days_per_year"),
        F.lit(len(PEAK_SEASON_MONTHS)).cast("int").alias("peak_season_months"))


MEASURES = ["temp_max", "temp_min", "precipitation", "wind_speed"]


def weather_anomalies(obs: DataFrame, limit: float = 3.0) -> DataFrame:
    """Days on which a measure lies more than ``limit`` standard deviations from the city's normal for that month.

    The normal is the mean and sample deviation over all days of the calendar
    month in all years.  Months with fewer than two values, or with equal
    values only, have none.
    """
    days = obs.unpivot(["city_id", "date"], MEASURES, "measure", "value").where(F.col("value").isNotNull())
    month = ["city_id", "measure", "month"]
    days = days.withColumn("month", F.month("date"))
    normal = days.groupBy(*month).agg(
        F.avg("value").alias("normal_mean"), F.stddev_samp("value").alias("normal_std"), F.min("value").alias("low"),
        F.max("value").alias("high")).where("low < high").drop("low", "high")
    z = (F.col("value") - F.col("normal_mean")) / F.col("normal_std")
    return days.join(normal, month).withColumn("z", z).where(F.abs("z") > limit).select(
        "city_id", "date", "measure", "value", "normal_mean", "normal_std", "z")
