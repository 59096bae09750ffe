"""Predictive models over flight records, built with Spark ML and SQL aggregates."""

from __future__ import annotations

import datetime
import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.text import clock_time

LATE_FEATURES = ("carrier", "route", "month", "hour")


def late_departure_pipeline(reg_param: float = 0.01, max_iter: int = 500, buckets: int = 1 << 16) -> Pipeline:
    """Logistic regression on hashed airline, route, month and hour.

    Hashing needs no list of the values, so nothing is gathered before the
    fit, and new airlines or routes can be scored.
    """
    hasher = FeatureHasher(inputCols=list(LATE_FEATURES), outputCol="features", numFeatures=buckets)
    return Pipeline(stages=[hasher, LogisticRegression(labelCol="label", regParam=reg_param, maxIter=max_iter)])


def fit_late_departures(data: DataFrame, max_iter: int = 500) -> PipelineModel:
    """Fit the late-departure model, with a warning if it stops before it has converged."""
    model = late_departure_pipeline(max_iter=max_iter).fit(data)
    if model.stages[-1].summary.totalIterations >= max_iter:
        warnings.warn(f"the late-departure model had not converged after {max_iter} iterations")
    return model


def late_departure_features(flights: DataFrame, marker: str = "Cancelado") -> DataFrame:
    """Non-cancelled departures with both times readable, their features and late label."""
    rows = flights.where(
        (F.col("status") != F.lit(marker))
        & clock_time("scheduled_dep").isNotNull()
        & clock_time("actual_dep").isNotNull()
    )
    return rows.select(
        "flight_no",
        "scheduled_dep",
        F.coalesce("carrier", F.lit("(unknown)")).alias("carrier"),
        F.concat_ws("-", F.coalesce("origin_airport", F.lit("?")), F.coalesce("dest_airport", F.lit("?"))).alias("route"),
        F.date_format(clock_time("scheduled_dep"), "MM").alias("month"),
        F.date_format(clock_time("scheduled_dep"), "HH").alias("hour"),
        (clock_time("actual_dep") > clock_time("scheduled_dep")).cast("double").alias("label"),
    )


def score_late_departures(flights: DataFrame, marker: str = "Cancelado") -> DataFrame:
    """Train the late-departure model on the flights and score each of them.

    Output: flight number, scheduled time, features, the observed label and
    ``late_probability``.
    """
    data = late_departure_features(flights, marker)
    model = fit_late_departures(data)
    scored = model.transform(data)
    return scored.select(
        "flight_no",
        "scheduled_dep",
        "carrier",
        "route",
        "month",
        "hour",
        F.col("label").cast("int").alias("late"),
        vector_to_array("probability")[1].alias("late_probability"),
    )


def cancellation_forecast(monthly: DataFrame, history_months: int | None = None, as_of: datetime.date | None = None) -> DataFrame:
    """Forecast next month's cancellations per airline by a linear trend.

    ``monthly`` holds ``(carrier, month_start, cancelled)``.  All airlines are
    forecast for one month: the one after ``as_of``, by default the newest
    month of the table.  Months without cancellations from an airline's first
    one on count as 0, those after its last flight too.  A least-squares line
    over them, or over the last ``history_months`` if given, is fitted with
    Spark's ``regr_slope`` and ``regr_intercept`` aggregates and evaluated one
    month on; the forecast is never negative.
    """
    month_no = F.year("month_start") * 12 + F.month("month_start") - 1
    m = monthly.select("carrier", month_no.alias("month_no"), F.col("cancelled").cast("double").alias("cancelled"))
    last = F.lit(as_of.year * 12 + as_of.month - 1) if as_of else m.agg(F.max("month_no")).scalar()
    m = m.withColumn("_last", last).where(F.col("month_no") <= F.col("_last"))
    first = F.min("month_no") if history_months is None else F.greatest(F.min("month_no"), F.col("_last") - (history_months - 1))
    grid = m.groupBy("carrier", "_last").agg(first.alias("_first")).select("carrier", "_last", F.explode(F.sequence("_first", "_last")).alias("month_no"))
    filled = grid.join(m.drop("_last"), ["carrier", "month_no"], "left").withColumn("cancelled", F.coalesce("cancelled", F.lit(0.0)))
    fit = filled.groupBy("carrier", "_last").agg(
        F.regr_slope("cancelled", "month_no").alias("slope"),
        F.regr_intercept("cancelled", "month_no").alias("intercept"),
        F.avg("cancelled").alias("mean"),
        F.count(F.lit(1)).alias("history_months"),
    )
    nxt = F.col("_last") + 1
    trend = F.col("intercept") + F.col("slope") * nxt
    return fit.select(
        "carrier",
        F.make_date((nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        "history_months",
        F.col("mean").alias("monthly_mean"),
        F.greatest(F.lit(0.0), F.coalesce(trend, F.col("mean"))).alias("forecast_cancelled"),
    )


def monthly_cancellations(flights: DataFrame, cancelled_flag, where) -> DataFrame:
    """``(carrier, month_start, cancelled)`` counts of the rows meeting ``where``."""
    rows = flights.where(where & clock_time("scheduled_dep").isNotNull() & F.col("carrier").isNotNull())
    return rows.groupBy("carrier", F.trunc(F.to_date(clock_time("scheduled_dep")), "month").alias("month_start")).agg(
        F.count_if(cancelled_flag).alias("cancelled")
    )
