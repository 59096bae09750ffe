"""Reports on the legs each aircraft flew one after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.text import minutes_between
from flightdeck.operators.sequences import last_before


def _looking_back(legs: DataFrame, value: Column, name: str, distance: str) -> DataFrame:
    month = F.trunc(F.to_date("scheduled_dep"), "month")
    return last_before(legs, "aircraft", month, ["scheduled_dep", "leg_id"], value, name, distance)


def _with_previous_leg(legs: DataFrame) -> DataFrame:
    """Legs of known aircraft and scheduled time with the aircraft's leg before each as the struct ``previous``."""
    columns = ["leg_id", "aircraft", "origin_airport", "dest_airport", "scheduled_dep", "actual_dep", "scheduled_arr", "actual_arr"]
    known = legs.select(*columns).where(F.col("aircraft").isNotNull() & F.col("scheduled_dep").isNotNull())
    return _looking_back(known, F.struct("leg_id", "dest_airport", "scheduled_arr", "actual_arr"), "previous", "_back").drop("_back")


def aircraft_turnarounds(legs: DataFrame) -> DataFrame:
    """Each aircraft's stops between two legs, with planned and actual minutes on the ground.

    A leg that starts elsewhere than the one before it ended has no stop: a
    leg in between was never reported.
    """
    stops = _with_previous_leg(legs).where(F.col("origin_airport") == F.col("previous.dest_airport"))
    return stops.select(
        "leg_id",
        F.col("previous.leg_id").alias("previous_leg_id"),
        "aircraft",
        F.col("origin_airport").alias("airport"),
        minutes_between("previous.scheduled_arr", "scheduled_dep").alias("planned_min"),
        minutes_between("previous.actual_arr", "actual_dep").alias("actual_min"),
    )


def turnaround_stops(legs: DataFrame) -> DataFrame:
    """The stops of :func:`aircraft_turnarounds` as ``airport_code``, ``landed`` and ``left``, the actual times."""
    stops = _with_previous_leg(legs).where(F.col("origin_airport") == F.col("previous.dest_airport"))
    return stops.select(F.col("origin_airport").alias("airport_code"), F.col("previous.actual_arr").alias("landed"), F.col("actual_dep").alias("left"))


def knock_on_delays(legs: DataFrame, turnaround_min: int = 30) -> DataFrame:
    """Departures made late by their own aircraft's late landing, each with the leg where its chain began.

    A leg is knocked on when it left late from where the leg before it ended,
    and that one landed less than ``turnaround_min`` minutes before this
    one's scheduled departure.  ``root_leg_id`` is the nearest earlier leg that
    was not knocked on itself, ``steps`` legs back.
    """
    landed_late = F.col("previous.actual_arr") > F.col("scheduled_dep") - F.make_dt_interval(mins=F.lit(turnaround_min))
    knocked_on = (F.col("actual_dep") > F.col("scheduled_dep")) & (F.col("origin_airport") == F.col("previous.dest_airport")) & landed_late
    flagged = _with_previous_leg(legs).withColumn("_knocked_on", F.coalesce(knocked_on, F.lit(False)))
    root = F.when(~F.col("_knocked_on"), F.struct("leg_id", "origin_airport"))
    return _looking_back(flagged, root, "root", "steps").where("_knocked_on").select(
        "leg_id",
        "aircraft",
        F.col("root.leg_id").alias("root_leg_id"),
        F.col("root.origin_airport").alias("root_airport"),
        "steps",
        minutes_between("scheduled_dep", "actual_dep").alias("delay_min"),
    )


def flight_durations(legs: DataFrame, within: float = 0.9) -> DataFrame:
    """How long each route takes from departure to landing, and how long a timetable should allow for it.

    ``advised_min`` are the minutes in which the share ``within`` of its flights
    landed; ``planned_min`` is the median of the timetable.  Legs with a time
    missing, or that landed before they left, don't count.  Minutes repeat,
    so a route's percentiles need one count for each different duration.
    """
    timed = legs.where("origin_airport IS NOT NULL AND dest_airport IS NOT NULL AND actual_arr > actual_dep AND scheduled_arr > scheduled_dep")
    timed = timed.select(
        "origin_airport", "dest_airport", minutes_between("scheduled_dep", "scheduled_arr").alias("planned"), minutes_between("actual_dep", "actual_arr").alias("flown")
    )
    return timed.groupBy("origin_airport", "dest_airport").agg(
        F.count("*").alias("flights"),
        F.percentile("planned", 0.5).alias("planned_min"),
        F.percentile("flown", 0.5).alias("median_min"),
        F.percentile("flown", within).alias("advised_min"),
    )


def unreported_legs(legs: DataFrame) -> DataFrame:
    """Flights that must have taken place without a report: an aircraft left from another airport than it had reached.

    ``leg_id`` is the leg after the gap.  The flight left ``origin_airport`` at
    ``earliest_dep`` or later and reached ``dest_airport`` by ``latest_arr``.
    ``usual_min`` is the median duration of reported flights on that route, NULL
    if there are none, and ``one_flight`` tells whether the gap is long enough for
    it; if not, a report on either side is wrong.
    """
    gaps = _with_previous_leg(legs).where(F.col("origin_airport") != F.col("previous.dest_airport")).select(
        "leg_id",
        F.col("previous.leg_id").alias("previous_leg_id"),
        "aircraft",
        F.col("previous.dest_airport").alias("origin_airport"),
        F.col("origin_airport").alias("dest_airport"),
        F.col("previous.actual_arr").alias("earliest_dep"),
        F.col("actual_dep").alias("latest_arr"),
    )
    usual = flight_durations(legs).select("origin_airport", "dest_airport", F.col("median_min").alias("usual_min"))
    joined = gaps.join(usual, ["origin_airport", "dest_airport"], "left")
    return joined.select(*gaps.columns, "usual_min", (minutes_between("earliest_dep", "latest_arr") >= F.col("usual_min")).alias("one_flight"))
