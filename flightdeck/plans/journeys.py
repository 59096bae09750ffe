"""Reports on how flights fit together: connections, journeys, parking stands and rebooking."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions.parsing import parse_time
from flightdeck.functions.text import micros_between
from flightdeck.operators.sequences import last_before
from flightdeck.plans.aircraft import turnaround_stops

EARTH_RADIUS_KM = 6371.0
_MINUTE = 60_000_000


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def _micros(time: Column | str) -> Column:
    """Microseconds since 1970 by the written clock."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def missed_connections(legs: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Onward flights within reach of each arrival as planned, and those that delays put out of reach, by airport and month.

    A leg connects to every leg from the airport where it ends that is planned
    to leave ``shortest`` to ``longest`` minutes after it lands, but for those
    back to where it came from.  Both sides are dealt by airport and stretch
    of time, so each leg meets only those of its hours, and pairs are counted
    where they meet.
    """
    width = max(1, longest - shortest) * _MINUTE
    landing, leaving = _micros("scheduled_arr"), _micros("scheduled_dep")

    def stretch(micros: Column) -> Column:
        return F.floor(micros / width)

    arriving = legs.select(
        F.col("dest_airport").alias("airport_code"),
        F.col("origin_airport").alias("from_airport"),
        "scheduled_arr",
        "actual_arr",
        F.explode(F.sequence(stretch(landing + shortest * _MINUTE), stretch(landing + longest * _MINUTE))).alias("stretch"),
    )
    onward = legs.select(
        F.col("origin_airport").alias("airport_code"),
        F.col("dest_airport").alias("to_airport"),
        F.col("scheduled_dep").alias("onward_dep"),
        F.col("actual_dep").alias("onward_actual"),
        stretch(leaving).alias("stretch"),
    )
    in_reach = F.col("onward_dep").between(F.col("scheduled_arr") + _minutes(shortest), F.col("scheduled_arr") + _minutes(longest))
    pairs = arriving.join(onward, ["airport_code", "stretch"]).where(in_reach & (F.col("to_airport") != F.col("from_airport")))
    missed = F.col("onward_actual") < F.col("actual_arr") + _minutes(shortest)
    return pairs.groupBy("airport_code", F.year("scheduled_arr").alias("year"), F.month("scheduled_arr").alias("month")).agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.coalesce(missed, F.lit(False))).alias("missed"),
        F.count_if(missed.isNull()).alias("unknown"),
    )


def airport_stand_demand(legs: DataFrame) -> DataFrame:
    """How many aircraft stood at each airport on each day, and how many at once at most.

    Each stop is cut at midnight.  Landings add one and departures take one
    away, summed up for each moment before a running sum per airport and day.
    """
    stops = turnaround_stops(legs).where(F.col("landed") < F.col("left"))
    last = F.to_date(F.col("left") - F.make_dt_interval(secs=F.lit(0.000001)))
    days = stops.select("airport_code", "landed", "left", F.explode(F.sequence(F.to_date("landed"), last)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    events = F.array(
        F.struct(F.greatest("landed", midnight).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("left") < next_midnight, F.col("left")).alias("moment"), F.lit(-1).alias("change")),
    )
    moments = days.select("airport_code", "day", F.inline(events)).where("moment IS NOT NULL").groupBy("airport_code", "day", "moment")
    changes = moments.agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("landings"))
    so_far = Window.partitionBy("airport_code", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    standing = changes.withColumn("standing", F.sum("change").over(so_far))
    most = F.max(F.struct(F.col("standing"), -_micros("moment"), F.col("moment")))
    return standing.groupBy("airport_code", "day").agg(F.sum("landings").alias("stops"), most.alias("most")).select(
        "airport_code", "day", "stops", F.col("most.standing").alias("most_standing"), F.col("most.moment").alias("most_from")
    )


def earliest_arrivals(legs: DataFrame, work_dir: str, start: str | None = None, change_min: int = 45, within_hours: int = 48) -> DataFrame:
    """How soon each airport can be reached from ``start`` by planned flights, for every day with a flight from there.

    Works in rounds of one more flight each: airports reached earlier than
    before in one round are where the next round goes on, until none is.  Each
    round is written to a new folder under ``work_dir``; only whether it
    reached anything comes to the driver.  Without ``start``, journeys begin at
    the airport that most flights leave.
    """
    spark = legs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work_dir, name))

    flights = legs.where("origin_airport IS NOT NULL AND dest_airport IS NOT NULL AND scheduled_arr > scheduled_dep")
    if start is None:
        busiest = flights.groupBy("origin_airport").count().orderBy(F.desc("count"), "origin_airport").first()
        start = busiest.origin_airport if busiest else ""
    days = flights.where(F.col("origin_airport") == start).select(F.to_date("scheduled_dep").alias("day")).distinct()
    day_of = F.explode(F.sequence(F.date_sub(F.to_date("scheduled_dep"), within_hours // 24), F.to_date("scheduled_dep")))
    offered = flights.select(day_of.alias("day"), "origin_airport", "dest_airport", "scheduled_dep", "scheduled_arr", "leg_id").join(days, "day")
    in_time = F.col("scheduled_arr") <= F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(within_hours))
    offered = written(offered.where(in_time & (F.col("dest_airport") != start)), "flights")

    reached = None
    new = written(days.select("day", F.lit(start).alias("airport_code"), F.col("day").cast("timestamp_ntz").alias("ready")), "start")
    rounds = 0
    while not new.isEmpty():
        rounds += 1
        boarded = new.withColumnRenamed("airport_code", "origin_airport").join(offered, ["day", "origin_airport"]).where(F.col("scheduled_dep") >= F.col("ready"))
        landed = boarded.groupBy("day", F.col("dest_airport").alias("airport_code")).agg(F.min(F.struct("scheduled_arr", "leg_id")).alias("first"))
        if reached is None:
            both = landed.withColumn("before", F.lit(None).cast(landed.schema["first"].dataType))
        else:
            both = landed.join(reached.select("day", "airport_code", F.col("first").alias("before")), ["day", "airport_code"], "full")
        sooner = F.coalesce(F.col("first.scheduled_arr") < F.col("before.scheduled_arr"), F.col("before").isNull())
        reached = written(both.select("day", "airport_code", F.when(sooner, F.col("first")).otherwise(F.col("before")).alias("first"), sooner.alias("new")), f"round-{rounds}")
        new = reached.where("new").select("day", "airport_code", (F.col("first.scheduled_arr") + _minutes(change_min)).alias("ready"))
    if reached is None:
        return new.select("day", "airport_code", F.col("ready").alias("arrival"), F.lit(None).cast("bigint").alias("last_leg_id"))
    return reached.select("day", "airport_code", F.col("first.scheduled_arr").alias("arrival"), F.col("first.leg_id").alias("last_leg_id"))


def nearby_airports(airports: DataFrame, km: float) -> DataFrame:
    """Pairs of airports at most ``km`` apart by great circle, each with itself too: ``airport_code``, ``near`` and ``distance_km``.

    Airports meet only those in their own and the neighbouring bands of latitude.
    """
    band = F.floor(F.col("lat") / (math.degrees(km / EARTH_RADIUS_KM) * 1.001))
    one = airports.select("airport_code", F.radians("lat").alias("lat"), F.radians("lon").alias("lon"), F.explode(F.array(band - 1, band, band + 1)).alias("band"))
    other = airports.select(F.col("airport_code").alias("near"), F.radians("lat").alias("near_lat"), F.radians("lon").alias("near_lon"), band.alias("band"))

    def half(a: str, b: str) -> Column:
        return F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)

    chord = half("lat", "near_lat") + F.cos("lat") * F.cos("near_lat") * half("lon", "near_lon")
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return one.join(other, "band").select("airport_code", "near", distance.alias("distance_km")).where(F.col("distance_km") <= km)


def rebooking_options(records: DataFrame, airports: DataFrame, km: float = 200.0, marker: str = S.CANCELLED) -> DataFrame:
    """For each cancelled flight the next flight to the same or a nearby airport, and the wait.

    A cancelled flight asks on every route to an airport near its own, and
    looks ahead to the next flight there; the earliest answer counts.  Looking
    ahead goes month by month, so a busy route is spread over several tasks.
    """
    columns = ["status", "origin_airport", "dest_airport"]
    keyed = records.where(F.col("flight_no").isNotNull() & parse_time("scheduled_dep").isNotNull())
    # Of records published together, each column takes its largest text.
    current = keyed.groupBy("flight_no", "scheduled_dep").agg(*[F.max(F.struct("received_at", c))[c].alias(c) for c in columns])
    known = airports.select("airport_code")
    flights = current.select("flight_no", "scheduled_dep", *columns, _micros(parse_time("scheduled_dep")).alias("time"))
    for end in ("origin_airport", "dest_airport"):
        flights = flights.join(known.withColumnRenamed("airport_code", end), end, "left_semi")

    cancelled = flights.where(F.col("status").contains(marker))
    route = F.concat_ws(">", "origin_airport", "dest_airport")
    near = nearby_airports(airports, km).withColumnRenamed("airport_code", "dest_airport")
    asked = cancelled.join(near, "dest_airport").select(
        F.concat_ws(">", "origin_airport", "near").alias("route"), "time", F.lit(1).alias("asks"), "flight_no", "scheduled_dep", "near", "distance_km"
    )
    flown = flights.where(~F.col("status").contains(marker)).groupBy(route.alias("route"), "time").agg(F.min("flight_no").alias("flight_no"))
    offers = flown.select("route", "time", F.lit(2).alias("asks"), "flight_no")
    # Backwards in time, those who ask come before flights of the same minute, so that only later ones answer.
    rows = asked.unionByName(offers, allowMissingColumns=True).withColumn("back", -F.col("time"))
    # Every flight has a month.  Where Spark knows that, it needs no filter for it and shuffles the flights once for both uses in ``last_before``.
    month, order = F.coalesce(F.floor(F.col("back") / (30 * 24 * 60 * _MINUTE)), F.lit(0)), ["back", "asks", "flight_no", "scheduled_dep"]
    answered = last_before(rows, "route", month, order, F.when(F.col("asks") == 2, F.struct("time", "flight_no")), "next", "steps")
    option = F.when(F.col("next").isNotNull(), F.struct(F.col("next.time").alias("time"), "distance_km", F.col("next.flight_no").alias("flight_no"), "near"))
    best = answered.where("asks = 1").groupBy("flight_no", "scheduled_dep").agg(F.min(option).alias("best"), F.first("time").alias("time"))
    return best.select(
        "flight_no",
        "scheduled_dep",
        F.col("best.flight_no").alias("next_flight_no"),
        F.col("best.near").alias("next_airport"),
        ((F.col("best.time") - F.col("time")) / _MINUTE).alias("wait_min"),
    )
