"""Reports that look for patterns: spells of disruption, lasting shifts of service levels, circumstances that go together, and what each adds to lateness."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions import predicates as P
from flightdeck.functions.parsing import parse_time
from flightdeck.functions.text import clock_time, minutes_between, month_label, reason_prefix
from flightdeck.operators.effects import additive_effects
from flightdeck.operators.versions import latest_version


def cheapest_periods(x: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of a series begin, at the least sum of squared distances from their means plus ``penalty`` for each cut.

    Costs that differ only by rounding count as equal, and fewer periods win.
    """
    n, close = len(x), 1e-9
    centred = x - x.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, periods, begins = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(1, n + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        totals = cost[:end] + penalty + np.maximum(spread, 0)
        cheap = np.flatnonzero(totals <= totals.min() + close)
        best = cheap[np.argmin(periods[cheap])]
        cost[end], periods[end], begins[end] = totals[best], periods[best] + 1, best
    starts, end = [], n
    while end:
        end = int(begins[end])
        starts.append(end)
    return starts[::-1]


def service_level_shifts(
    flights: DataFrame, weight: float = 3.0, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER, marker: str = S.CANCELLED
) -> DataFrame:
    """Periods in which an airline's daily service level stayed about the same.

    A further period costs ``weight`` * ln(days) * half the mean squared
    change from day to day.  Only the daily table, with one row per airline
    and day, is grouped by airline.
    """
    rows = flights.where(P.foreign_dest(home) & P.known_carrier(unknown) & P.not_cancelled(marker) & F.col("scheduled_dep").isNotNull())
    in_time = F.count_if(F.coalesce(P.on_time() | P.early(), F.lit(False)))
    daily = rows.groupBy("carrier", F.to_date("scheduled_dep").alias("day")).agg((in_time / F.count(F.lit(1))).alias("level"))

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        x = series["level"].to_numpy()
        variance = float(np.mean(np.diff(x) ** 2)) / 2 if len(x) > 1 else 0.0
        starts = cheapest_periods(x, weight * np.log(len(x)) * variance)
        ends = [*starts[1:], len(x)]
        days = series["day"].to_numpy()
        return pd.DataFrame(
            {
                "carrier": series["carrier"].iloc[0],
                "first_day": days[starts],
                "last_day": days[[end - 1 for end in ends]],
                "days": [end - start for start, end in zip(starts, ends)],
                "service_level": [x[start:end].mean() for start, end in zip(starts, ends)],
            }
        )

    return daily.groupBy("carrier").applyInPandas(periods, "carrier string, first_day date, last_day date, days bigint, service_level double")


def disruption_spells(records: DataFrame, late_min: int = 60, share: float = 0.5, min_flights: int = 5, marker: str = S.CANCELLED) -> DataFrame:
    """Spells of successive days on which an airport's departures broke down.

    A day counts when at least ``share`` of an airport's planned departures were
    cancelled or left ``late_min`` minutes late or more, and it had at least
    ``min_flights`` of them.  Flights count once, as their newest record has
    them.  Only days that count are put in order, one row each.
    """
    planned = parse_time("scheduled_dep")
    cancelled = P.is_cancelled_flag(marker)
    delayed = ~cancelled & F.coalesce(minutes_between(planned, parse_time("actual_dep")) >= late_min, F.lit(False))
    daily = latest_version(records).where("origin_airport IS NOT NULL").groupBy(F.col("origin_airport").alias("airport_code"), F.to_date(planned).alias("day"))
    counted = daily.agg(F.count(F.lit(1)).alias("departures"), F.count_if(cancelled).alias("cancelled"), F.count_if(delayed).alias("delayed"))
    bad = counted.where((F.col("departures") >= min_flights) & (F.col("cancelled") + F.col("delayed") >= share * F.col("departures")))
    # Successive days lie equally far from their places in the order.
    spell = F.date_sub("day", F.row_number().over(Window.partitionBy("airport_code").orderBy("day")))
    return bad.withColumn("spell", spell).groupBy("airport_code", "spell").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        *[F.sum(name).alias(name) for name in ("departures", "cancelled", "delayed")],
    ).drop("spell")


CIRCUMSTANCES = ("reason_prefix", "carrier", "origin_airport", "dest_airport", "month", "hour")


def delay_circumstances(
    flights: DataFrame,
    work_dir: str,
    share: float = 0.001,
    exclude_year: int = S.EXCLUDED_YEAR,
    home: str = S.HOME_COUNTRY,
    unknown: str = S.UNKNOWN_CARRIER,
    marker: str = S.CANCELLED,
    missing: str = S.NO_REASON,
) -> DataFrame:
    """Circumstances that at least ``share`` of the late departures have in common, and how much more often than by chance.

    Only values that are frequent by themselves can be part of a frequent
    combination.  All others are blanked out first, which leaves few different
    rows; these are counted once, in a table under ``work_dir``, and only they
    are expanded into combinations: first into pairs, then into threes that
    begin with a frequent pair, then into larger ones that begin with frequent
    threes, as no others can be frequent.
    """
    late = flights.where(
        P.foreign_dest(home) & P.known_carrier(unknown) & P.has_reason(missing) & P.late() & P.not_cancelled(marker) & P.not_in_year(exclude_year)
    )
    time = clock_time("scheduled_dep")
    items = {"reason_prefix": reason_prefix("reason"), "month": F.month(time), "hour": F.hour(time)}
    rows = late.select(*[items.get(name, F.col(name)).alias(name) for name in CIRCUMSTANCES])
    grouped = rows.groupBy(*CIRCUMSTANCES).agg(F.count(F.lit(1)).alias("flights"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return flights.sparkSession.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    counted = written(grouped, "counted")
    total = counted.agg(F.coalesce(F.sum("flights"), F.lit(0))).first()[0]
    enough = F.col("flights") >= share * total

    kept = counted
    for name in CIRCUMSTANCES:
        # At most 1 / share values.
        frequent = counted.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("flights").alias("flights")).where(enough)
        frequent = frequent.select(name, (F.col("flights") / F.lit(total)).alias(f"{name}_share"))
        kept = kept.join(frequent, name, "left")
    kept = kept.select(*[F.when(F.col(f"{name}_share").isNotNull(), F.struct(F.col(name).alias("value"), F.col(f"{name}_share").alias("share"))).alias(name) for name in CIRCUMSTANCES], "flights")
    kept = written(kept.groupBy(*CIRCUMSTANCES).agg(F.sum("flights").alias("flights")), "kept")

    def values_of(names: tuple[str, ...]) -> Column:
        return F.struct(*[(F.col(name) if name in names else F.lit(None).cast(kept.schema[name].dataType)).alias(name) for name in CIRCUMSTANCES])

    def together(sizes: range, begin: DataFrame | None = None, length: int = 1) -> DataFrame:
        """The frequent combinations of these sizes whose first ``length`` items are in ``begin``."""
        chosen = [names for size in sizes for names in combinations(CIRCUMSTANCES, size)]
        sets = [F.when(reduce(and_, [F.col(name).isNotNull() for name in names]), F.struct(values_of(names).alias("items"), values_of(names[:length]).alias("first"))) for names in chosen]
        expanded = kept.select(F.explode(F.array_compact(F.array(*sets))).alias("set"), "flights").select("set.*", "flights")
        if begin is not None:
            # At most 1 / share combinations for each choice of circumstances.
            expanded = expanded.join(F.broadcast(begin.select(F.col("items").alias("first"))), "first", "left_semi")
        return expanded.groupBy("items").agg(F.sum("flights").alias("flights")).where(enough)

    pairs = written(together(range(2, 3)), "pairs")
    threes = written(together(range(3, 4), pairs, 2), "threes")
    found = pairs.unionByName(threes).unionByName(together(range(4, len(CIRCUMSTANCES) + 1), threes, 3))
    by_chance = F.lit(1.0)
    for name in CIRCUMSTANCES:
        by_chance = by_chance * F.coalesce(F.col(f"items.{name}.share"), F.lit(1.0))
    return found.select(*[F.col(f"items.{name}.value").alias(name) for name in CIRCUMSTANCES], "flights", (F.col("flights") / F.lit(total) / by_chance).alias("lift"))


def lateness_effects(
    flights: DataFrame, work_dir: str, penalty: float = 10.0, home: str = S.HOME_COUNTRY, unknown: str = S.UNKNOWN_CARRIER, marker: str = S.CANCELLED
) -> DataFrame:
    """How much each airline, airport, month and hour adds to the chance of leaving late.

    An airline that flies from late airports at late hours is not blamed for
    them: all effects are estimated together.  ``penalty`` draws the effects of
    values with few flights towards zero.
    """
    planned = clock_time("scheduled_dep")
    rows = flights.where(P.foreign_dest(home) & P.known_carrier(unknown) & P.not_cancelled(marker) & clock_time("actual_dep").isNotNull() & planned.isNotNull())
    rows = rows.withColumns({"month": month_label("scheduled_dep"), "hour": F.lpad(F.hour(planned).cast("string"), 2, "0")})
    factors = ["carrier", "origin_airport", "dest_airport", "month", "hour"]
    cells = rows.groupBy(*factors).agg(F.count(F.lit(1)).alias("rows"), F.count_if(P.late()).alias("hits"))
    return additive_effects(cells, factors, work_dir, penalty).withColumnsRenamed({"rows": "flights", "hits": "late"})
