"""How much each value of several factors adds to an outcome, apart from the others."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name(factor: str) -> Column:
    """One text for a factor and its value; a null value has a name of its own."""
    return F.concat(F.lit(factor), F.coalesce(F.concat(F.lit("="), F.col(factor)), F.lit("")))


def additive_effects(cells: DataFrame, factors: list[str], work_dir: str, penalty: float = 10.0, tolerance: float = 0.00002) -> DataFrame:
    """Effects of each value of the text columns ``factors`` on the share of ``hits`` among ``rows``.

    ``cells`` has a row for each combination of values (more do no harm).  A
    row's expected outcome is the overall share plus one effect for each
    factor.  The effects minimise the squared errors over all rows plus
    ``penalty`` times the squared effects, and each lies within ``tolerance`` of
    the exact solution.  Returns ``factor``, ``value``, ``rows``, ``hits`` and
    ``effect``.  Interim tables go to new folders under ``work_dir``.

    The data are read once, to count how often each two values meet.  The
    equations over these counts are solved by conjugate gradients: each step
    multiplies the table of counts with a vector in Spark, and only a few sums
    reach Spark's driver.
    """
    spark = cells.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work_dir, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    held = F.array(*[F.struct(_name(factor).alias("name"), F.lit(factor).alias("factor"), F.col(factor).alias("value")) for factor in factors])
    met = cells.select(F.explode(held).alias("one"), F.transform(held, lambda v: v["name"]).alias("others"), "rows", "hits")
    met = met.select("one.*", F.explode("others").alias("other"), "rows", "hits")
    links = written(met.groupBy("name", "factor", "value", "other").agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits")), "meetings")

    values = links.where("name = other").drop("other")
    total = values.where(F.col("factor") == factors[0]).agg(F.sum("hits") / F.sum("rows")).first()[0] or 0.0
    # The equations' diagonal, what is left to explain, and the direction of the next step.
    weight, left = F.col("rows") + F.lit(penalty), F.col("hits") - F.lit(total) * F.col("rows")
    state = values.select("name", weight.alias("weight"), F.lit(0.0).alias("effect"), left.alias("left"), (left / weight).alias("step"))
    factor_rows = links.select("name", "other", (F.col("rows") + F.when(F.col("name") == F.col("other"), penalty).otherwise(0.0)).alias("times"))

    # Each name also meets itself, which brings its own row of the vectors along.
    own = [F.max(F.when(F.col("name") == F.col("other"), F.col(column))).alias(column) for column in ("weight", "effect", "left", "step")]
    number, error = 0, math.inf
    # No eigenvalue is under the penalty, so the effects are off by at most the error's root over it.
    while error > (penalty * tolerance) ** 2:
        met = factor_rows.join(state.withColumnRenamed("name", "other"), "other")
        state = written(met.groupBy("name").agg(*own, F.sum(F.col("times") * F.col("step")).alias("push")), f"step-{number}")
        sums = state.selectExpr(
            "sum(left * left / weight) AS size", "sum(step * push) AS curve", "sum(left * push / weight) AS along", "sum(push * push / weight) AS across",
            "sum(left * left) AS error", "sum(left * push) AS less", "sum(push * push) AS more",
        ).first()
        if not sums.curve:  # no rows, or nothing left to explain
            break
        stride = sums.size / sums.curve
        turn = 1 - 2 * stride * sums.along / sums.size + stride**2 * sums.across / sums.size
        error = sums.error - 2 * stride * sums.less + stride**2 * sums.more
        rest = F.col("left") - stride * F.col("push")
        state = state.select(
            "name", "weight", (F.col("effect") + stride * F.col("step")).alias("effect"), rest.alias("left"), (rest / F.col("weight") + turn * F.col("step")).alias("step")
        )
        number += 1
    return values.join(state.select("name", "effect"), "name").select("factor", "value", "rows", "hits", "effect")
