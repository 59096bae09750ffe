"""Shards of near-equal size that keep equal texts together, cut with Spark's own functions.

Texts are ordered by hash, so that equal texts lie side by side and every
shard is a random sample.  Neighbours are summed into at most ``RUNS`` runs;
over their sizes a binary search finds the smallest capacity with which
``shards`` shards suffice, each trial filling shards greedily from the left.
Within that capacity the shards then take even parts; only a group of equal
texts above it makes a shard larger.  The search works on one bounded array
inside a single expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.stored import stored

#: Bits of the text hash that name a run: the search input has at most 65,536 sizes.
RUN_BITS = 16
#: Parts of a shard that number their rows apart, so that no task holds a whole shard.
SLICES = 1024
#: Bytes counted for each document besides its text.
DOCUMENT_BYTES = 8


def _fill(runs: Column, capacity: Column) -> Column:
    """First run of each shard in greedy filling from the left; a run above the capacity has a shard of its own."""
    begin = F.struct((capacity + 1).alias("load"), F.array().cast("array<int>").alias("starts"))

    def put(shard: Column, run: Column) -> Column:
        load = shard["load"] + run["size"]
        opened = F.struct(run["size"].alias("load"), F.concat(shard["starts"], F.array(run["run"])).alias("starts"))
        return F.when(load > capacity, opened).otherwise(F.struct(load.alias("load"), shard["starts"].alias("starts")))

    return F.aggregate(runs, begin, put)["starts"]


def _fill_evenly(runs: Column, shards: int, capacity: Column, ends: Column) -> Column:
    """First run of each shard when each takes an even part of what is left, within the capacity.

    ``ends`` are the last runs of the shards filled greedily from the right:
    the runs after ``ends[k]`` fit into ``k`` shards.
    """
    # A run above the capacity fills one shard, so it counts as one when the rest is shared out.
    rest = F.aggregate(runs, F.lit(0).cast("bigint"), lambda total, run: total + F.least(run["size"], capacity))
    begin = F.struct((capacity + 1).alias("load"), F.array().cast("array<int>").alias("starts"), rest.alias("rest"), F.size(runs).alias("runs"))

    def put(shard: Column, run: Column) -> Column:
        load, unopened = shard["load"] + run["size"], shards - F.size(shard["starts"])
        fits = run["run"] > F.coalesce(F.get(ends, unopened), F.lit(-1))
        even = (shard["load"] + run["size"] / 2) * (unopened + 1) >= shard["load"] + shard["rest"]
        opens = (load > capacity) | (shard["runs"] <= unopened) | (fits & even)
        return F.struct(
            F.when(opens, run["size"]).otherwise(load).alias("load"),
            F.when(opens, F.concat(shard["starts"], F.array(run["run"]))).otherwise(shard["starts"]).alias("starts"),
            (shard["rest"] - F.least(run["size"], capacity)).alias("rest"),
            (shard["runs"] - 1).alias("runs"),
        )

    return F.aggregate(runs, begin, put)["starts"]


def shard_starts(runs: DataFrame, shards: int) -> DataFrame:
    """One row, ``starts``: the first run of each shard, no shard being larger than the best cut needs.

    ``runs`` has the columns ``run`` (from 0) and ``size``.  A run too large for
    an even share has a shard of its own, and the others share the rest; with
    at least as many runs as shards, none is empty.
    """
    listed = runs.agg(
        F.sort_array(F.collect_list(F.struct(F.col("run").cast("int").alias("run"), F.col("size")))).alias("runs"),
        # An even share plus the largest run always suffices.
        (F.ceil(F.coalesce(F.sum("size"), F.lit(0)) / shards) + F.coalesce(F.max("size"), F.lit(0))).cast("bigint").alias("enough"),
    )
    bounds = F.struct(F.lit(0).cast("bigint").alias("low"), F.col("enough").alias("high"))
    steps = F.sequence(F.lit(1), F.length(F.bin("enough")))

    def halve(range_: Column, _: Column) -> Column:
        middle = F.floor((range_["low"] + range_["high"]) / 2).cast("bigint")
        enough = F.size(_fill(F.col("runs"), middle)) <= shards
        lower = F.struct(range_["low"].alias("low"), middle.alias("high"))
        upper = F.struct(F.least(middle + 1, range_["high"]).alias("low"), range_["high"].alias("high"))
        return F.when(enough, lower).otherwise(upper)

    # As lambdas' arguments the capacity and the ends are found once, not for each run.
    capacity = F.array(F.aggregate(steps, bounds, halve)["high"])
    filled = F.transform(capacity, lambda c: F.transform(F.array(_fill(F.reverse("runs"), c)), lambda ends: _fill_evenly(F.col("runs"), shards, c, ends))[0])[0]
    return listed.select(filled.alias("starts"))


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (bytes), ``text_crc32``, ``shard`` from 0 and ``slot``, its place there.

    Equal texts share a shard, a null text counting as empty; slots of a shard
    run from 0 without gaps.  Rows that repeat an id are documents of their
    own.  With fewer groups of equal texts than shards, some shards stay empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    measured = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + DOCUMENT_BYTES).cast("bigint").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(content), 64 - RUN_BITS).cast("int").alias("run"),
        ),
        "document-sizes",
    )
    starts = shard_starts(measured.groupBy("run").agg(F.sum("size").alias("size")), shards)
    by_run = F.size(F.filter("starts", lambda start: start <= F.col("run"))) - 1
    placed = measured.withColumn("starts", starts.scalar()).withColumn("shard", by_run).withColumn("slice", F.pmod(F.xxhash64("doc_id", "run"), F.lit(SLICES)).cast("int"))
    placed = stored(placed.drop("run", "starts"), "document-shards")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = placed.groupBy("shard", "slice").agg(F.count("*").alias("rows")).select("shard", "slice", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32"))
    # At most shards x SLICES rows are broadcast.
    numbered = placed.withColumn("within", within).join(F.broadcast(slices), ["shard", "slice"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
