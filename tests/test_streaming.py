"""Streams resumed over several runs end with the batch results, without loss or double counting."""

import os
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.operators.versions import latest_version
from flightdeck.plans import jobs, reports
from flightdeck.sources.feeds import ingest_feed_files
from flightdeck.sources.tables import normalize_flights
from flightdeck.streaming import feeds as stream_feeds
from flightdeck.streaming import flights as st
from flightdeck.streaming import sinks
from tests.compare import assert_same_rows


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, one per slice of ``order``."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def sorted_rows(rows):
    return sorted(rows, key=repr)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_reports_resume_over_runs(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "flight_legs.parquet"))
    landing = os.path.join(scratch, "landing")
    _land(raw, landing, 4, F.col("received_at"))
    dirs = {n: st.stream_locations(scratch, n) for n in ("month", "punct", "daily", "dedup", "state")}
    first = sorted(os.listdir(landing))[:2]
    # First run sees half the deliveries, the second run the rest.
    for run in (1, 2):
        glob = "{" + ",".join(first) + "}" if run == 1 else None
        def records():
            r = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True)
            if glob:
                return r.parquet(landing + "/" + glob)
            return r.parquet(landing)
        st.stream_flights_by_month(records(), *dirs["month"])
        st.stream_carrier_punctuality(records(), *dirs["punct"])
        st.stream_daily_departures(records(), *dirs["daily"])
        st.stream_dedup_records(records(), *dirs["dedup"])
        st.stream_upsert_flight_state(records(), *dirs["state"])
    typed = normalize_flights(raw)
    assert _rows(st.flights_by_month_result(spark, dirs["month"][0])) == _rows(reports.flights_by_month(typed))
    assert_same_rows(_rows(st.carrier_punctuality_result(spark, dirs["punct"][0])), _rows(reports.carrier_punctuality(typed)))
    daily = typed.where(F.col("scheduled_dep").isNotNull()).groupBy(F.to_date("scheduled_dep").alias("day")).count()
    got_daily = {r["day"]: r["flights"] for r in st.daily_departures_result(spark, dirs["daily"][0]).collect()}
    assert got_daily == {r["day"]: r["count"] for r in daily.collect()}
    assert sorted_rows(_rows(st.dedup_records_result(spark, dirs["dedup"][0]))) == sorted_rows(_rows(raw.distinct()))
    assert sorted_rows(_rows(st.flight_state_result(spark, dirs["state"][0]))) == sorted_rows(_rows(latest_version(raw)))


def test_upsert_ignores_arrival_order(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "flight_legs.parquet"))
    landing = os.path.join(scratch, "reversed")
    _land(raw, landing, 3, F.col("received_at").desc())  # newest records arrive first
    out, ckpt = st.stream_locations(scratch, "state")
    records = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(landing)
    st.stream_upsert_flight_state(records, out, ckpt)
    got = {(r["flight_no"], r["scheduled_dep"]): r["received_at"] for r in st.flight_state_result(spark, out).collect()}
    exp = {(r["flight_no"], r["scheduled_dep"]): r["received_at"] for r in latest_version(raw).collect()}
    assert got == exp


def _flight(time, status, number="KQZ 0412"):
    return {"flight_no": number, "scheduled_dep": "2016-03-14T09:05:00Z", "status": status, "received_at": time and datetime(2016, 3, time)}


def test_upsert_merges_corrections_undated_and_repeated_records(spark, scratch):
    landing = os.path.join(scratch, "landing")
    batches = [
        [_flight(15, "b"), _flight(15, "b"), _flight(14, "z"), _flight(None, "u", "KQZ 0500"), _flight(20, "n", "KQZ 0600")],
        [_flight(15, "c"), _flight(None, "v", "KQZ 0500"), _flight(None, "o", "KQZ 0600"), _flight(30, "x", None)],
        [_flight(14, "d"), _flight(13, "w", "KQZ 0500"), _flight(19, "m", "KQZ 0600"), _flight(1, "first", "KQZ 0700")],
    ]
    out, ckpt = st.stream_locations(scratch, "state")
    for rows in batches:
        spark.createDataFrame(rows, S.RAW_FLIGHT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        st.stream_upsert_flight_state(st.read_flight_stream(spark, landing), out, ckpt)
    written = sinks.read_all_batches(spark, out, S.RAW_FLIGHT_SCHEMA).select("batch_id", "flight_no", "status")
    assert sorted(_rows(written)) == [
        (0, "KQZ 0412", "b"), (0, "KQZ 0500", "u"), (0, "KQZ 0600", "n"),
        (1, "KQZ 0412", "c"), (1, "KQZ 0500", "v"),
        (2, "KQZ 0500", "w"), (2, "KQZ 0700", "first"),
    ]
    state = st.flight_state_result(spark, out)
    assert sorted(_rows(state.select("flight_no", "status"))) == [("KQZ 0412", "c"), ("KQZ 0500", "w"), ("KQZ 0600", "n"), ("KQZ 0700", "first")]
    # Read top down, the plan sorts records only after they are dealt by flight, not whole input splits before.
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan[plan.index("Exchange") :]


def test_unfinished_batch_attempt_is_ignored(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_legs.parquet"))
    out, ckpt = st.stream_locations(scratch, "month")
    # An attempt that stopped before finishing: rows, but no mark that they are all there.
    stopped = spark.createDataFrame([("01", 5, 5, 5, 0, "0")], "month string, y2015 long, y2016 long, y2017 long, batch_id long, attempt string")
    stopped.write.parquet(os.path.join(out, "rows"))
    records = spark.readStream.schema(raw.schema).option("pathGlobFilter", "flight_legs.parquet").parquet(os.path.join(data_root, "sf0.001"))
    st.stream_flights_by_month(records, out, ckpt)
    assert _rows(st.flights_by_month_result(spark, out)) == _rows(reports.flights_by_month(normalize_flights(raw)))


def test_incremental_feed_ingest_resumes(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    files = spark.read.parquet(os.path.join(tables, "feed_files.parquet"))
    lines = spark.read.parquet(os.path.join(tables, "feed_lines.parquet"))
    landing = os.path.join(scratch, "deliveries")
    _land(files, landing, 4, F.col("delivered_at"))
    out, ckpt = st.stream_locations(scratch, "feed")
    first = sorted(os.listdir(landing))[:2]
    for glob in ("{" + ",".join(first) + "}", None):
        reader = spark.readStream.schema(stream_feeds.FEED_FILES_SCHEMA).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True
        )
        deliveries = reader.parquet(landing + "/" + glob) if glob else reader.parquet(landing)
        stream_feeds.incremental_feed_ingest(deliveries, lambda: lines, out, ckpt)
    got = stream_feeds.ingested_records(spark, out)
    assert got.groupBy("file_id", "line_no").count().where("count > 1").count() == 0
    assert sorted_rows(_rows(got)) == sorted_rows(_rows(ingest_feed_files(files, lines)))


def _append(df, folder, order, parts):
    """Add ``df`` to the folder table as part files that follow ``order``, one written after another."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order))).cache()
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def test_stream_jobs_read_folder_tables_and_resume(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_legs.parquet"))
    middle = raw.selectExpr("percentile(unix_micros(cast(received_at AS timestamp)), 0.5)").first()[0]
    early = F.unix_micros(F.col("received_at").cast("timestamp")) <= middle
    table = os.path.join(scratch, "flight_legs.parquet")
    for new in (raw.where(early), raw.where(~early)):
        _append(new, table, F.col("received_at"), 3)
        so_far = spark.read.parquet(table)
        typed = normalize_flights(so_far)
        assert _rows(jobs.stream_flights_by_month(spark, scratch)) == _rows(reports.flights_by_month(typed))
        assert_same_rows(_rows(jobs.stream_carrier_punctuality(spark, scratch)), _rows(reports.carrier_punctuality(typed)))
        days = typed.where("scheduled_dep IS NOT NULL")
        assert jobs.stream_daily_departures(spark, scratch).agg(F.sum("flights")).first()[0] == days.count()
        assert sorted_rows(_rows(jobs.stream_dedup_records(spark, scratch))) == sorted_rows(_rows(so_far.distinct()))
        assert sorted_rows(_rows(jobs.upsert_flight_state(spark, scratch))) == sorted_rows(_rows(latest_version(so_far)))
    # Records published long after their day are dropped once later files have moved the watermark.
    counted = jobs.stream_watermarked_daily_counts(spark, scratch).agg(F.sum("flights")).first()[0]
    assert 0 < counted < days.count()


def test_feed_lines_that_land_during_the_stream_are_loaded(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(os.path.join(tables, "feed_files.parquet"))
    lines = spark.read.parquet(os.path.join(tables, "feed_lines.parquet"))
    middle = files.selectExpr("percentile_approx(file_id, 0.5)").first()[0]
    for first in (True, False):
        now = F.col("file_id") <= middle if first else F.col("file_id") > middle
        lines.where(now).write.mode("append").parquet(os.path.join(scratch, "feed_lines.parquet"))
        files.where(now).write.mode("append").parquet(os.path.join(scratch, "feed_files.parquet"))
        got = jobs.incremental_feed_ingest(spark, scratch)
    assert sorted_rows(_rows(got)) == sorted_rows(_rows(ingest_feed_files(files, lines)))


def test_repeated_batches_count_once(spark, scratch):
    newest, written = {}, []
    for n in [0, 1, 2, 3, 3, 4, 5, 5, 5, 6]:  # a restarted query repeats its last batch
        rows = [(n % 3, n), (n % 4, n)] if n % 3 != n % 4 else [(n % 3, n)]
        sinks.write_batch_output(spark.createDataFrame(rows, "key int, value int").coalesce(1), scratch, n)
        newest.update(dict(rows))
        written += [(*row, n) for row in rows if (*row, n) not in written]
    schema = spark.createDataFrame([], "key int, value int").schema
    changes = sinks.read_all_batches(spark, scratch, schema)
    assert sorted_rows(_rows(changes)) == sorted_rows(written)
    assert {r.key: r.value for r in sinks.newest_rows(changes, ["key"]).collect()} == newest
    assert sorted(_rows(sinks.read_latest_batch(spark, scratch, schema))) == [(0, 6), (2, 6)]
    assert sinks.read_all_batches(spark, os.path.join(scratch, "none"), schema).count() == 0


def test_stream_jobs_notice_a_rewritten_file(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    stored = {name: pq.read_table(os.path.join(tables, f"{name}.parquet")) for name in ("flight_legs", "feed_files", "feed_lines")}
    for share in (2, 1):  # half the records first
        for name, table in stored.items():
            pq.write_table(table.slice(0, table.num_rows // share if name != "feed_lines" else table.num_rows), os.path.join(scratch, f"{name}.parquet"))
        raw, files, lines = (spark.read.parquet(os.path.join(scratch, f"{name}.parquet")) for name in stored)
        typed = normalize_flights(raw)
        days = typed.where("scheduled_dep IS NOT NULL").count()
        assert _rows(jobs.stream_flights_by_month(spark, scratch)) == _rows(reports.flights_by_month(typed))
        assert_same_rows(_rows(jobs.stream_carrier_punctuality(spark, scratch)), _rows(reports.carrier_punctuality(typed)))
        assert jobs.stream_daily_departures(spark, scratch).agg(F.sum("flights")).first()[0] == days
        assert jobs.stream_watermarked_daily_counts(spark, scratch).agg(F.sum("flights")).first()[0] == days
        assert sorted_rows(_rows(jobs.stream_dedup_records(spark, scratch))) == sorted_rows(_rows(raw.distinct()))
        assert sorted_rows(_rows(jobs.upsert_flight_state(spark, scratch))) == sorted_rows(_rows(latest_version(raw)))
        assert sorted_rows(_rows(jobs.incremental_feed_ingest(spark, scratch))) == sorted_rows(_rows(ingest_feed_files(files, lines)))


@pytest.mark.parametrize("name", ["stream_carrier_punctuality", "stream_flights_by_month", "stream_watermarked_daily_counts", "stream_daily_departures", "stream_dedup_records", "upsert_flight_state"])
def test_tables_of_many_files_make_few_batches(spark, data_root, scratch, name):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_legs.parquet"))
    raw.repartition(10).write.parquet(os.path.join(scratch, "flight_legs.parquet"))
    with mock.patch.object(st, "write_batch_output", wraps=sinks.write_batch_output) as written:
        assert getattr(jobs, name)(spark, scratch).count()
    assert 2 <= len({call.args[2] for call in written.call_args_list}) <= jobs.MAX_BATCHES + 1  # a watermark may add one without records


def test_records_are_told_apart_by_nulls_and_limits_of_texts(spark, scratch):
    # Made-up records that would look alike if their fields were merely joined.
    texts = [("a", "b"), ("ab", None), (None, "ab"), ("ab", ""), ("-", None), (None, "-"), ("1:a", "b"), ("a", "1:b")]
    rows = [(*pair, *[None] * 10, datetime(2016, 1, 1)) for pair in texts]
    for part in (rows[:5], rows[3:], rows):
        spark.createDataFrame(part, S.RAW_FLIGHT_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "flight_legs.parquet"))
    assert sorted_rows(_rows(jobs.stream_dedup_records(spark, scratch))) == sorted_rows(rows)


def _state_parts(checkpoint_dir):
    """Parts of a stream's state that every batch opens and saves."""
    state = os.path.join(checkpoint_dir, "state", "0")
    return [p for p in os.listdir(state) if p.isdigit()] if os.path.exists(state) else []


@pytest.mark.parametrize("job", [st.stream_flights_by_month, st.stream_carrier_punctuality])
def test_counts_by_batch_keep_no_state(spark, data_root, scratch, job):
    out, ckpt = st.stream_locations(scratch, "counts")
    job(st.read_flight_stream(spark, os.path.join(data_root, "sf0.001", "{flight_legs.parquet}")), out, ckpt)
    assert os.path.exists(os.path.join(out, "finished")) and _state_parts(ckpt) == []


def test_daily_departures_keep_no_state_and_add_up(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_legs.parquet"))
    _land(raw, os.path.join(scratch, "landing"), 3, F.col("reason"))  # most days are in every batch
    out, ckpt = st.stream_locations(scratch, "daily")
    st.stream_daily_departures(st.read_flight_stream(spark, os.path.join(scratch, "landing", "*"), max_files_per_trigger=1), out, ckpt)
    assert _state_parts(ckpt) == []
    flights = normalize_flights(raw).where("scheduled_dep IS NOT NULL")
    cancelled, late = "status LIKE '%Cancelado%'", "status <> 'Cancelado' AND actual_dep > scheduled_dep"
    expected = flights.groupBy(F.to_date("scheduled_dep")).agg(F.expr("count(*)"), F.expr(f"count_if({cancelled})"), F.expr(f"count_if({late})"))
    assert sorted_rows(_rows(st.daily_departures_result(spark, out))) == sorted_rows(_rows(expected))


def test_watermarked_counts_keep_little_state(spark, data_root, scratch):
    out, ckpt = st.stream_locations(scratch, "watermarked")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    st.stream_watermarked_daily_counts(st.read_flight_stream(spark, os.path.join(data_root, "sf0.001", "{flight_legs.parquet}")), out, ckpt)
    assert 1 <= len(_state_parts(ckpt)) <= st.STATE_PARTS
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
