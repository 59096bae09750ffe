"""Delivered-file parsing against a plain Python reading of the same rules."""

import os

import pytest
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.sources import feeds

STANDARD_HEADER = list(S.HEADER_TO_COLUMN)


def plain_split(line, d):
    """Split one line by the field rules; None when malformed."""
    if line.endswith("\r"):
        line = line[:-1]
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            if j == n:
                return out
            if line[j] != d:
                return None
            i = j + 1
        else:
            j = line.find(d, i)
            if j < 0:
                out.append(line[i:] or None)
                return out
            out.append(line[i:j] or None)
            i = j + 1
            if i == n:
                out.append(None)
                return out


def plain_ingest(files, lines):
    """Records and rejected lines of delivered files, line by line in Python."""
    info = {f["file_id"]: f for f in files}
    positions, records, rejected = {}, [], []
    for ln in sorted(lines, key=lambda r: (r["file_id"], r["line_no"])):
        f = info[ln["file_id"]]
        text = ln["line"][:-1] if ln["line"].endswith("\r") else ln["line"]
        if f["has_header"] and ln["line_no"] == 1:
            hdr = plain_split(ln["line"], f["delimiter"]) or []
            positions[f["file_id"]] = [hdr.index(h) if h in hdr else -1 for h in STANDARD_HEADER]
            continue
        if text == "":
            continue
        fields = plain_split(ln["line"], f["delimiter"])
        if fields is None or len(fields) != 12:
            rejected.append((ln["file_id"], ln["line_no"], ln["line"]))
            continue
        pos = positions.get(f["file_id"], list(range(12))) if f["has_header"] else list(range(12))
        records.append((ln["file_id"], ln["line_no"], *[fields[p] if p >= 0 else None for p in pos]))
    return sorted(records, key=repr), sorted(rejected)


def _made_up_feed(spark):
    # Made-up deliveries exercising quoting, carriage returns, junk and a reordered header.
    order = STANDARD_HEADER[::-1]
    rec = ["AAA 0001", "ALFA", "2017-01-10T10:00:00Z", "NA", "Cancelado", "MOTIVO", "SBXX", "Brasil", "SCYY",
           "Chile", "-33.5", "-70.5"]
    files = [
        (1, "voos_a.csv", "2020-01-01 00:00:00", ",", True, 5),
        (2, "voos_b.csv", "2020-01-02 00:00:00", ";", True, None),
        (3, "voos_c.tsv", "2020-01-03 00:00:00", "\t", False, 3),
        (4, "voos_a.csv", "2020-01-04 00:00:00", ",", True, 5),
    ]
    lines = [
        (1, 1, ",".join(STANDARD_HEADER)),
        (1, 2, ",".join(rec)),
        (1, 3, ",".join(rec[:5] + ['"COM, VIRGULA E ""ASPAS"""'] + rec[6:]) + "\r"),
        (1, 4, ""),
        (1, 5, "#"),
        (1, 6, ",".join(rec[:5] + ['"ABERTA'] + rec[6:])),
        (1, 7, ",".join(rec[:5] + ['"FECHADA"X'] + rec[6:])),
        (1, 8, "," + ",".join(rec[1:])),
        (1, 9, ",".join(rec[:11]) + ',"-70.5"\r\r'),  # one carriage return is removed; the other is text after a quote
        (2, 1, ";".join(order)),
        (2, 2, ";".join(rec[::-1])),
        (2, 3, ";;;;;;;;;;;"),
        (2, 4, ";".join(rec[:11])),
        (2, 5, ";".join(rec + ["EXTRA"])),
        (2, 6, "\r"),
        (3, 1, "\t".join(STANDARD_HEADER)),
        (3, 2, "\t".join(rec)),
        (3, 3, "\t".join(rec[:2] + ['"TAB\tDENTRO"'] + rec[3:])),
        (4, 1, ",".join(STANDARD_HEADER)),
        (4, 2, ",".join(rec)),
    ]
    files_df = spark.createDataFrame(
        files, "file_id bigint, file_name string, delivered_at string, delimiter string, has_header boolean, declared_rows int"
    ).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    return files_df, lines_df


def _records(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_made_up_feed_matches_plain_python(spark):
    files, lines = _made_up_feed(spark)
    exp_records, exp_rejected = plain_ingest([r.asDict() for r in files.collect()], [r.asDict() for r in lines.collect()])
    assert _records(feeds.ingest_feed_files(files, lines)) == exp_records
    assert sorted(tuple(r) for r in feeds.quarantine_malformed_lines(files, lines).collect()) == exp_rejected
    recs = {(r[0], r[1]): r for r in exp_records}
    assert recs[(1, 3)][7] == 'COM, VIRGULA E "ASPAS"'
    assert recs[(2, 2)][2:] == recs[(1, 2)][2:]  # reordered header maps by name
    assert all(v is None for v in recs[(2, 3)][2:])


def test_lines_are_accounted_for_once(spark):
    files, lines = _made_up_feed(spark)
    classified = feeds.classify_lines(files, lines)
    kinds = {r["kind"]: r["count"] for r in classified.groupBy("kind").count().collect()}
    assert kinds["data"] == feeds.ingest_feed_files(files, lines).count()
    assert kinds["malformed"] == feeds.quarantine_malformed_lines(files, lines).count()
    assert sum(kinds.values()) == lines.count()


def test_reconciliation_and_duplicates(spark):
    files, lines = _made_up_feed(spark)
    rec = {r["file_id"]: r for r in feeds.feed_file_reconciliation(files, lines).collect()}
    assert (rec[1]["data_lines"], rec[1]["accepted"], rec[1]["rejected"], rec[1]["verdict"]) == (8, 3, 4, "mismatch")
    assert rec[2]["verdict"] == "missing"
    assert (rec[3]["data_lines"], rec[3]["verdict"]) == (3, "match")
    dup = feeds.duplicate_deliveries(files, lines).collect()
    assert [(r["file_name"], r["deliveries"], r["first_file_id"], r["last_file_id"], r["identical"]) for r in dup] == [
        ("voos_a.csv", 2, 1, 4, False)
    ]


def test_headerless_tab_files_read_header_as_data(spark):
    files, lines = _made_up_feed(spark)
    out = feeds.ingest_headerless(files, lines)
    got = {r["line_no"]: r for r in out.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["_c0"] == "Voos"
    assert got[3]["_c2"] == "TAB\tDENTRO"


def test_delivered_tables_match_plain_python(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(os.path.join(tables, "feed_files.parquet"))
    lines = spark.read.parquet(os.path.join(tables, "feed_lines.parquet"))
    exp_records, exp_rejected = plain_ingest([r.asDict() for r in files.collect()], [r.asDict() for r in lines.collect()])
    assert _records(feeds.ingest_feed_files(files, lines)) == exp_records
    assert sorted(tuple(r) for r in feeds.quarantine_malformed_lines(files, lines).collect()) == exp_rejected


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_delivered_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    files = spark.read.parquet(os.path.join(tables, "feed_files.parquet"))
    lines = spark.read.parquet(os.path.join(tables, "feed_lines.parquet"))
    exp_records, exp_rejected = plain_ingest([r.asDict() for r in files.collect()], [r.asDict() for r in lines.collect()])
    assert _records(feeds.ingest_feed_files(files, lines)) == exp_records


def _random_line(rng, d):
    """A made-up line: 10 to 14 fields, some quoted, some broken on purpose."""
    alphabet = ["a", "B", "ç", " ", d, '"', ",", ";", "\t", "1", "-", "."]
    fields = []
    for _ in range(rng.randint(10, 14)):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
        kind = rng.random()
        if kind < 0.35:
            fields.append('"' + text.replace('"', '""') + '"')
        elif kind < 0.40:
            fields.append('"' + text)  # quote left open
        elif kind < 0.45:
            fields.append('"' + text.replace('"', '""') + '"x')  # text after the closing quote
        else:
            fields.append(text.replace(d, "").lstrip('"'))
    line = d.join(fields)
    return line + ("\r" if rng.random() < 0.2 else "")


def test_random_lines_match_plain_python(spark):
    import random

    rng = random.Random(7)
    files, lines = [], []
    for file_id, d in enumerate([",", ";", "\t"] * 3, start=1):
        files.append((file_id, f"f{file_id}.csv", "2020-01-01 00:00:00", d, False, None))
        lines += [(file_id, n, _random_line(rng, d)) for n in range(1, 60)]
    files_df = spark.createDataFrame(
        files, "file_id bigint, file_name string, delivered_at string, delimiter string, has_header boolean, declared_rows int"
    ).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    exp_records, exp_rejected = plain_ingest([r.asDict() for r in files_df.collect()], [r.asDict() for r in lines_df.collect()])
    assert _records(feeds.ingest_feed_files(files_df, lines_df)) == exp_records
    assert sorted(tuple(r) for r in feeds.quarantine_malformed_lines(files_df, lines_df).collect()) == exp_rejected
    assert len(exp_records) > 20 and len(exp_rejected) > 20


def test_any_single_character_delimits(spark):
    from flightdeck.sources.feeds import ingest_feed_files

    # Made-up deliveries: the same record under several delimiters, with a quoted field that holds the delimiter.
    files, lines = [], []
    for k, d in enumerate([",", "|", "^", "]", "\\", "x", "-"]):
        files.append((k, f"f{k}", d, False))
        lines.append((k, 1, d.join([f'"a{d}""b"', *map(str, range(1, 10)), "", "9"])))
        lines.append((k, 2, d.join(['"open', *map(str, range(11))])))
    files = spark.createDataFrame(files, "file_id long, file_name string, delimiter string, has_header boolean")
    lines = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    got = {r[0]: tuple(r)[1:] for r in ingest_feed_files(files, lines).collect()}
    for k, d in enumerate([",", "|", "^", "]", "\\", "x", "-"]):
        assert got[k] == (1, f'a{d}"b', *map(str, range(1, 10)), None, "9")
