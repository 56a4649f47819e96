"""Export file parsing: a hand-computed golden file, dirty layouts, and a brute-force parser.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sanpulse import schema
from sanpulse.operators import rollups
from sanpulse.plans import ingest_jobs, store_jobs
from sanpulse.session import ship_package
from sanpulse.sources import exports
from sanpulse.sources.tables import read_table

GOLDEN = (
    "Port_Response.csv\n"
    "Serial number : 70001(TEST)\n"
    "From : 2024/03/05 09:57\n"
    "To   : 2024/03/05 10:02\n"
    "sampling rate : 1\n"
    "\n"
    '"No.","time","P1-A","B1.P2(X)"\n'
    '"1","2024/03/05 09:58",9,-3\n'
    '"2","2024/03/05 09:59",100,-3\n'
    '"3","2024/03/05 10:00",40,120\n'
    '"4","2024/03/05 10:01",40,-3\n'
    '"5","2024/03/05 10:02",21,-3\n'
)

# Dirty layout: CRLF, a serial without model and with blanks, a long first row,
# a short last row, a second header that renames columns, a junk cell and an
# hour that does not exist.
DIRTY = (
    "Port_IOPS.csv\r\n"
    "Serial number :  70002 \r\n"
    "From : 2024/03/05 09:57\r\n"
    "To   : 2024/03/05 10:02\r\n"
    "sampling rate : 1\r\n"
    "\r\n"
    '"No.","time","A","B"\r\n'
    '"1","2024/03/05 09:58",1,2,99\r\n'
    '"2","2024/03/05 24:00",3,4\r\n'
    '"No.","time","C","D"\r\n'
    '"3","2024/03/05 10:00",12a,6\r\n'
    '"4","2024/03/05 10:01",7\r\n'
)

NO_ROWS = (
    "Port_KBPS.csv\nSerial number : 123456789012345678901(BIG)\nFrom : 2024/03/05 09:57\n"
    'To   : 2024/03/05 10:02\nsampling rate : 1\n\n"No.","time","A"\n'
)

NAMES = ["Port_Response.csv", "Port_IOPS.csv", "Port_KBPS.csv"]


def _files(spark, rows):
    data = [(p, dt.datetime(2024, 3, 5, 10, 5, i), len(c), c) for i, (p, c) in enumerate(rows)]
    return spark.createDataFrame(data, schema.EXPORT_FILES)


def _samples(spark, rows, names=NAMES):
    parsed = ingest_jobs.parsed_rows(_files(spark, rows), names)
    return ingest_jobs.samples_of_rows(parsed)


def test_golden_file_samples_and_hourly_rollups(spark):
    samples = _samples(spark, [("exports/70001/pull_1/Port_dat/Port_Response.csv", GOLDEN)])
    got = samples.collect()
    assert len(got) == 10
    assert {r.serial for r in got} == {"00000000000000070001"}
    valued = samples.filter(F.col("value").isNotNull())
    hourly = {(r.component, r.bucket.hour): r for r in rollups.rollup(valued, "hour").collect()}
    p1_09, p1_10 = hourly[("P1-A", 9)], hourly[("P1-A", 10)]
    assert (p1_09.n, p1_09.avg, p1_09.peak, p1_09.peak_ts.minute) == (2, Decimal("54.50"), Decimal("100"), 59)
    assert (p1_10.n, p1_10.avg, p1_10.peak, p1_10.peak_ts.minute) == (3, Decimal("33.67"), Decimal("40"), 1)
    b_09, b_10 = hourly[("B1.P2(X)", 9)], hourly[("B1.P2(X)", 10)]
    assert (b_09.avg, b_09.peak, b_09.peak_ts.minute) == (Decimal("-3.00"), Decimal("-3"), 59)
    assert (b_10.avg, b_10.peak, b_10.peak_ts.minute) == (Decimal("38.00"), Decimal("120"), 0)
    masked = {(r.component, r.bucket.hour): r for r in rollups.rollup(rollups.without_sentinels(valued, (-3,)), "hour").collect()}
    assert ("B1.P2(X)", 9) not in masked
    assert (masked[("B1.P2(X)", 10)].n, masked[("B1.P2(X)", 10)].avg) == (1, Decimal("120.00"))
    ten = {(r.component, r.bucket.minute): r for r in rollups.rollup(valued, "10min").collect()}
    assert ten[("P1-A", 50)].avg == Decimal("54.50") and ten[("P1-A", 0)].avg == Decimal("33.67")


def test_golden_file_daily_rows(spark):
    valued = _samples(spark, [("exports/70001/pull_1/Port_dat/Port_Response.csv", GOLDEN)]).filter(F.col("component") == "P1-A")
    kept = rollups.daily_from_hourly(rollups.rollup(valued, "hour")).collect()[0]
    assert abs(kept.avg - 44.085) < 1e-12 and kept.peak == Decimal("100") and kept.peak_ts.strftime("%H:%M") == "10:01"
    exact = rollups.daily_exact(valued).collect()[0]
    assert exact.avg == Decimal("42.00") and exact.peak_ts.strftime("%H:%M") == "09:59"


def test_dirty_layouts(spark):
    rows = [
        ("exports/70002/pull_2/Port_dat/Port_IOPS.csv", DIRTY),
        ("exports/70003/pull_3/Port_dat/Port_KBPS.csv", NO_ROWS),
        ("exports/70002/pull_2/Port_dat/Port_IOPS_Detail.csv", GOLDEN),
        ("exports/70002/pull_2/export.log", "not an export"),
    ]
    got = sorted((r.component, r.ts.strftime("%H:%M"), r.value) for r in _samples(spark, rows).collect())
    assert got == [
        ("A", "09:58", Decimal("1")),
        ("B", "09:58", Decimal("2")),
        ("C", "10:00", None),
        ("C", "10:01", Decimal("7")),
        ("D", "10:00", Decimal("6")),
        ("D", "10:01", None),
    ]
    serials = {r.serial for r in _samples(spark, rows).collect()}
    assert serials == {"00000000000000070002"}
    quarantined = exports.bad_time_rows(ingest_jobs.parsed_rows(_files(spark, rows), NAMES)).collect()
    assert [(q.time_text, q.reason) for q in quarantined] == [("2024/03/05 24:00", "unparsable_time")]


def test_manifest_of_long_serial_and_no_rows(spark):
    files = _files(spark, [("exports/x/pull/Port_dat/Port_KBPS.csv", NO_ROWS), ("exports/x/pull/Port_dat/Port_IOPS.csv", DIRTY)])
    got = {r.metric: r for r in exports.manifest(files).collect()}
    assert got["Port_KBPS"].serial == "123456789012345678901" and got["Port_KBPS"].model == "BIG"
    assert got["Port_KBPS"].data_rows == 0 and got["Port_KBPS"].group_dir == "Port_dat"
    assert got["Port_IOPS"].model is None and got["Port_IOPS"].data_rows == 4 and got["Port_IOPS"].sampling_minutes == 1


def test_unlisted_names_read_only_without_a_list(spark):
    rows = [("exports/a/p/Port_dat/Port_IOPS_Detail.csv", GOLDEN), ("exports/a/p/export.log", GOLDEN)]
    assert _samples(spark, rows).count() == 0
    assert _samples(spark, rows, names=None).count() == 10


# ------------------------------------------------------------------ brute force


_NUMERAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _parse_by_hand(path, content):
    """The line rules written out in plain Python, one file at a time."""
    lines = re.split(r"\r?\n", content)
    serial = lines[1].rsplit(":", 1)[-1].split("(", 1)[0].strip()
    serial = serial.rjust(20, "0") if len(serial) < 20 else serial
    metric = path.rsplit("/", 1)[-1][: -len(".csv")]
    header, out = None, []
    for line in lines:
        if "," not in line or '"' not in line:
            continue
        cells = [c.strip() for c in line.replace('"', "").split(",")]
        if "No." in line:
            header = cells
            continue
        if header is None:
            continue
        try:
            ts = dt.datetime.strptime(cells[1], "%Y/%m/%d %H:%M") if len(cells) > 1 else None
        except ValueError:
            ts = None
        if ts is None:
            continue
        for j in range(2, len(header)):
            cell = cells[j] if j < len(cells) else None
            value = Decimal(cell).quantize(Decimal("0.0001")) if cell is not None and _NUMERAL.fullmatch(cell) else None
            out.append((serial, metric, header[j], ts, value))
    return out


def test_ingest_matches_brute_force_parser(spark, tables):
    files = read_table(spark, tables, "export_files")
    names = set(r.file_name for r in read_table(spark, tables, "monitor_list").filter("monitored").collect())
    expected = []
    for r in files.collect():
        if r.path.endswith(".csv") and r.path.rsplit("/", 1)[-1] in names:
            expected.extend(_parse_by_hand(r.path, r.content))
    samples = ingest_jobs.samples_of_rows(ingest_jobs.parsed_rows(files, sorted(names)))
    got = [(r.serial, r.metric, r.component, r.ts, r.value) for r in samples.collect()]
    def key(t):
        return tuple(str(x) for x in t)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_seq_grows_with_modification_time_then_path(spark, tables):
    files = read_table(spark, tables, "export_files")
    parsed = ingest_jobs.parsed_rows(files, None).select("path", "modification_time", "seq").distinct().collect()
    by_seq = [(r.modification_time, r.path) for r in sorted(parsed, key=lambda r: r.seq)]
    assert by_seq == sorted(by_seq)


def _long_export(rows: int, columns: int) -> str:
    """A made-up long export: many rows, many columns, and a second header half way down."""
    names = [f"CL{c}-A" for c in range(columns)]
    lines = ["Port_IOPS.csv", "Serial number : 70009(LONG)", "From : 2024/03/05 00:00", "To   : 2024/03/06 00:00", "sampling rate : 1", ""]
    start = dt.datetime(2024, 3, 5)
    for r in range(rows):
        if r in (0, rows // 2):
            lines.append(",".join(f'"{h}"' for h in ["No.", "time"] + [f"{n}{'' if r == 0 else 'x'}" for n in names]))
        t = (start + dt.timedelta(minutes=r + 1)).strftime("%Y/%m/%d %H:%M")
        lines.append(",".join([f'"{r + 1}"', f'"{t}"'] + [f'"{(r * 7 + c) % 997}"' for c in range(columns)]))
    return "\n".join(lines) + "\n"


def test_long_file_matches_brute_force_parser(spark):
    content = _long_export(600, 40)
    path = "exports/l/p/Port_dat/Port_IOPS.csv"
    samples = _samples(spark, [(path, content)])
    got = [(r.serial, r.metric, r.component, r.ts, r.value) for r in samples.collect()]
    expected = _parse_by_hand(path, content)
    assert len(expected) == 600 * 40

    def key(t):
        return tuple(str(x) for x in t)

    assert sorted(got, key=key) == sorted(expected, key=key)
    facts = exports.manifest(_files(spark, [(path, content)])).first()
    assert facts.data_rows == 600 and facts.model == "LONG"


def _data_rows_by_hand(content):
    seen, n = False, 0
    for line in re.split(r"\r?\n", content):
        if "," not in line or '"' not in line:
            continue
        if "No." in line:
            seen = True
        elif seen:
            n += 1
    return n


def test_manifest_row_counts_match_a_hand_count(spark, data_root):
    for folder in ("sf0.001", "odd"):
        files = read_table(spark, str(data_root / folder), "export_files")
        expected = {r.path: _data_rows_by_hand(r.content) for r in files.collect() if r.path.endswith(".csv")}
        got = {r.path: r.data_rows for r in exports.manifest(files).collect()}
        assert got == expected


def _zip(entries):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def test_rollups_of_files_and_archives_count_overlaps_once(spark, scratch):
    """The later delivery of a cell counts, even when it is junk; loading a file twice changes nothing."""
    ship_package(spark)
    later = GOLDEN.replace(",9,-3", ",19,-3").replace(",21,-3", ",n/a,-3")
    path = "exports/70001/pull_1/Port_dat/Port_Response.csv"
    files = _files(spark, [(path, GOLDEN), ("exports/70002/pull_2/Port_dat/Port_IOPS.csv", DIRTY)])
    when = dt.datetime(2024, 3, 5, 11)
    blobs = [("a.zip", when, _zip([("Port_dat/Port_Response.csv", later)])), ("b.zip", when, b"no archive")]
    archives = spark.createDataFrame([(p, t, len(b), b) for p, t, b in blobs], schema.TABLES["export_archives"])
    out = {}
    for run, given in (("once", files), ("twice", files.unionByName(files))):
        paths = ingest_jobs.load_exports_to_rollups(given, archives, NAMES, f"{scratch}/{run}")
        rows = spark.read.parquet(paths["rollups"]).filter("metric = 'Port_Response' and component = 'P1-A'").collect()
        out[run] = {(r.grain, r.bucket.strftime("%H:%M")): (r.n, r.avg, r.peak, r.peak_ts.strftime("%H:%M")) for r in rows}
    assert out["once"] == out["twice"] == {
        ("10min", "09:50"): (2, 59.5, Decimal("100"), "09:59"),
        ("10min", "10:00"): (2, 40.0, Decimal("40"), "10:01"),
        ("hour", "09:00"): (2, 59.5, Decimal("100"), "09:59"),
        ("hour", "10:00"): (2, 40.0, Decimal("40"), "10:01"),
        ("day", "00:00"): (4, 49.75, Decimal("100"), "10:01"),
    }
    assert [r.path for r in spark.read.parquet(paths["bad_archives"]).collect()] == ["b.zip"]
    assert {r.time_text for r in spark.read.parquet(paths["bad_rows"]).collect()} == {"2024/03/05 24:00"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_samples_behind_rollups_match_brute_force(spark, data_root, scratch, folder):
    """Files and archives parsed one by one in order of arrival, each overwriting what came before."""
    ship_package(spark)
    files, archives, listed = (read_table(spark, str(data_root / folder), name) for name in ("export_files", "export_archives", "monitor_list"))
    names = sorted({r.file_name for r in listed.filter("monitored").collect()})
    arrivals = [(r.modification_time, r.path, "", r.path, r.content) for r in files.collect()]
    for r in archives.collect():
        try:
            with zipfile.ZipFile(io.BytesIO(r.content)) as archive:
                wanted = [e for e in archive.namelist() if e.rsplit("/", 1)[-1] in names]
                arrivals += [(r.modification_time, r.path, e, e, archive.read(e).decode()) for e in wanted]
        except zipfile.BadZipFile:
            continue
    expected = {}
    for *_, name, content in sorted(arrivals):
        if name.endswith(".csv") and name.rsplit("/", 1)[-1] in names:
            expected.update({cell[:-1]: cell[-1] for cell in _parse_by_hand(name, content)})
    paths = ingest_jobs.load_exports_to_rollups(files, archives, names, scratch)
    got = [((r.serial, r.metric, r.component, r.ts), r.value) for r in spark.read.parquet(paths["samples"]).collect()]
    assert len(got) == len(expected) and dict(got) == expected


def test_latest_value_follows_file_then_line_then_cell(spark):
    """Made-up rows with the largest file numbers and line numbers there can be."""
    big = 2**63 - 1
    rows = [(big - 1, 2**31 - 1, ["n", "t", "7", "8"]), (big, 3, ["n", "t", "1", "2"]), (big, 4, ["n", "t", "5", "junk"]), (big, 2, ["n", "t", "9", "9"])]
    parsed = spark.createDataFrame(rows, "seq bigint, line_no int, cells array<string>").selectExpr(
        "*", "array('No.', 'time', 'A', if(line_no = 4, 'A', 'B')) AS header", "'s' AS serial", "'m' AS metric", "timestamp'2024-03-05 10:00:00' AS ts"
    )
    got = {r.component: r.value for r in ingest_jobs.latest_values(parsed).collect()}
    assert got == {"A": None, "B": Decimal("2")}


def test_last_cell_of_a_repeated_time_is_loaded(spark, scratch):
    """A file that repeats a time and a component keeps the later line and cell in the snapshot store."""
    content = GOLDEN.replace('"5","2024/03/05 10:02"', '"5","2024/03/05 10:01"')
    _files(spark, [("exports/a/p/Port_dat/Port_Response.csv", content)]).write.parquet(f"{scratch}/export_files.parquet")
    listed = spark.createDataFrame([("Port_Response.csv", "PR", True)], schema.TABLES["monitor_list"])
    listed.write.parquet(f"{scratch}/monitor_list.parquet")
    rows = {r.ts.strftime("%H:%M"): r.cells for r in store_jobs.snapshot_rows(spark, scratch).collect()}
    assert {c.component: c.value for c in rows["10:01"]} == {"P1-A": Decimal("21"), "B1.P2(X)": Decimal("-3")}
