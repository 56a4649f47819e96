"""Export files: the device's CSV exports, one metric of one device per file.

Layout of a file:

    line 1   the file name
    line 2   Serial number : <serial>(<model>)
    line 3   From : yyyy/MM/dd HH:mm      (one interval before the first row)
    line 4   To   : yyyy/MM/dd HH:mm      (the last row's time)
    line 5   sampling rate : <minutes>
    line 6   blank
    then     "No.","time","<component>",...     a header
    then     "<n>","yyyy/MM/dd HH:mm",<value>,...   data rows

Each file arrives whole in one row (`path`, `modification_time`, `content`),
so parsing is a single narrow stage: collect each file's header lines,
explode the lines, give each data line the nearest header above it, zip the
header's component names with the row's cells, and explode again. No
Python, no shuffle, and linear in the size of each file.

Line rules: a line counts when it holds a comma and a double quote; such a
line holding `No.` is a header and applies to the data rows below it until
the next header. Quotes are removed, cells are split at commas and trimmed.
A row's second cell is its time; each further header column gives one cell,
NULL when the row is short; extra cells are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanpulse.functions import strings, times
from sanpulse.functions.numbers import parse_value
from sanpulse.sources.tables import bounded_broadcast

HEADER_MARK = "No."


def _is_table_line(line: Column) -> Column:
    return line.contains(",") & line.contains('"')


def _cells(line: Column) -> Column:
    return F.transform(F.split(F.translate(line, '"', ""), ","), lambda c: F.trim(c))


def _lines(content: Column) -> Column:
    return F.split(content, r"\r?\n")


def file_facts(files: DataFrame, file_name: Column | None = None) -> DataFrame:
    """Add the per-file facts: file_name, metric, the serial line and both serial forms."""
    name = file_name if file_name is not None else strings.base_name(F.col("path"))
    lines = _lines(F.col("content"))
    serial_line = F.get(lines, 1)
    plain = strings.serial_from_line(serial_line)
    return files.withColumns(
        {
            "file_name": name,
            "metric": strings.metric_of_csv(name),
            "serial_plain": plain,
            "serial": strings.pad_serial(plain),
        }
    )


def _header_lines(lines: Column) -> Column:
    """The header lines of a file as (pos, text) structs in line order.

    Only lambda variables are referenced inside the lambdas, so the split
    lines are evaluated once per file, not once per line.
    """
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("pos"), line.alias("text")))
    return F.filter(numbered, lambda p: _is_table_line(p["text"]) & p["text"].contains(HEADER_MARK))


def data_rows(files: DataFrame) -> DataFrame:
    """One row per data line with its cells and the cells of the nearest header above.

    Adds `line_no` (0-based), `cells`, `header`, `time_text` and `ts`
    (NULL when the row time does not parse). Lines before any header give
    nothing. The lines are exploded once; each line row carries its file's
    facts and the file's (few) header lines, never the whole file text, so
    the work is linear in the file's size.
    """
    facts = [c for c in files.columns if c != "content"]
    with_headers = files.withColumn("_headers", _header_lines(_lines(F.col("content"))))
    lines = with_headers.select(*facts, "_headers", F.posexplode(_lines(F.col("content"))).alias("line_no", "_line"))
    data = lines.filter(_is_table_line(F.col("_line")) & ~F.col("_line").contains(HEADER_MARK))
    above = F.filter(F.col("_headers"), lambda h: h["pos"] < F.col("line_no"))
    header_text = F.get(above, F.size(above) - 1)["text"]
    return (
        data.withColumn("_header_text", header_text)
        .filter(F.col("_header_text").isNotNull())
        .withColumn("cells", _cells(F.col("_line")))
        .withColumn("header", _cells(F.col("_header_text")))
        .withColumn("time_text", F.get(F.col("cells"), 1))
        .withColumn("ts", times.parse_time(F.col("time_text"), times.EXPORT_TIME_FORMAT))
        .drop("_headers", "_line", "_header_text")
    )


def cells(rows: DataFrame) -> DataFrame:
    """One row per data cell: `component` from the header, `cell` the trimmed text or NULL, `cell_no` its place in the line."""
    pairs = F.filter(
        F.transform(
            F.col("header"),
            lambda h, j: F.struct(j.alias("cell_no"), h.alias("component"), F.get(F.col("cells"), j).alias("cell")),
        ),
        lambda p: p["cell_no"] >= 2,
    )
    return rows.select("*", F.inline(pairs)).drop("cells", "header")


def typed_cells(rows: DataFrame) -> DataFrame:
    """Cells of rows with a valid time, with `value` as decimal(18,4) or NULL."""
    return cells(rows.filter(F.col("ts").isNotNull())).withColumn("value", parse_value(F.col("cell")))


def bad_time_rows(rows: DataFrame) -> DataFrame:
    """Data rows whose time does not parse, for the quarantine."""
    return rows.filter(F.col("ts").isNull()).select(
        "path",
        "line_no",
        F.col("time_text"),
        F.concat_ws(",", F.col("cells")).alias("row_text"),
        F.lit("unparsable_time").alias("reason"),
    )


def select_files(files: DataFrame, names: list[str] | DataFrame | None, file_name: Column | None = None) -> DataFrame:
    """CSV files whose base name is one of `names` exactly; every CSV file when names is None.

    `names` is a list, or a DataFrame with a `file_name` column for long
    lists (then a semi-join, broadcast when its size allows).
    """
    name = file_name if file_name is not None else strings.base_name(F.col("path"))
    csv = files.filter(F.col("path").endswith(".csv"))
    if names is None:
        return csv
    if isinstance(names, DataFrame):
        wanted = bounded_broadcast(names.select(F.col("file_name").alias("_wanted")).distinct(), staged=True)
        return csv.join(wanted, name == wanted["_wanted"], "left_semi")
    return csv.filter(name.isin(list(names)))


def _data_rows_after_first_header(lines: Column) -> Column:
    """How many data lines follow the file's first header: one left-to-right fold over the lines."""
    start = F.struct(F.lit(False).alias("seen"), F.lit(0).cast("bigint").alias("n"))

    def step(acc: Column, line: Column) -> Column:
        table = _is_table_line(line)
        header = table & line.contains(HEADER_MARK)
        counted = acc["seen"] & table & ~line.contains(HEADER_MARK)
        return F.struct((acc["seen"] | header).alias("seen"), (acc["n"] + counted.cast("bigint")).alias("n"))

    return F.aggregate(lines, start, step)["n"]


def manifest(files: DataFrame) -> DataFrame:
    """One row per CSV file with the facts of its preamble and its number of data rows."""
    lines = _lines(F.col("content"))
    serial_line = F.get(lines, 1)
    plain = strings.serial_from_line(serial_line)

    def after(prefix_pattern: str) -> Column:
        matched = F.filter(lines, lambda l: l.rlike(prefix_pattern))
        return F.trim(F.regexp_replace(F.get(matched, 0), prefix_pattern, ""))

    name = strings.base_name(F.col("path"))
    return select_files(files, None).select(
        "path",
        strings.pad_serial(plain).alias("serial"),
        strings.model_from_line(serial_line).alias("model"),
        strings.metric_of_csv(name).alias("metric"),
        strings.parent_dir(F.col("path")).alias("group_dir"),
        times.parse_time(after(r"^From\s*:"), times.EXPORT_TIME_FORMAT).alias("from_ts"),
        times.parse_time(after(r"^To\s*:"), times.EXPORT_TIME_FORMAT).alias("to_ts"),
        after(r"^sampling rate\s*:").try_cast("int").alias("sampling_minutes"),
        _data_rows_after_first_header(lines).alias("data_rows"),
    )


def with_arrival_seq(files: DataFrame, order: list[str]) -> DataFrame:
    """Add `seq`, growing with the given columns (e.g. modification_time, then path).

    Only the order columns are sorted and numbered. The numbers are then
    joined back, so file contents stay where they were read unless there are
    too many files to broadcast their numbers.
    """
    keys = files.select(*(F.col(c).alias(f"_{c}") for c in order)).distinct()
    sort = [f"_{c}" for c in order]
    numbered = keys.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("seq", F.monotonically_increasing_id())
    numbers = bounded_broadcast(numbered, staged=True)
    same = [files[c].eqNullSafe(numbers[f"_{c}"]) for c in order]
    return files.join(numbers, same).drop(*sort)


def normalize_serials(files: DataFrame) -> DataFrame:
    """Each file's serial in its raw, plain and padded form, for files with a serial line."""
    serial_line = F.get(_lines(F.col("content")), 1)
    raw = F.substring_index(serial_line, ":", -1)
    plain = F.trim(F.substring_index(raw, "(", 1))
    return files.filter(serial_line.startswith("Serial number")).select(
        "path", raw.alias("raw"), plain.alias("plain"), strings.pad_serial(plain).alias("padded")
    )


def read_export_tree(spark, root: str, csv_only: bool = True) -> DataFrame:
    """Export files found at any depth under `root`, one row per file: path, modification_time, length, content.

    `wholetext` is passed to the reader itself (as an option set through
    `.option` it would be ignored and the files read line by line), and the
    glob filter skips non-CSV files at listing time.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if csv_only:
        reader = reader.option("pathGlobFilter", "*.csv")
    text = reader.text(root, wholetext=True)
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )
