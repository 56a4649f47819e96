"""String column expressions: serials, paths and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sanpulse.functions import times

SERIAL_WIDTH = 20


def pad_serial(serial: Column, width: int = SERIAL_WIDTH) -> Column:
    """Left-pad with zeros to `width`; a longer serial stays whole (lpad alone would cut it)."""
    return F.when(F.length(serial) < width, F.lpad(serial, width, "0")).otherwise(serial)


def serial_from_line(line: Column) -> Column:
    """The serial on a 'Serial number : <serial>(<model>)' line: after the last colon, cut at '(', trimmed."""
    after_colon = F.substring_index(line, ":", -1)
    return F.trim(F.substring_index(after_colon, "(", 1))


def model_from_line(line: Column) -> Column:
    """The model between '(' and ')' on the serial line, NULL when absent."""
    found = F.regexp_extract(line, r"\(([^)]*)\)", 1)
    return F.when(line.rlike(r"\([^)]*\)"), found)


def strip_leading_zeros(serial: Column) -> Column:
    """A serial without its leading zeros; '0' if nothing is left."""
    stripped = F.regexp_replace(serial, r"^0+", "")
    return F.when(serial.isNull(), None).when(stripped == "", F.lit("0")).otherwise(stripped)


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """The name of the folder holding a file."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def stem(file_name: Column) -> Column:
    """A file name up to its last '.' (the whole name when it has none)."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def metric_of_csv(file_name: Column) -> Column:
    """The metric named by an export file: its name without '.csv'."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def is_sfp(metric: Column) -> Column:
    """Optical power metrics, whose peak is their minimum (case-sensitive 'SFP')."""
    return metric.contains("SFP")


def series_key(serial: Column, metric: Column, component: Column) -> Column:
    """'<serial>.<metric>.<component>' as used by the per-series store."""
    return F.concat_ws(".", serial, metric, component)


def snap_key(ts: Column, serial: Column, metric: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss::<serial>::<metric>' as used by the snapshot store."""
    return F.concat_ws("::", F.date_format(ts, times.STORE_TIME_FORMAT), serial, metric)


def mdb_key(serial: Column, metric: Column) -> Column:
    """'<serial>::<metric>' as stored in rollup records."""
    return F.concat_ws("::", serial, metric)


def split_series_key(key: Column) -> tuple[Column, Column, Column]:
    """Split '<serial>.<metric>.<component>' at the first two dots; later dots stay in the component."""
    parts = F.split(key, r"\.", 3)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def split_snap_key(key: Column) -> tuple[Column, Column, Column]:
    """Split 'time::serial::metric[::unit]' into its time text, serial and metric."""
    parts = F.split(key, "::")
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
