"""ZIP archives of whole export pulls, expanded on the executors.

Spark has no ZIP reader, so each archive's bytes are opened with Python's
`zipfile` inside `mapInPandas`: one Arrow batch of archives in, their
entries out. Only the names in `names` (CSV entries of monitored metrics)
are decompressed, and the decompressed text goes back to Spark in bounded
chunks. An archive that does not open, or one of whose wanted
entries cannot be read, yields no entries and one quarantine row instead.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

ENTRY_SCHEMA = StructType(
    [
        StructField("archive_path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("entry", StringType()),
        StructField("content", StringType()),
        StructField("error", StringType()),
    ]
)


# Decompressed text is handed back to Spark in chunks of about this many
# characters, so a batch of large archives never sits in memory all at once.
OUTPUT_CHUNK_CHARS = 32 * 1024 * 1024


def _entries_of(path: str, mtime, blob: bytes, names: frozenset | None):
    """(entry, text) pairs of one archive in entry-name order, or an error text."""
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as archive:
            out = []
            for info in sorted(archive.infolist(), key=lambda i: i.filename):
                entry = info.filename
                if info.is_dir() or not entry.endswith(".csv"):
                    continue
                if names is not None and entry.rsplit("/", 1)[-1] not in names:
                    continue
                out.append((entry, archive.read(info).decode("utf-8", errors="replace")))
            return out, None
    except Exception as exc:  # a truncated or corrupt archive
        return [], f"{type(exc).__name__}: {exc}"


def expand_archives(archives: DataFrame, names: list[str] | None) -> DataFrame:
    """One row per wanted CSV entry, or one row with `error` set per unreadable archive."""
    wanted = frozenset(names) if names is not None else None

    columns = [f.name for f in ENTRY_SCHEMA.fields]

    def expand(batches):
        rows, held = [], 0
        for batch in batches:
            for path, mtime, blob in zip(batch["path"], batch["modification_time"], batch["content"]):
                entries, error = _entries_of(path, mtime, bytes(blob) if blob is not None else b"", wanted)
                if error is not None:
                    rows.append((path, mtime, None, None, error))
                    continue
                for entry, text in entries:
                    rows.append((path, mtime, entry, text, None))
                    held += len(text)
                if held >= OUTPUT_CHUNK_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return archives.select("path", "modification_time", "content").mapInPandas(expand, ENTRY_SCHEMA)


def entry_files(entries: DataFrame) -> DataFrame:
    """Readable entries shaped like export file rows: path, modification_time, content, file_name.

    Other columns (such as an arrival `seq`) pass through.
    """
    return entries.filter(F.col("error").isNull()).withColumns(
        {
            "path": F.concat_ws("!/", "archive_path", "entry"),
            "file_name": F.substring_index(F.col("entry"), "/", -1),
        }
    ).drop("error")


def unreadable(entries: DataFrame) -> DataFrame:
    """The archives that could not be read, with the reason."""
    return entries.filter(F.col("error").isNotNull()).select(
        F.col("archive_path").alias("path"), "modification_time", F.col("error").alias("reason")
    )


def read_archive_tree(spark, root: str) -> DataFrame:
    """ZIP archives found at any depth under `root`: path, modification_time, length, content (bytes)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.zip")
        .load(root)
    )
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
