"""Landing feeds: raw lines, the file manifest, and positional field splitting.

A landing file arrives as rows of ``(source_file, line_no, line)``. The
manifest (``feed_files``) names the fleet and the load batch of every file.
Fields are split on every tab with empty fields kept; nothing is trimmed,
unquoted or inferred, so the text stays exactly as delivered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rotorlog.schemas import EVENT_FIELDS, HEADER_MARK, SERIES_FIELDS


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def manifest_for(manifest: DataFrame, feed: str) -> DataFrame:
    """The manifest rows of one feed, with the columns loads need."""
    return (manifest.filter(F.col("feed") == feed)
            .select("source_file", "fleet_id", "load_id", "arrived_at"))


def with_manifest(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach fleet_id, load_id and arrived_at of each line's landing file.

    The manifest has one row per file. Lines of a file that it doesn't list are
    left out; loads don't accept such files.
    """
    return lines.join(manifest, "source_file", "inner")


def lines_of_feed(lines: DataFrame, manifest: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed with fleet_id, load_id and arrived_at; those of unlisted files come along without them."""
    files = manifest.select("source_file", "feed", "fleet_id", "load_id", "arrived_at")
    joined = lines.join(files, "source_file", "left")
    return joined.filter(F.coalesce(F.col("feed") == feed, F.lit(True))).drop("feed")


def text_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Lines of all text files below ``folder``, in the columns of a table of lines.

    ``reader`` is ``spark.read`` or ``spark.readStream``. A line ends at a line feed, a
    carriage return or both. ``source_file`` is the file's path below ``folder``.
    Large files are read in parts, so lines have no number.
    """
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    # Spark gives paths with percent signs for special characters; a plus sign stands for itself.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(file_path, F.instr(file_path, path) + len(path), F.length(file_path))
    return (reader.option("recursiveFileLookup", "true").text(folder)
            .select(below.alias("source_file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")))


def split_fields(line: Column | str) -> Column:
    """Split on every tab, keeping empty fields (a blank line gives one empty field)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, "\t", -1)


def is_header(fields: Column) -> Column:
    """True for a line whose third field is exactly the header mark."""
    return F.coalesce(F.get(fields, 2) == F.lit(HEADER_MARK), F.lit(False))


def parse_lines(lines: DataFrame, field_names: list[str]) -> DataFrame:
    """Split lines into positional text fields.

    Adds ``n_fields``, ``is_header`` and one column per name in ``field_names``
    (null when the line is too short); later fields are ignored. Keeps every
    input column.
    """
    split = lines.select("*", split_fields("line").alias("_fields"))
    f = F.col("_fields")
    cols = [F.size(f).alias("n_fields"), is_header(f).alias("is_header")]
    cols += [F.get(f, i).alias(name) for i, name in enumerate(field_names)]
    return split.select(*[c for c in lines.columns], *cols)


def read_event_feed(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Event feed lines as their 14 text fields, with file, fleet and load.

    Headers and lines with fewer than 14 fields are left out; those short
    lines are reported by the load's rejects instead.
    """
    parsed = parse_lines(with_manifest(lines, manifest_for(manifest, "event")), EVENT_FIELDS)
    good = parsed.filter(~F.col("is_header") & (F.col("n_fields") >= len(EVENT_FIELDS)))
    return good.select("source_file", "line_no", "fleet_id", "load_id", *EVENT_FIELDS)


def read_series_feed(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Series feed lines as their 9 text fields, with file, fleet and load."""
    parsed = parse_lines(with_manifest(lines, manifest_for(manifest, "series")), SERIES_FIELDS)
    good = parsed.filter(~F.col("is_header") & (F.col("n_fields") >= len(SERIES_FIELDS)))
    return good.select("source_file", "line_no", "fleet_id", "load_id", *SERIES_FIELDS)
