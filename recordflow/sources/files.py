"""Raw drop files in a folder, as the line table the drop load consumes.

Each delivered ``.csv`` file becomes rows ``(file_name, line_no, line, arrived_at)``: the
bytes of every line without its ``\\n`` (any ``\\r`` stays, the loader strips one), 1-based
line numbers and the file's modification time as its arrival.  Only the names matching
``pattern`` are listed (not recursive), so unrelated files never reach the load.

Large files are read by many tasks, each a range of bytes.  A line's number is its place in
its range plus the lines of all ranges before, which are counted first.  On a stream each
arriving file is read whole, by one task.  A file without a byte has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.runtime import materialise

DEFAULT_PATTERN = "*.csv"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _lines(files: DataFrame) -> DataFrame:
    text = F.decode(F.col("content"), "ISO-8859-1")
    parts = F.split(text, "\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    parts = F.when(F.size(parts) > 1, F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1))
                   .otherwise(parts)).otherwise(parts)
    rows = files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
                        F.posexplode(parts).alias("pos", "text"))
    return rows.select("file_name",
                       (F.col("pos") + 1).cast("bigint").alias("line_no"),
                       F.encode(F.col("text"), "ISO-8859-1").alias("line"), "arrived_at")


def drop_lines_from_files(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """All lines of the files in ``folder``; they are written once, so that each keeps its range."""
    text = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    found = materialise(text.select(
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))").alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line")))
    ranges = found.groupBy("file_name", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = materialise(ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    return found.join(ranges, ["file_name", "start"]).select("file_name", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"), "line", "arrived_at")


def drop_lines_stream(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN,
                      max_files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _lines(reader.load(folder))
