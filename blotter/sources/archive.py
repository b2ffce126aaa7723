"""Conversion between CSV files and an archive table of ``(file_id, line_no, line_text)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    monotonically_increasing_id,
    substring_index,
    when,
    xxhash64,
)

from blotter.plans.joins import lookup_join
from blotter.plans.workspace import checkpointed
from blotter.sources.exports import LINES_PER_FILE

# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_NUMBERS_PER_TASK = 2**33


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as archive rows plus ``source_file``, hashed as ``file_id``.

    Large files remain split across tasks. The first pass counts the lines in each split, which
    gives the second pass the split's starting line number.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("at"),
        col("value").alias("line_text"),
    )
    split_keys = ["source_file", "split"]
    splits = lines.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("at").alias("last_at")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    offsets = splits.select(*split_keys, (last_line_no - col("last_at")).alias("shift"))
    return lookup_join(lines, checkpointed(offsets), split_keys).select(
        xxhash64("source_file").alias("file_id"),
        (col("at") + col("shift")).alias("line_no"),
        "line_text",
        "source_file",
    )


def write_combined_exports(lines: DataFrame, folder: str) -> str:
    """Write the lines to a new folder without a shuffle, one file with a header per task.

    All exports must have the same header. A line's source file is not preserved, so an export
    of any size is spread across as many files as there are tasks reading it.
    """
    is_header = col("line_no") == 1
    header = lines.filter(is_header).select("line_text").first()
    is_first_in_partition = monotonically_increasing_id() % _ROW_NUMBERS_PER_TASK == 0
    text = concat_ws(
        "\n",
        when(is_first_in_partition, header.line_text if header else ""),
        when(~is_header, col("line_text")),
    )
    lines.select(text).write.option("maxRecordsPerFile", 0).text(folder)
    return folder


def restore_exports(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> str:
    """Reconstruct each original export file in a new folder, under ``file_id=<id>``.

    Exports longer than ``lines_per_file`` are split into chunks that each repeat the header, so
    a large export is not written by a single task.
    """
    line_no = col("line_no")
    body = lines.filter(line_no > 1).withColumn(
        "piece", floor((line_no - 2) / lines_per_file)
    )
    headers = body.select("file_id", "piece").distinct()
    headers = headers.join(lines.filter(line_no == 1), "file_id", "right").fillna(
        0, ["piece"]
    )
    (
        headers.unionByName(body)
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
        .select("file_id", "piece", "line_text")
        .write.partitionBy("file_id", "piece")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder


def restored_file_id(path: Column) -> Column:
    """Extract the ``file_id`` partition value from a file path, or null if it is absent."""
    path_suffix = substring_index(path, "/file_id=", -1)
    file_id = substring_index(path_suffix, "/", 1).try_cast("long")
    return when(path.contains("/file_id="), file_id)
