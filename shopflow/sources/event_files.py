"""Event files.

The shop delivers headerless nine-column CSV files.  Three readers exist:

* ``plain_lines`` and ``number_lines`` give the lines of files on storage with their
  file and line number; they are parsed like stored event lines.
* ``read_event_csv`` uses Spark's CSV reader with the declared schema and
  a corrupt-record column, for files on storage.
* ``read_event_lines`` reads stored event lines ``(file_name, line_no,
  line)``; ``shopflow.operators.parsing`` turns them into typed events
  with the exact line rules, keeping file and line number for the
  quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopflow.constants import EVENT_TIME_FORMAT
from shopflow.operators.joins import broadcast_up_to
from shopflow.schemas import EVENT_LINE_SCHEMA, EVENT_SCHEMA
from shopflow.session import run_folder

# Pieces of files whose line counts are sent to every task: about 100 MB.
BROADCAST_PIECES = 1_000_000


def plain_lines(spark: SparkSession, path: str, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of plain text files, with the file and the piece of it that each was read from.

    Only a line feed ends a line.  ``number_lines`` takes these rows, or a micro-batch of them.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # the name comes with % codes, in which a plus sign stands for itself
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return reader.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``plain_lines`` as ``file_name, line_no, line``, numbered from 1 in each file.

    Spark reads large files in pieces, of which each task knows just its own.  The lines are
    stored with their place in the piece; the counts of the pieces before it in the file
    then give a line's number, without sorting any lines.
    """
    spark = lines.sparkSession
    stored = f"{run_folder(spark, 'plain-lines')}/lines"
    lines.withColumn("place", F.monotonically_increasing_id()).write.parquet(stored)
    placed = spark.read.parquet(stored)
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.groupBy("file", "piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    starts = counted.select("file", "piece", (F.coalesce(F.sum("lines").over(earlier), F.lit(0))
                                              - F.col("first")).alias("start"))
    return placed.join(broadcast_up_to(starts, BROADCAST_PIECES), ["file", "piece"]).select(
        "file_name", (F.col("start") + F.col("place") + 1).alias("line_no"), "line")


def read_event_csv(spark: SparkSession, path: str, header: bool = False,
                   streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV event files with the declared schema; blank fields are null.

    Lines that do not fit the schema keep their text in ``_corrupt_record``.
    Times carry their zone (``UTC``), so the session time zone does not matter.
    """
    schema = StructType(EVENT_SCHEMA.fields + [StructField("_corrupt_record", StringType())])
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.schema(schema)
            .option("header", header)
            .option("timestampFormat", EVENT_TIME_FORMAT)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .csv(path)
            .withColumn("file_name", F.col("_metadata.file_name")))


def read_event_lines(spark: SparkSession, path: str, streaming: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored event lines, as a batch or as a stream of delivered files."""
    if streaming:
        reader = spark.readStream.schema(EVENT_LINE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.parquet(path)
