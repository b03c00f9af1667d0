"""Streaming ingestion of delivered end-of-day CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.ingest import classify_lines, FIELD_NAMES
from tickwise.sources.lines import number_lines, text_lines
from tickwise.sources.sinks import write_epoch


def read_landed_lines(spark: SparkSession, landing: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed text files, those in subfolders too, as a stream of (path, block, line) rows.

    Files are read as splittable text; lines are numbered per micro-batch
    (a landed file always falls whole into one micro-batch) by
    ``tickwise.sources.lines.number_lines``.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option(
        "recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_lines(reader.load(landing))


def start_price_line_ingest(spark: SparkSession, landing: str, valid_sink: str,
                            quarantine_sink: str, checkpoint: str, prefix: str | None = None,
                            available_now: bool = True, processing_time: str = "10 seconds",
                            max_files_per_trigger: int | None = None):
    """Validate landed files into a typed table and a quarantine table.

    The file source records processed files in the checkpoint, so a file
    is processed once across restarts; each micro-batch is written as its
    own epoch folder in both sinks, so a replayed batch replaces its own
    output instead of adding to it.  Several streams may share the sinks.
    """
    lines = read_landed_lines(spark, landing, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int):
        c = classify_lines(number_lines(batch, prefix)).persist()
        write_epoch(c.where(F.col("reason").isNull()).select("file", "line_no", *FIELD_NAMES),
                    valid_sink, epoch_id, checkpoint)
        write_epoch(c.where(F.col("reason").isNotNull())
                    .select("file", "line_no", "reason", "line"), quarantine_sink, epoch_id, checkpoint)
        c.unpersist()

    w = (lines.writeStream.queryName("price_line_ingest")
         .option("checkpointLocation", checkpoint).foreachBatch(handle))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
