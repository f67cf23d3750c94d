"""Structured Streaming versions of the ingest, cleaning, audit, histogram,
snapshot and pricing jobs.

Each job reads a table as a file stream, keeps its progress in a checkpoint
under the session's shared folder and runs with ``availableNow``: it
processes everything that has arrived and stops, and a later run resumes
from the checkpoint with no lost or repeated output. Row rules are the batch
ones, applied row by row, so late rows are handled like any other and
nothing waits for a watermark.

Sinks are exactly-once and write-once: appends go to the file sink (whose
log records committed files), and ``foreachBatch`` outputs go to fresh
folders made visible by a per-batch commit marker, so a replayed batch that
already committed is skipped and a half-written attempt is never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from vinoscope.functions.columns import any_missing
from vinoscope.operators.cleaning import clean_listings
from vinoscope.operators.commits import BatchOutputs
from vinoscope.operators.snapshot import SnapshotStore
from vinoscope.plans.pricing import PriceModel, fit_price_model
from vinoscope.schemas import (
    CLEANED_COLUMNS,
    CSV_LINE_SCHEMA,
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    PRICE_CAP,
    RATING_COUNT_CAP,
    UNPRICED_SCHEMA,
)
from vinoscope.session import new_output_dir, table_path
from vinoscope.sources import csv_lines

# Width of the streaming price bins in euros, and the number of bins below the cap.
PRICE_BIN_WIDTH = 10
PRICE_BINS = 100


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a parquet table stored as a folder or as one file.

    A single file is streamed by watching its folder with a file-name filter.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent()))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_writer(out: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing each batch's outputs once, committed by marker."""
    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = BatchOutputs(batch.sparkSession, out)
        if not outputs.committed(batch_id):
            outputs.write(batch_id, build(batch))
    return write


def _read_batches(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """All committed batches of one output."""
    paths = BatchOutputs(spark, out).paths(name)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _read_latest(spark: SparkSession, out: str, name: str, schema: T.StructType | str) -> DataFrame:
    """The output of the last committed batch (for results rewritten whole each trigger)."""
    path = BatchOutputs(spark, out).latest(name)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# -- listings -------------------------------------------------------------------

def listing_cleaning_stream(source: DataFrame) -> DataFrame:
    """The standard cleaning applied row by row to a listing stream."""
    return clean_listings(source)


def cleaning_outcomes(source: DataFrame) -> DataFrame:
    """Tag each listing row with the first cleaning rule it fails, or ``kept``."""
    kept = [c for c in CLEANED_COLUMNS if c in source.columns]
    count_ok = F.col("wine_rating_count") < F.lit(RATING_COUNT_CAP)
    price_ok = F.col("wine_price") < F.lit(PRICE_CAP)
    outcome = (F.when(~F.coalesce(count_ok, F.lit(False)), F.lit("count_cap"))
               .when(~F.coalesce(price_ok, F.lit(False)), F.lit("price_cap"))
               .when(any_missing(source, kept), F.lit("incomplete"))
               .otherwise(F.lit("kept")))
    return source.withColumn("outcome", outcome)


def stream_listing_cleaning(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean listing rows as they load, appending to the cleaned listing table."""
    out = out or new_output_dir(spark, "stream_cleaning")
    source = table_stream(spark, table_path(root, "wine_listings"), LISTING_SCHEMA)
    writer = listing_cleaning_stream(source).writeStream.format("parquet").option("path", f"{out}/cleaned")
    run_until_caught_up(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/cleaned")


def stream_cleaning_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running counts of each cleaning outcome per weekly source file.

    The counts are streaming state kept in the checkpoint; each trigger
    writes the complete (small: one row per source file) table.
    """
    out = out or new_output_dir(spark, "stream_audit")
    source = table_stream(spark, table_path(root, "wine_listings"), LISTING_SCHEMA)
    tagged = cleaning_outcomes(source)
    counts = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("outcome") == "count_cap").alias("rows_fail_count_cap"),
        F.count_if(F.col("outcome") == "price_cap").alias("rows_fail_price_cap"),
        F.count_if(F.col("outcome") == "incomplete").alias("rows_incomplete"),
        F.count_if(F.col("outcome") == "kept").alias("rows_kept"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _batch_writer(f"{out}/results", lambda batch: {"audit": batch}))
    run_until_caught_up(writer, f"{out}/_checkpoint")
    schema = ("source_file string, rows_loaded bigint, rows_fail_count_cap bigint, "
              "rows_fail_price_cap bigint, rows_incomplete bigint, rows_kept bigint")
    return _read_latest(spark, f"{out}/results", "audit", schema)


def stream_price_histogram(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned-row counts in fixed 10-euro price bins, kept current as rows load."""
    out = out or new_output_dir(spark, "stream_histogram")
    source = table_stream(spark, table_path(root, "wine_listings"), LISTING_SCHEMA)
    binned = (listing_cleaning_stream(source)
              .groupBy(F.floor(F.col("wine_price") / F.lit(PRICE_BIN_WIDTH)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))

    writer = binned.writeStream.outputMode("complete").foreachBatch(
        _batch_writer(f"{out}/results", lambda batch: {"bins": batch}))
    run_until_caught_up(writer, f"{out}/_checkpoint")
    counts = _read_latest(spark, f"{out}/results", "bins", "bin int, n bigint")
    bins = spark.range(PRICE_BINS).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(counts, "bin", "left")
            .select("bin", (F.col("bin") * F.lit(float(PRICE_BIN_WIDTH))).alias("lo_edge"),
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))
            .orderBy("bin"))


def stream_latest_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert each loaded batch into the listing snapshot, newest scrape winning.

    A late row carrying an older scrape changes nothing; no row is dropped
    for being late. Batches already committed to the snapshot are skipped on
    replay.
    """
    out = out or new_output_dir(spark, "stream_snapshot")
    source = table_stream(spark, table_path(root, "wine_listings"), LISTING_SCHEMA).select(*LISTING_COLUMNS)
    store = SnapshotStore(spark, f"{out}/snapshot", source.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"batch-{batch_id}")

    run_until_caught_up(source.writeStream.foreachBatch(upsert), f"{out}/_checkpoint")
    return SnapshotStore(spark, f"{out}/snapshot", source.schema).current()


# -- CSV export lines --------------------------------------------------------------

_TYPED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, t) for c, t in csv_lines.CSV_TYPES.items()])
_REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("n_fields", T.IntegerType())])


def stream_csv_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate export lines as files arrive; append listings and quarantine rejects."""
    out = out or new_output_dir(spark, "stream_csv_ingest")
    source = table_stream(spark, table_path(root, "listing_csv_lines"), CSV_LINE_SCHEMA)

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        classified = csv_lines.classify(batch)
        return {"listings": csv_lines.typed_rows(classified), "rejected": csv_lines.rejected_rows(classified)}

    run_until_caught_up(source.writeStream.foreachBatch(_batch_writer(out, build)), f"{out}/_checkpoint")
    return _read_batches(spark, out, "listings", _TYPED_SCHEMA)


# -- pricing requests ---------------------------------------------------------------

def stream_request_pricing(spark: SparkSession, root: str, out: str | None = None,
                           model: PriceModel | None = None) -> DataFrame:
    """Price submitted wines as they arrive with a model fitted beforehand.

    The model and its vocabulary stay fixed while the stream runs; requests
    it cannot price are listed with the first failing column.
    """
    out = out or new_output_dir(spark, "stream_pricing")
    model = model or fit_price_model(spark, root)
    source = table_stream(spark, table_path(root, "unpriced_wines"), UNPRICED_SCHEMA)

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        classified = model.classify(batch)
        return {"prices": model.score(batch),
                "unscorable": classified.where(F.col("failing_column").isNotNull())
                .select("request_id", "failing_column")}

    run_until_caught_up(source.writeStream.foreachBatch(_batch_writer(out, build)), f"{out}/_checkpoint")
    return _read_batches(spark, out, "prices",
                         T.StructType([T.StructField("request_id", T.LongType()),
                                       T.StructField("prediction", T.DoubleType())]))
