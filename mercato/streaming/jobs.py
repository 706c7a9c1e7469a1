"""Structured Streaming jobs over landing folders.

Every job keeps its progress in a checkpoint location, so a stopped job restarts
where it left off: the file source records which files were read, stateful
operators keep their state there, and sinks are either exactly-once file sinks or
idempotent keyed upserts run in ``foreachBatch``.

``drain`` runs a job with ``availableNow``: it processes every file present when it
starts, in bounded micro-batches, then stops.  ``start`` runs the same job
continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mercato.functions.columns import (clean_status, days_between, exact_sum, order_date,
                                       parse_timestamp)
from mercato.plans.silver import join_payments, payments_per_order
from mercato.sources.snapshots import read_snapshot
from mercato.streaming.sinks import read_keyed, upsert

MAX_FILES_PER_TRIGGER = 64
# Days on which orders were bought, as seen so far, by month and micro-batch.
SEEN_SCHEMA = "order_id string, order_date date, _month string, _epoch long"


def drain(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start(writer: DataStreamWriter, every: str = "1 minute") -> StreamingQuery:
    """Run continuously with one micro-batch per interval."""
    return writer.trigger(processingTime=every).start()


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                fmt: str = "parquet", **options) -> DataFrame:
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
            .option("maxFileAge", "36500d")  # a file is never too old to be read
           .options(**options).load(folder))


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


# -- bronze append --------------------------------------------------------------------

def bronze_append(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                  columns) -> DataStreamWriter:
    """Headered CSV files landing in ``landing`` appended to a bronze table, each
    file exactly once, values as text, with ``source_file`` and the micro-batch's
    ``ingestion_timestamp``.  A file whose header names other columns, or in another order,
    stops the stream."""
    rows = (file_stream(spark, landing, text_schema(columns), "csv", header=True,
                        escape='"', mode="FAILFAST", enforceSchema=False)
            .withColumns({"source_file": F.url_decode(F.replace(
                              F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))),
                          "ingestion_timestamp": F.current_timestamp().cast("timestamp_ntz")}))
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", bronze_path).option("checkpointLocation", checkpoint))


def bronze_file_counts(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.parquet(bronze_path).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"))


# -- de-duplicated items ----------------------------------------------------------------

def dedup_rows(spark: SparkSession, landing: str, schema: T.StructType, out_path: str,
               checkpoint: str) -> DataStreamWriter:
    """Append only the first occurrence of each distinct row, however far apart its
    copies arrive (the set of seen rows is kept as streaming state)."""
    rows = file_stream(spark, landing, schema).dropDuplicates(schema.fieldNames())
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", out_path).option("checkpointLocation", checkpoint))


# -- status counts ----------------------------------------------------------------------

def order_status_counts(spark: SparkSession, landing: str, schema: T.StructType,
                        out_path: str, checkpoint: str) -> DataStreamWriter:
    """Running count of distinct orders per cleaned status; repeated rows count once."""
    pairs = (file_stream(spark, landing, schema).where(F.col("order_id").isNotNull())
             .select(clean_status("order_status").alias("status"), "order_id")
             .dropDuplicates(["status", "order_id"]))
    counts = pairs.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))

    def write(batch: DataFrame, _epoch: int) -> None:
        upsert(batch.sparkSession, batch, out_path, ["status"])
    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


# -- payment totals ---------------------------------------------------------------------

def payment_totals(spark: SparkSession, landing: str, schema: T.StructType, out_path: str,
                   checkpoint: str) -> DataStreamWriter:
    """Each order's payment total, kept current by keyed upserts."""
    totals = (file_stream(spark, landing, schema).where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.coalesce(exact_sum(F.coalesce(F.col("payment_value"), F.lit(0.0))),
                              F.lit(0.0)).alias("total_order_value")))

    def write(batch: DataFrame, _epoch: int) -> None:
        upsert(batch.sparkSession, batch, out_path, ["order_id"])
    return (totals.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


# -- seller hourly revenue --------------------------------------------------------------

def seller_hourly_revenue(spark: SparkSession, landing: str, schema: T.StructType,
                          orders: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Item revenue per seller and purchase hour from a stream of item rows joined to
    the orders' earliest valid purchase time.  No watermark: late rows still count."""
    purchases = (orders.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.min(parse_timestamp("order_purchase_timestamp")).alias("purchase"))
                 .where(F.col("purchase").isNotNull()))
    value = F.coalesce(F.col("price"), F.lit(0.0)) + F.coalesce(F.col("freight_value"), F.lit(0.0))
    hourly = (file_stream(spark, landing, schema).join(purchases, "order_id")
              .groupBy(F.date_trunc("hour", F.col("purchase")).cast("timestamp_ntz")
                       .alias("window_start"), "seller_id")
              .agg(F.count(F.lit(1)).alias("items"), exact_sum(value).alias("revenue")))

    def write(batch: DataFrame, _epoch: int) -> None:
        upsert(batch.sparkSession, batch, out_path, ["window_start", "seller_id"])
    return (hourly.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


# -- late delivery alerts ---------------------------------------------------------------

def late_delivery_alerts(spark: SparkSession, landing: str, schema: T.StructType,
                         out_path: str, checkpoint: str) -> DataStreamWriter:
    """One alert per order delivered after its estimate, kept at the earliest such
    (delivered, estimated) pair seen; replays and repeats leave one row per order."""
    late = (file_stream(spark, landing, schema).where(F.col("order_id").isNotNull())
            .select("order_id",
                    parse_timestamp("order_delivered_customer_date").alias("delivered_at"),
                    parse_timestamp("order_estimated_delivery_date").alias("estimated_at"))
            .where(F.col("delivered_at") > F.col("estimated_at")))

    def earliest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("order_id")
                .agg(F.min(F.struct("delivered_at", "estimated_at")).alias("_e"))
                .select("order_id", F.col("_e.delivered_at").alias("delivered_at"),
                        F.col("_e.estimated_at").alias("estimated_at"),
                        days_between("_e.estimated_at", "_e.delivered_at").alias("days_late")))

    def write(batch: DataFrame, _epoch: int) -> None:
        upsert(batch.sparkSession, earliest(batch), out_path, ["order_id"],
               combine=lambda old, new: earliest(
                   old.select("order_id", "delivered_at", "estimated_at")
                   .unionByName(new.select("order_id", "delivered_at", "estimated_at"))))
    return (late.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


# -- daily revenue ----------------------------------------------------------------------

def revenue_daily_stream(spark: SparkSession, landing: str, schema: T.StructType,
                         payments: DataFrame, seen_path: str, out_path: str,
                         checkpoint: str) -> DataStreamWriter:
    """Daily payment revenue while order rows stream in and payments stand still.  Each
    micro-batch stores the order days it brings by purchase month (replacing its own partitions,
    so a replay stores them once), then recomputes the purchase days it touches, reading only
    their months, and upserts those days."""
    totals = payments_per_order(payments)

    def write(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        day = order_date(parse_timestamp("order_purchase_timestamp"))
        bought = (batch.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
                  .select(F.col("order_id").cast("string").alias("order_id"), day.alias("order_date"))
                  .where(F.col("order_date").isNotNull()).distinct())
        (bought.withColumns({"_month": F.date_format("order_date", "yyyy-MM"), "_epoch": F.lit(epoch)})
         .repartition("_month", "order_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_month", "_epoch").parquet(seen_path))
        seen = session.read.schema(SEEN_SCHEMA).parquet(seen_path)
        # At most one row for each day of the calendar.
        days = seen.where(F.col("_epoch") == epoch).select("_month", "order_date").distinct()
        in_days = (seen.join(F.broadcast(days), ["_month", "order_date"], "left_semi")
                   .select("order_id", "order_date").distinct())
        revenue = (join_payments(in_days, totals).groupBy("order_date")
                   .agg(exact_sum("total_order_value").alias("revenue")))
        upsert(session, revenue, out_path, ["order_date"])
    return (file_stream(spark, landing, schema).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A job's output table."""
    return spark.read.parquet(path) if read_snapshot(spark, path) is None else read_keyed(spark, path)


def job_paths(root: str, name: str) -> tuple[str, str]:
    """(output path, checkpoint path) of a job under ``root``."""
    return os.path.join(root, name), os.path.join(root, "_checkpoints", name)
