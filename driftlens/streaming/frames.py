"""Monitor a stream of frame rows in received order.

Micro-batches are hours of ``received_at`` (UTC): ``batch_id`` is the number
of whole hours from an origin (2025-06-01 00:00 UTC by default) to the hour's
start.  The hourly profile is an event-time aggregation with a watermark, so
it is exact however files fall into micro-batches and its state stays bounded;
every trigger rewrites the hours it updated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from driftlens import FEATURES
from driftlens.functions.columns import is_finite

ORIGIN = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def hour_index(ts: Column, origin: dt.datetime = ORIGIN) -> Column:
    """Whole hours from ``origin`` to the hour holding ``ts`` (negative before it)."""
    micros = F.unix_micros(ts) - F.lit(int(origin.timestamp() * 1_000_000))
    return F.floor(micros / F.lit(3_600_000_000)).cast("long")


def frame_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int = 168) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", True).parquet(folder))


def start_hourly_profile(stream: DataFrame, output: str, checkpoint: str, rules: DataFrame | None = None,
                         alerts_output: str | None = None, features=FEATURES, origin: dt.datetime = ORIGIN,
                         trigger: dict | None = None) -> StreamingQuery:
    """Hourly row counts and finite-value means; with ``rules``, also rule alerts per hour.

    Profile rows ``(batch_id, feature, n_rows, mean, alert)`` go to ``output``
    (alert: the noise_level mean above 4000); rule hits
    ``(batch_id, rule_id, feature, mean, threshold)`` go to ``alerts_output``.
    Late rows correct their hour at any time: the state is one row per hour, so no
    watermark has to bound it.  ``trigger`` holds the arguments of Spark's trigger; by
    default the backlog is read and the stream stops.
    """
    sums = []
    for f in features:
        sums += [F.sum(F.when(is_finite(f), F.col(f))).alias(f"_s_{f}"),
                 F.count(F.when(is_finite(f), F.lit(1))).alias(f"_c_{f}")]
    hourly = (stream.groupBy(F.window("received_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_rows"), *sums))
    rule_rows = None
    if rules is not None:
        rule_rows = rules.where(F.col("enabled")).select("rule_id", "feature", "op", "threshold").cache()

    def write(batch: DataFrame, epoch: int) -> None:
        prof = batch.select(
            hour_index(F.col("w.start"), origin).alias("batch_id"), F.col("n_rows").cast("long"),
            F.explode(F.array(*[
                F.struct(F.lit(f).alias("feature"),
                         F.try_divide(F.col(f"_s_{f}"), F.col(f"_c_{f}")).alias("mean")) for f in features
            ])).alias("e"),
        ).select("batch_id", "e.feature", "n_rows", "e.mean")
        prof = prof.withColumn("alert", F.coalesce((F.col("feature") == "noise_level") & (F.col("mean") > 4000.0),
                                                   F.lit(False)))
        prof = prof.cache()
        (prof.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output))
        if rule_rows is not None and alerts_output is not None:
            # An hour without hits gets one empty row, which replaces the hits it had before.
            hits = prof.select("batch_id").distinct().join(threshold_hits(prof, rule_rows), "batch_id", "left")
            (hits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(alerts_output))
        prof.unpersist()

    return (hourly.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def threshold_hits(profile: DataFrame, rules: DataFrame) -> DataFrame:
    """``(batch_id, rule_id, feature, mean, threshold)`` for every enabled rule that holds."""
    holds = F.when(F.col("op") == ">", F.col("mean") > F.col("threshold")).when(
        F.col("op") == "<", F.col("mean") < F.col("threshold"))
    # Rules: a small configuration table.
    j = profile.select("batch_id", "feature", "mean").join(F.broadcast(rules), "feature")
    return j.where(F.coalesce(holds, F.lit(False))).select("batch_id", "rule_id", "feature", "mean", "threshold")


def start_batch_sink(stream: DataFrame, output: str, checkpoint: str, origin: dt.datetime = ORIGIN,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write every arriving row under its hour's ``batch_id``.

    Rows land in ``output/batch_id=<hour>/epoch=<micro-batch>``; a retried
    micro-batch overwrites exactly the partitions it wrote before, and a
    restart resumes after the last committed micro-batch.  ``trigger`` is as for the hourly profile.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        out = batch.withColumn("batch_id", hour_index(F.col("received_at"), origin)).withColumn(
            "epoch", F.lit(epoch).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "epoch").parquet(output))

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def read_profile(spark: SparkSession, output: str) -> DataFrame:
    schema = "feature string, n_rows bigint, mean double, alert boolean, batch_id bigint"
    return spark.read.schema(schema).parquet(output).select("batch_id", "feature", "n_rows", "mean", "alert")


def read_hits(spark: SparkSession, output: str) -> DataFrame:
    schema = "rule_id bigint, feature string, mean double, threshold double, batch_id bigint"
    hits = spark.read.schema(schema).parquet(output).where("rule_id is not null")
    return hits.select("batch_id", "rule_id", "feature", "mean", "threshold")


def read_sink(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("epoch", T.LongType())])
    return spark.read.schema(full).parquet(output).select("batch_id", *[f.name for f in schema.fields])
