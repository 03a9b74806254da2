"""Structured Streaming over the request log.

Requests arrive in order of ``received_at``; a request may be logged twice as
identical rows, and some arrive hours or days after they were made.  The
streams here

* drop repeated requests by id, whenever they arrive: the ids seen are kept on
  disk and never expire, so no request is lost however late it comes,
* aggregate in ``update`` mode, so a late request still updates its own
  window or seed instead of being dropped by a watermark, and
* write every micro-batch through ``foreachBatch`` into a
  :class:`~repograph.sources.store.BatchTable`, where a batch counts only once
  committed.  Rows carry the number of their micro-batch and readers keep the latest
  row per key, so a result is the same whether the stream ran once or was stopped and
  resumed.  Merged batches keep only the latest rows, so the tables stay as small as their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repograph.functions.columns import seed_name
from repograph.operators.stats import network_sizes
from repograph.plans.networks import DEFAULT_K
from repograph.plans.serving_jobs import update_store
from repograph.sources.graph import Graph
from repograph.sources.requests import NETWORK_KINDS, REQUESTS_SCHEMA
from repograph.sources.store import BatchTable, NetworkStore
from repograph.streaming.state import disk_backed_state

HOURLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)
SEED_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("center", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("first_received_at", T.TimestampType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)


BURSTS_SCHEMA = T.StructType(
    [
        T.StructField("center", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)
BURST_GAP = "INTERVAL 30 MINUTES"


def read_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log at ``path``, a folder of files or a glob, as a stream with the declared schema."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_request_stream(stream: DataFrame) -> DataFrame:
    """Each request once, by id."""
    return stream.dropDuplicates(["request_id"])


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Running requests per (hour of request time, kind) of a deduplicated request stream."""
    return (
        stream.groupBy(F.window("requested_at", "1 hour").alias("w"), "kind")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "kind", "requests")
    )


def seed_counts(stream: DataFrame) -> DataFrame:
    """Running request count and first arrival per network seed of a deduplicated request stream."""
    return (
        stream.where(F.col("kind").isin(*NETWORK_KINDS))
        .withColumn("center", seed_name("owner", "repo"))
        .groupBy("kind", "center")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("received_at").alias("first_received_at"))
    )


class RunningRows:
    """The running result of a stream: per ``keys``, the row of its latest micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.keys = keys
        self.table = BatchTable(spark, root, schema, merge=self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [name for name in self.table.schema.fieldNames() if name not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "micro_batch").alias("_v")).select(
            *self.keys, *[F.col(f"_v.{name}").alias(name) for name in values]
        )

    def add(self, rows: DataFrame, micro_batch: int) -> None:
        self.table.append(rows.withColumn("micro_batch", F.lit(micro_batch).cast("long")), "rows")

    def read(self) -> DataFrame:
        return self._latest(self.table.read()).drop("micro_batch")


def _run(frame: DataFrame, handle, checkpoint: str) -> None:
    with disk_backed_state(frame.sparkSession):
        query = (
            frame.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def run_hourly_request_counts(stream: DataFrame, out_folder: str) -> DataFrame:
    """Process everything available on the request ``stream`` and return the hourly counts.

    ``out_folder`` holds the query checkpoint and the committed counts; run
    again with the same folder to resume.
    """
    spark = stream.sparkSession
    counts = RunningRows(spark, f"{out_folder.rstrip('/')}/counts", HOURLY_COUNTS_SCHEMA, ["window_start", "kind"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            counts.add(batch, batch_id)

    _run(hourly_counts(distinct_request_stream(stream)), handle, f"{out_folder}/checkpoint")
    return counts.read()


def run_network_request_stream(
    graph: Graph,
    stream: DataFrame,
    out_folder: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Serve network requests as they arrive and return what has been served.

    Each micro-batch records the running request counts of its seeds and
    appends the networks of seeds not stored yet to the network store under
    ``out_folder``, so each network is computed and stored once.  The result
    is ``key, kind, center, nodes, edges, requests, first_received_at`` for
    every requested seed that has a network; ``nodes`` and ``edges`` are the
    sizes of the stored arrays.
    """
    spark = stream.sparkSession
    root = out_folder.rstrip("/")
    store = NetworkStore(spark, f"{root}/store")
    counts = RunningRows(spark, f"{root}/seed-counts", SEED_COUNTS_SCHEMA, ["kind", "center"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            counts.add(batch, batch_id)
            update_store(graph, store, batch.select("kind", "center"), k)
        finally:
            batch.unpersist()

    _run(seed_counts(distinct_request_stream(stream)), handle, f"{root}/checkpoint")
    return network_sizes(store.read()).join(counts.read(), ["kind", "center"]).select(
        "key", "kind", "center", "nodes", "edges", "requests", "first_received_at"
    )


def joined_bursts(bursts: DataFrame, *split: Column) -> DataFrame:
    """Join the bursts of a center that are at most BURST_GAP apart; ``split`` confines this to parts of a center."""
    own = Window.partitionBy("center", *split).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") > before + F.expr(BURST_GAP), F.lit(True))
    numbered = bursts.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(own))
    return (
        numbered.groupBy("center", *split, "burst")
        .agg(*[how(name).alias(name) for name, how in (("started_at", F.min), ("ended_at", F.max), ("requests", F.sum), ("micro_batch", F.max))])
        .select(*BURSTS_SCHEMA.fieldNames())
    )


def request_bursts(requests: DataFrame, micro_batch: int) -> DataFrame:
    """Bursts within ``requests``.  They are joined within each hour first, which leaves at most a few per center and
    hour, however popular it is."""
    single = requests.select(
        "center",
        F.col("requested_at").alias("started_at"),
        F.col("requested_at").alias("ended_at"),
        F.lit(1).cast("long").alias("requests"),
        F.lit(micro_batch).cast("long").alias("micro_batch"),
    )
    return joined_bursts(joined_bursts(single, F.date_trunc("hour", "started_at")))


def run_request_bursts(stream: DataFrame, out_folder: str) -> DataFrame:
    """Process everything available on the request ``stream`` and return ``center, started_at, ended_at, requests``.

    A burst is a run of network requests for one center, each at most 30 minutes after the one before.  Every micro-batch
    adds its own bursts.  Reading and merging batches joins those that touch, so a request that arrives days late can still
    connect two.  Batches arrive in order, so one that is run again after a stop is recognised by its number."""
    spark = stream.sparkSession
    root = out_folder.rstrip("/")
    table = BatchTable(spark, f"{root}/bursts", BURSTS_SCHEMA, merge=joined_bursts)
    requests = (
        distinct_request_stream(stream.where(F.col("kind").isin(*NETWORK_KINDS)))
        .withColumn("center", F.concat("owner", F.lit("/"), "repo"))
        .where("center IS NOT NULL")
        .select("center", "requested_at")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = table.read().agg(F.max("micro_batch")).first()[0]
        if (last is None or last < batch_id) and not batch.isEmpty():
            table.append(request_bursts(batch, batch_id), "rows")

    _run(requests, handle, f"{root}/checkpoint")
    return joined_bursts(table.read()).drop("micro_batch")
