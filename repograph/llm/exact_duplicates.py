"""Remove exact copies with a stream whose keyed state lives on disk.

The state keeps, for each text digest and without expiry, the stable identifier
of the copy that stays, where its text lies, and how many copies were seen.
Documents that share a digest are then compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.llm.tables import saved
from repograph.session import fresh_folder
from repograph.streaming.state import disk_backed_state


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_digests(spark: SparkSession, arrivals: DataFrame, state_folder: str, changes_folder: str) -> None:
    """Run a stream of documents (digest, doc_id, locator) through the digest state.

    Processes all that has arrived and stops; a later call with the same folders goes
    on from there.  Each batch writes the digests it changed to ``changes_folder``."""
    groups = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_folder}/batch={number}")

    with disk_backed_state(spark):
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", state_folder)
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )
        query.awaitTermination()


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the documents (doc_id, text) whose texts are identical; null counts as empty.

    One row per input row: doc_id, keep_id (the largest doc_id of the group, which
    stays), group_size, kept and text_sha256.  Null ids rank last.  Different texts
    that share a digest are told apart by their bytes."""
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    folder = fresh_folder(spark, "exact")
    digested = documents.select("doc_id", digest(text).alias("digest"), sha256(text).alias("text_sha256"), F.input_file_name().alias("locator"))
    digested.write.parquet(f"{folder}/digests")
    digested = spark.read.schema(digested.schema).parquet(f"{folder}/digests")
    changes = f"{folder}/changes"
    group_schema = digested.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size")).schema
    spark.createDataFrame([], group_schema).write.parquet(f"{changes}/batch=-1")
    arrivals = spark.readStream.schema(digested.schema).parquet(f"{folder}/digests")
    update_digests(spark, arrivals, f"{folder}/state", changes)
    # Stored first, so that the join below is free to split a digest that many documents share.
    groups = saved(
        spark.read.schema(group_schema).parquet(changes)
        .groupBy("digest")
        .agg(F.max_by("keep", "group_size").alias("keep"), F.max("group_size").alias("group_size")),
        "groups",
    )
    found = saved(digested.join(groups, "digest").select("digest", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "text_sha256"), "copies")

    hits = found.filter("group_size > 1").select(F.col("doc_id").alias("hit"))
    texts = documents.select("doc_id", text.alias("text")).join(hits, F.col("doc_id").eqNullSafe(F.col("hit")), "left_semi")
    mixed = saved(texts.groupBy(digest(F.col("text")).alias("digest")).agg((F.min("text") != F.max("text")).alias("differ")).filter("differ").select("digest"), "mixed")
    if not mixed.isEmpty():
        own = documents.select("doc_id", text.alias("text")).withColumn("digest", digest(F.col("text"))).join(mixed, "digest", "left_semi")
        by_text = own.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = own.join(by_text, "text").select("digest", "doc_id", "keep_id", "group_size", sha256(F.col("text")).alias("text_sha256"))
        found = found.join(mixed, "digest", "left_anti").unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
