"""Where jobs keep intermediate and output data.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
write tables put them in a folder every executor can reach.  Both use the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting (a test or a laptop run) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure reliable checkpoints go there too."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="repograph-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared folder, for one run of a job."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared folder and read back, for ``frame.transform(stored)``.

    Cuts the lineage like a checkpoint.  A checkpoint keeps the size that Spark estimated for its rows, though, and a
    loop that joins its own results multiplies these estimates until planning takes longer than the work.  A written table
    has its true size, by which Spark also sees when a side is small enough to broadcast."""
    spark = frame.sparkSession
    folder = fresh_folder(spark, "stored")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def kept(frame: DataFrame, *keys: str) -> DataFrame:
    """``frame`` partitioned and sorted by ``keys`` and persisted, for a loop that joins it by them every round: no
    round then moves or sorts it.  To be unpersisted after the loop."""
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(partitions, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, none if it does not exist.

    Asks the file system that Spark uses for the path, so shared and remote folders work."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
