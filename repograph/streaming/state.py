"""Settings of streams whose keyed state never expires and so must live on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STORE = "spark.sql.streaming.stateStore"
SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each micro-batch saves its changes instead of the whole state.
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Space that RocksDB reserves ahead would multiply with the number of partitions.
    f"{_STORE}.rocksdb.allowFAllocate": "false",
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; other settings stay as they were."""
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
