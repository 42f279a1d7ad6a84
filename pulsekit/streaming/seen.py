"""Dropping redelivered messages exactly, with little state.

A message is known by its topic, partition and offset. Offsets are dealt into blocks, and the
state keeps one bit per offset for each block that messages came from, whenever they come.
A topic of a billion messages takes about 250,000 rows of half a kilobyte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

#: Offsets in a block.
BLOCK = 4096
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SeenOffsets(StatefulProcessor):
    """Passes on the rows of a block whose offset was not seen before."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.seen.get()
        seen = np.unpackbits(np.frombuffer(held[0], np.uint8)).astype(bool) if held else np.zeros(BLOCK, bool)
        for frame in rows:
            place = frame["offset"].to_numpy() % BLOCK
            new = ~seen[place] & ~frame["offset"].duplicated().to_numpy()
            seen[place] = True
            if new.any():
                yield frame.loc[new, self.columns]
        self.seen.update((np.packbits(seen).tobytes(),))

    def close(self) -> None:
        pass


def unseen(messages: DataFrame) -> DataFrame:
    """Messages without redelivered copies, however late either comes.

    ``messages`` is a stream with ``topic, partition, offset``, none of them null. The query
    must be started with ``with_rocksdb``.
    """
    keyed = messages.withColumn("_block", F.floor(F.col("offset") / BLOCK))
    return keyed.groupBy("topic", "partition", "_block").transformWithStateInPandas(
        SeenOffsets(messages.columns), messages.schema, "append", "none")


def with_rocksdb(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query whose state is kept in RocksDB, and leave the session's setting as it was."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return start()
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)
