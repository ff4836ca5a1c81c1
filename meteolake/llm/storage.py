"""Tables that a job writes between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from meteolake.config import checkpoint_root


#: Bytes of a batch of rows handed to a Python worker.
BATCH_BYTES = 4 << 20


def bound_batches(df: DataFrame) -> DataFrame:
    """Let the session hand rows to Python workers in batches bounded by bytes,
    not only by rows, so that long texts don't fill a worker's memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and
    return it as read from there: later steps neither recompute it nor depend
    on the executors that made it."""
    path = f"{checkpoint_root(df.sparkSession)}/meteolake-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
