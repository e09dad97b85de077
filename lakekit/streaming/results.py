"""Results of streams that outgrow memory and are read while they are written.

A result is a folder of Parquet datasets, each complete once Spark has put its ``_SUCCESS`` file there. Readers
take complete ones only, so they see the state after some micro-batch, never half of one.

* ``start_versions``: the complete result after every micro-batch, each in a new folder. The newest counts.
* ``start_merged``: what each micro-batch adds, reduced by a merge such as a sum or a maximum, which is applied
  again when the parts are read. The stream itself holds no state, so nothing is ever too late to count: a
  late row is a correction like any other. From time to time the parts so far are merged into one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakekit.streaming.sinks import with_trigger

#: Micro-batches whose parts are merged into one.
COMPACT_EVERY = 50

Merge = Callable[[DataFrame], DataFrame]


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _complete(spark: SparkSession, path: str) -> dict[int, str]:
    """The complete datasets in a folder by micro-batch; of a batch that was run again, either one."""
    files, folder = _file_system(spark, path)
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return {int(name.split("-")[0]): f"{path}/{name}" for name in names if files.exists(_file_system(spark, f"{path}/{name}/_SUCCESS")[1])}


def _write(batch: DataFrame, path: str, batch_id: int) -> str:
    """Write a dataset into a folder of its own, so that nobody's reading is disturbed when a batch is run again."""
    own = f"{path}/{batch_id}-{uuid.uuid4().hex[:8]}"
    batch.write.parquet(own)
    return own


def _remove(spark: SparkSession, own: str) -> None:
    files, folder = _file_system(spark, own)
    files.delete(folder, True)


def start_versions(df: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Write an aggregate's complete result after every micro-batch; read it with ``read_version``.

    Of the versions that this run wrote the last two stay, one for readers that have just begun.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(_write(batch, path, batch_id))
        if len(written) > 2:
            _remove(batch.sparkSession, written.pop(0))

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, available_now, interval).start()


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result."""
    versions = _complete(spark, path)
    return spark.read.parquet(versions[max(versions)])


def start_merged(df: DataFrame, merge: Merge, path: str, checkpoint: str, available_now: bool = False, interval: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the merged rows of a stateless stream; read them with ``read_merged``.

    ``merge`` reduces rows to fewer ones with the same columns, and gives the same whatever the rows' order
    and however they are merged in between: sums of counts, maxima, minima. Of the parts that this run wrote,
    those that two compactions hold are removed.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(_write(merge(batch), f"{path}/parts", batch_id))
        if batch_id % compact_every == compact_every - 1:
            _write(read_merged(batch.sparkSession, path, merge), f"{path}/merged", batch_id)
            while len(written) > compact_every:
                _remove(batch.sparkSession, written.pop(0))

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, available_now, interval).start()


def read_merged(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The merged rows of all complete micro-batches: the newest compaction and the parts after it."""
    merged = _complete(spark, f"{path}/merged")
    last = max(merged, default=-1)
    later = [part for batch, part in _complete(spark, f"{path}/parts").items() if batch > last]
    return merge(spark.read.parquet(*([merged[last]] if merged else []), *later))
