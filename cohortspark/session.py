"""Session settings and the shared work folder.

``recommended_conf`` lists the settings the jobs are designed for: adaptive
execution (runtime coalescing, skew-join splitting, broadcast conversion on
measured sizes), UTC session time, and Arrow for the few pandas hand-offs.

``work_dir`` returns a folder under the cluster's shared checkpoint location
(``spark.checkpoint.dir``) for files a job must keep: streaming checkpoints,
saved extracts, lineage cuts. On a cluster the setting must be present; the
jobs never invent a machine-local folder there. Only a ``local[...]`` session,
where the one machine is the whole cluster, uses a folder in
its warehouse when the setting is missing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Bytes that a Python task gets at once; a larger row comes alone.
BATCH_BYTES = 4 << 20

recommended_conf = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized for the largest stage (about 200 MB each at
    # 100 TB of input this is in the tens of thousands); adaptive execution
    # coalesces the small stages to the advisory size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming aggregation state (one row per person-day) lives on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that keep files need a shared folder"
            )
        # Beside the session's tables, where the next session finds it again.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cohortspark"
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Core settings may be fixed at start-up; the context's own
            # checkpoint folder then carries the choice for this session.
            spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Later stages read the saved result instead of recomputing its whole plan,
    and a lost executor costs only the work after the cut.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(df.sparkSession), "rdd"))
    return df.checkpoint(eager=True)


def small_table(spark: SparkSession, columns: dict[str, list], schema: StructType | str) -> DataFrame:
    """Values that the driver holds, as a table. They travel as Arrow data, so executors start no Python workers for them."""
    import pyarrow as pa

    return spark.createDataFrame(pa.table(columns), schema)


def bound_batches(spark: SparkSession) -> None:
    """Let Python tasks of this session get at most ``BATCH_BYTES`` at once, unless the session has a limit of its own.

    By default a batch takes up to 64 MB, which the JVM and the Python worker of every task hold.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, str(BATCH_BYTES))


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """``<checkpoint root>/cohortspark/<name>``; with ``fresh`` a new sub-folder."""
    path = os.path.join(checkpoint_root(spark), "cohortspark", name)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
