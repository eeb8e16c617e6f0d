"""Where jobs keep their own intermediate and published folders.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; it is read from
the session and never replaced. Only a local session without that setting gets a fresh
folder of its own, which is then also registered as the checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only when unset in local mode."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelink-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark)
    return f"{root}/cinelink/{name}/{uuid.uuid4().hex}"
