"""Landing intermediate results in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A session in one local process that has none gets a temporary folder of its
    own. On a cluster the setting is required, as only a shared folder outlives
    the executor that wrote to it.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if folder is None:
        if not spark.conf.get("spark.master", "").startswith("local[") and spark.conf.get("spark.master", "") != "local":
            raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all executors share")
        folder = own_folder()
    return folder.rstrip("/")


@cache
def own_folder() -> str:
    """The temporary folder of this process, for sessions that share nothing."""
    return tempfile.mkdtemp(prefix="ledgerspark-")


class Workspace:
    """Tables that one run of a job lands and may drop again once they are used up."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self.landed: list[tuple[DataFrame, str]] = []

    def land(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back, so that later uses don't compute it again."""
        path = f"{self.root}/{len(self.landed)}-{name}"
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self.landed.append((back, path))
        return back

    def drop(self, df: DataFrame) -> None:
        """Remove a table that this workspace landed and nothing will read again."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(next(path for back, path in self.landed if back is df))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
