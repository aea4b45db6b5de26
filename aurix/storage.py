"""Where jobs write, and how they cut lineage.

Job outputs (archives, exports, appended tables) go under a root folder the
caller passes in; when none is given, under ``spark.sql.warehouse.dir``, the
cluster's shared table location.  Lineage is cut with reliable
``DataFrame.checkpoint`` into the checkpoint folder the session names in
``spark.checkpoint.dir``; only when the session names none is a folder under
the warehouse used.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, empty folder for one run of ``job`` (never reused)."""
    base = (root or f"{warehouse_root(spark)}/aurix").rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the session's own
    ``spark.checkpoint.dir`` or, if the session names none, under the warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint (survives executor loss, and lets a
    job overwrite a path it has read)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
