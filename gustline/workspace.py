"""Where jobs keep the tables and checkpoints they write.

Jobs never pick a machine-local folder: everything they write lives under the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run of a job
gets its own sub-folder, so reruns never collide and a job only ever removes
what it created itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the SparkContext's checkpoint folder is
    used, and failing that a folder inside the SQL warehouse, which is the
    cluster's shared table location. The folder is registered as the
    reliable checkpoint directory so that ``DataFrame.checkpoint()`` writes
    there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise WorkspaceNotConfigured(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        local = spark.sparkContext.master.startswith("local")
        if not local and (warehouse.startswith("file:") or "://" not in warehouse):
            raise WorkspaceNotConfigured(
                "the SQL warehouse is a folder of each machine's own; set "
                "spark.checkpoint.dir to one that every executor can reach"
            )
        root = warehouse.rstrip("/") + "/_gustline_workspace"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the workspace root."""
    return f"{workspace_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, name: str) -> str:
    """A stable folder for a table that reruns replace in place."""
    return f"{workspace_root(spark)}/tables/{name}"


def materialize(df):
    """Write ``df`` to the reliable checkpoint folder and return a frame that
    reads it back, cutting the lineage. For small derived tables that
    several passes read (model training, reports sharing one decode)."""
    workspace_root(df.sparkSession)
    return df.checkpoint(eager=True)
