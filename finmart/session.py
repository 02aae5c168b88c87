"""Session helpers: where jobs write tables and checkpoints.

Jobs never pick a machine-local folder on their own. Written tables go under the folder named
by the session setting ``finmart.warehouse.dir`` or, when that is unset, Spark's own
``spark.sql.warehouse.dir``. Checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``; only when the session has none does the library use a folder under
the warehouse root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "finmart.warehouse.dir"


def build_session(app_name: str = "finmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on (ANSI on, UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _strip_scheme_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme_slash(root)


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named warehouse table."""
    return f"{warehouse_root(spark)}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A location that no earlier run used, for targets that must start empty."""
    return f"{warehouse_root(spark)}/_runs/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, adopting ``spark.checkpoint.dir`` when it is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
