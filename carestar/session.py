"""Session settings the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's reliable checkpoint folder; ``fallback`` is used only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder; the fallback should be a shared
    folder too, such as one under the warehouse root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Inside the block files are read in small pieces, while as many small files as usual share a task.

    Encounter lines take fifteen times more room in memory than in their files, so tasks that sort a piece of the
    usual size would spill.
    """
    sizes = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.files.openCostInBytes": "512k"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, size in sizes.items():
        spark.conf.set(key, size)
    try:
        yield
    finally:
        for key, size in before.items():
            spark.conf.set(key, size)


def own_session(spark: SparkSession) -> SparkSession:
    """A further session on the same cluster, for fitting models.

    Writes that count their rows leave an observer in their session, which Spark 4.1 cannot send to the
    executors along with a model.
    """
    own = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone", "spark.sql.warehouse.dir"):
        if own.conf.isModifiable(key):
            own.conf.set(key, spark.conf.get(key))
    return own


def local_session(app: str = "carestar", cores: int = 8, shuffle_partitions: int = 8,
                  memory: str = "8g") -> SparkSession:
    """A local session for development and tests, with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
