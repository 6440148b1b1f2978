"""Session settings and the shared working folder used for snapshots and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI-safe decimal maths, UTC session clock,
# adaptive execution so join strategy, skew splitting and partition counts are
# decided from runtime sizes rather than guesses.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A selective filtered side (for example one month of headers) prunes the
    # scan of the other side of a shuffled join (all lines) with a runtime bloom filter.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # The filter itself is capped at a few megabytes whatever its input, so it may
    # be built from a filtered side much larger than the 10 MB default allows.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "orderwise", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """``conf`` holds in the session within the ``with`` block; then the former values hold again."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # A single-machine session may keep its work on local disk; a cluster must name a shared folder.
        root = tempfile.mkdtemp(prefix="orderwise-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass an explicit output path"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, path: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``path`` when given, else a new
    folder below the shared checkpoint folder."""
    if path:
        return path.rstrip("/")
    return f"{checkpoint_root(spark)}/orderwise/{job}/{uuid.uuid4().hex}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete a working folder that the running job made itself and no longer reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs a reread and an expensive step is not computed twice.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
