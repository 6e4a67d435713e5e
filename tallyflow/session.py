"""Session construction and the shared work folder.

Jobs that must persist intermediate state (stream checkpoints, staged topics,
lineage cuts) write below the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting. The folder is read from the session; it is
never replaced by a machine-local default here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyflow",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    _apply_checkpoint_dir(spark)
    return spark


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Give a session these settings for a while; those that it has already stay as they are."""
    added = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _apply_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None and configured:
        sc.setCheckpointDir(configured)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when neither ``spark.checkpoint.dir`` nor ``SparkContext.setCheckpointDir``
    named one: jobs that cut lineage or keep stream state need a folder every
    executor can reach.
    """
    _apply_checkpoint_dir(spark)
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallyflow/{name}-{uuid.uuid4().hex[:12]}"
