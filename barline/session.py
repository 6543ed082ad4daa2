"""Session helpers: time zone, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All market timestamps are UTC; hour truncation and date parts follow it.

    Panels carry dozens of series columns, and every null check over them
    becomes an inferred constraint that Catalyst multiplies through each
    projection and join; with 29 columns that inference dominates planning.
    The filters themselves are unchanged, so it is switched off.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.constraintPropagation.enabled", "true") != "false":
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Raises when neither is set: jobs that write tables need a shared location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; pass an explicit output folder"
            )
        # A local session has one machine, so a private folder is shared by
        # every executor thread; clusters must name a shared one.
        root = tempfile.mkdtemp(prefix="barline-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "barline", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at ``spark.checkpoint.dir`` when only the conf is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, so lost executors recompute nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
