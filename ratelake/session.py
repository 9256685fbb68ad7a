"""Session helpers: settings the jobs rely on and the shared staging folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark hands rows to Python by the ten thousand, however long they are. Texts go in batches of about this size.
TEXT_BATCH_BYTES = 4 << 20


def bound_text_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that limits the bytes of the batches that Python tasks get; a limit set before stays."""
    conf, limit = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(limit, None) is None:
        conf.set(limit, str(TEXT_BATCH_BYTES))
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    It is read from ``spark.checkpoint.dir`` (the cluster's shared storage).
    A job never invents a machine-local folder; if the setting is missing the
    caller must set it first (tests do so with a temporary folder).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that all executors share"
        )
    return root.rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one staged table."""
    return f"{checkpoint_root(spark)}/ratelake/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder.

    A lost executor does not force a recomputation, and later plans start from
    the stored rows. Raises without a shared folder (see :func:`checkpoint_root`).
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked of the file system Spark writes with."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job itself made in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def arrow_uri(uri: str) -> str:
    """``uri`` as pyarrow's file systems name it: they know ``s3``, not Hadoop's ``s3a`` and ``s3n``."""
    for scheme in ("s3a://", "s3n://"):
        if uri.startswith(scheme):
            return "s3://" + uri[len(scheme):]
    return uri
