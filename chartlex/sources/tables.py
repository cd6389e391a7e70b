"""Table access and scratch locations for intermediate tables."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chartlex.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base>/<name>.parquet``.

    Tables with a declared schema are read with it; others have their schema
    read from the files.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Intermediate tables, stream checkpoints and lineage checkpoints live here, so
    that every executor can reach them and they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with scheme, host and absolute folder, as the session's file systems see it.

    URIs are taken as escaped (``%20``), plain paths as they are.
    """
    if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", path):
        path = unquote(path)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    found = hadoop.makeQualified(store.getUri(), store.getWorkingDirectory())
    return found.toString().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/chartlex/{name}-{uuid.uuid4().hex}"
