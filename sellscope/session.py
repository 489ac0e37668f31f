"""Where jobs write their tables.

Jobs that persist output (clean tables, quarantines, exports, streaming
state) write under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``), unless the caller passes a folder.
"""

from __future__ import annotations

import hashlib
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs with Python functions call it first, so they run from any working
    directory and without ``PYTHONPATH`` on the cluster's machines. The archive
    travels through Spark's own file distribution, once per application.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parent
        target = f"{tempfile.mkdtemp(prefix='sellscope-')}/sellscope"
        context.addPyFile(shutil.make_archive(target, "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder or set a shared checkpoint folder")
    return d.rstrip("/")


def input_key(data_dir: str) -> str:
    """Stable folder name for outputs derived from one input folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def output_dir(spark: SparkSession, data_dir: str, *parts: str, base: str | None = None) -> str:
    """A folder for a job's output.

    ``<base>/<parts...>`` when the caller names a folder; otherwise
    ``<shared dir>/sellscope/<input key>/<parts...>``, so outputs of different
    input folders never overwrite each other.
    """
    root = base.rstrip("/") if base else f"{shared_dir(spark)}/sellscope/{input_key(data_dir)}"
    return "/".join([root, *parts])
