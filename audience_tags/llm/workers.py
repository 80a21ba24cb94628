"""Python functions on the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it.

    That covers local sessions and shared file systems. Elsewhere the package
    must be installed on the workers or passed with ``--py-files``.
    """
    env = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(p for p in [root, *paths] if p)
