"""Where jobs publish tables and keep state.

Published tables live under :func:`ledgerlens.session.tables_dir`, in a
folder per source (a digest of the source folder's path), so that jobs run
over different source folders never share a target.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ledgerlens.session import tables_dir


def source_id(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def job_table_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the published table ``name`` for the source folder ``root``."""
    return f"{tables_dir(spark)}/{source_id(root)}/{name}"
