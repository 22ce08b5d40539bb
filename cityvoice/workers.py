"""Make the package importable by Python workers.

Pandas UDFs defined in this package unpickle classes from it on the workers.
When the package is not installed there, it is zipped once per application
and shipped with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set = set()


def _zip_package() -> str:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="cityvoice-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    return path


def ship_package(spark: SparkSession) -> None:
    """Add the zipped package to the application's Python path, once."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    spark.sparkContext.addPyFile(_zip_package())
    _SHIPPED.add(app)
