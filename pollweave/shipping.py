"""Distribute this package to executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from pollweave.sources.files import Folder, create_scratch_folder

_ARCHIVE_NAME = "pollweave-tasks.zip"
_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Zip the package to shared storage and register it with ``addPyFile``, once per application.

    Tasks can then import their code by name, so Python workers reuse loaded modules and caches across tasks.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_app_ids:
            folder = create_scratch_folder(spark, "code")
            Folder(spark, folder).create_file(_ARCHIVE_NAME, _build_package_zip())
            sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
            _shipped_app_ids.add(sc.applicationId)


def _build_package_zip() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
