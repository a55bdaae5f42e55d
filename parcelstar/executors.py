"""Distribute this library to the executors for the few jobs that run Python on them."""

from __future__ import annotations

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from parcelstar.session import get_shared_dir
from parcelstar.sources.files import Folder


@cache
def ship_library(context: SparkContext) -> None:
    """Zip the library to the shared directory and add it to the executor path, once per context."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Already running from an archive submitted with the job.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder = Folder(spark, get_shared_dir(spark))
    folder.create(archive_name, buffer.getvalue())
    context.addPyFile(folder.uri_of(archive_name))
