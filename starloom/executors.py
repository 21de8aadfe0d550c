"""Executor setup for the few jobs that run Python code on executors."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.files import Folder
from starloom.scratch import new_scratch_path

_distributed_app_ids: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _distributed_app_ids:
        return
    package_path = Path(__file__).parent
    # If this is not a directory, the package was loaded from a spark-submit archive that executors already have.
    if package_path.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_path.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_path.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        archive_name = f"starloom-{uuid.uuid4().hex}.zip"
        folder.publish(archive_name, zip_buffer.getvalue())
        folder.remove_at_exit()
        sc.addPyFile(f"{folder.location}/{archive_name}")
    _distributed_app_ids.add(sc.applicationId)
