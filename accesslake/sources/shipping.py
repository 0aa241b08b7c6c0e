"""Make this package importable by Python workers on clusters where it isn't installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import accesslake
from accesslake.sources.storage import Location, new_work_folder

_ARCHIVE_NAME = "accesslake-library.zip"


def distribute_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to executors via shared storage, once per application.

    Skipped if the package was imported from an archive, as it was already submitted with the job.
    """
    package_dir = Path(accesslake.__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, new_work_folder(spark, "library")) / _ARCHIVE_NAME
    target.create_bytes(buffer.getvalue())
    sc.addPyFile(target.uri())
