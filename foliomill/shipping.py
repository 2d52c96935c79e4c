"""Make the package importable on executors that do not have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from foliomill.session import hadoop_path, new_folder_path
from foliomill.sources.files import open_atomic_write

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    Does nothing if the package was itself loaded from an archive, as with ``--py-files``.
    """
    if not _PACKAGE.is_dir() or any(
        file_uri.endswith(_ARCHIVE) for file_uri in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = new_folder_path(spark, "package")
    with open_atomic_write(folder, _ARCHIVE) as sink:
        sink.write(zip_buffer.getvalue())
    _, path = hadoop_path(spark, f"{folder}/{_ARCHIVE}")
    spark.sparkContext.addPyFile(path.toUri().toString())
