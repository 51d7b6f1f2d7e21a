"""Prepare Python workers to run this package's functions."""

import io
import zipfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tiermart.storage.files import Files
from tiermart.storage.scratch import scratch_folder

ARROW_BATCH_BYTES = 8 << 20
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers and set the Arrow batch size limit if unset."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was submitted as an archive, which Spark distributes automatically.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs = Files(spark)
    zip_path = fs.absolute(
        f"{scratch_folder(spark, 'code')}/{package_dir.name}-{uuid4().hex}.zip"
    )
    fs.create(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
