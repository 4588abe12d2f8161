"""A lasting folder of batches, each added whole and once: an offline topic, or a quarantine.

A batch is written under a hidden name, which readers skip, and then renamed.  Renaming fails
if the batch is there already, so of several attempts at one batch a single one is ever seen.
The file system must rename folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    """Rows of one schema below ``path``; later jobs and applications add to them."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path(""))

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _rename(self, source, target) -> bool:
        """Rename unless ``target`` exists; returns whether it was done."""
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(source, target, options)
        except Exception:
            if self._fs.exists(target):
                return False
            raise
        return True

    def add(self, rows: DataFrame, batch: str | None = None, once: str | None = None) -> bool:
        """Add ``rows`` as one batch; returns False if a batch of that name is there already.

        With ``once``, rows whose value in that column the log already holds are left out.
        Without a name the batch gets a new one.
        """
        target = self._path(f"batch={batch or uuid.uuid4().hex}")
        if self._fs.exists(target):
            return False
        rows = rows.select(*self.schema.fieldNames())
        if once:
            low, high = rows.agg(F.min(once), F.max(once)).first()
            held = self.read().where(F.col(once).between(F.lit(low), F.lit(high))).select(once)
            rows = rows.join(held, once, "left_anti").select(*self.schema.fieldNames())
        attempt = f"_attempts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{attempt}")
        if self._rename(self._path(attempt), target):
            return True
        self._fs.delete(self._path(attempt), True)
        return False

    def _with_batch(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])

    def read(self) -> DataFrame:
        """All rows of all batches."""
        return self.spark.read.schema(self._with_batch()).parquet(self.path).select(*self.schema.fieldNames())

    def stream(self, max_files: int | None = None) -> DataFrame:
        """The rows as a stream that follows new batches, at most ``max_files`` files at a time."""
        reader = self.spark.readStream.schema(self._with_batch())
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        return reader.parquet(self.path).select(*self.schema.fieldNames())
