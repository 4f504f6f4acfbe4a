"""Landing zones: directories where a fetcher or an upstream feed delivers its files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermart.schemas import Columns, to_ddl
from ledgermart.sources import files
from ledgermart.sources.dataset import table_path

# By default a file stream skips files over a week older than the newest one, which is common in backfills.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """A landing zone of immutable Parquet or JSON Lines files.

    ``files_per_batch`` limits the files per micro-batch; by default a micro-batch includes all new files.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    @classmethod
    def of_table(cls, data_dir: str, name: str) -> LandingZone:
        """Create a landing zone backed by the files of a dataset table."""
        return cls(table_path(data_dir, name))

    def read(self, spark: SparkSession, columns: Columns) -> DataFrame:
        """Read all files currently in the landing zone as a batch."""
        return (
            spark.read.schema(to_ddl(columns)).format(self.file_format).load(self.path)
        )

    def stream(
        self, spark: SparkSession, columns: Columns, **options: str
    ) -> DataFrame:
        """Read the landing zone as a stream, oldest files first. Unseen files are processed regardless of age."""
        reader = (
            spark.readStream.schema(to_ddl(columns))
            .format(self.file_format)
            .options(maxFileAge=_UNLIMITED_FILE_AGE, **options)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if files.is_file(spark, self.path):
            # A file stream requires a directory or a glob, so express the single file as a glob.
            return reader.load(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.load(self.path)
