"""Access to the loan-book tables of one folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.schemas import SCHEMAS, schema
from loanbook.sources.readers import typed


class LoanTables:
    """The tables a job reads, loaded lazily from ``{folder}/{name}.parquet``.

    Frames passed in ``frames`` take precedence over the folder, so a job can
    run on tables produced earlier in the same session (for example the book
    after an ingestion run).  Each table is projected to its declared layout;
    values are not otherwise changed.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._given: dict[str, DataFrame] = dict(frames or {})
        self._frames = dict(self._given)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name!r} was not given and no folder is set")
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in SCHEMAS:
                # The declared layout is given to the reader, so no job is
                # spent inferring it from the file footers.
                df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
                self._frames[name] = typed(df, name)
            else:
                self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or None when it exists neither in memory nor on disk."""
        try:
            return self[name]
        except KeyError:
            return None
        except Exception as exc:  # a missing file surfaces as an analysis error
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], schema(name))

    def with_frames(self, **frames: DataFrame) -> "LoanTables":
        """A copy in which the given tables are replaced."""
        return LoanTables(self.spark, self.folder, self._given | frames)

    def reread(self) -> "LoanTables":
        """The same tables with the files that the folder holds by now."""
        return self.with_frames()
