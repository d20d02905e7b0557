"""Tables that a job keeps up to date from one call to the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_LISTING = "number bigint, folder string, whole boolean, through timestamp"


class KeptTable:
    """A table in folder ``root`` whose every write goes to a new folder and is listed afterwards.

    Readers take only listed folders: those of the last replacement and of what was
    added since. A job that stops while writing therefore leaves the table as it was,
    and a new state may be computed from the present one. One writer at a time;
    earlier versions stay until the folder's owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _parts(self) -> list:
        """The listed writes that make up the table, oldest first: a few words each."""
        try:
            listed = self.spark.read.schema(_LISTING).parquet(f"{self.root}/listing")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        rows = sorted(listed.collect(), key=lambda r: r.number)
        last_whole = max((i for i, r in enumerate(rows) if r.whole), default=0)
        return rows[last_whole:]

    def _write(self, df: DataFrame, whole: bool, through) -> DataFrame:
        parts = self._parts()
        folder = f"data-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        number = parts[-1].number + 1 if parts else 0
        self.spark.createDataFrame([(number, folder, whole, through)], _LISTING).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/listing")
        return self.read()

    def replace(self, df: DataFrame, through=None) -> DataFrame:
        """Make ``df``, which may read this table, its whole content; ``through`` notes up to when it is complete."""
        return self._write(df, True, through)

    def add(self, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` and leave the earlier ones untouched."""
        return self._write(df, False, None)

    def read(self) -> DataFrame | None:
        """The table's rows, or None before the first write."""
        parts = self._parts()
        return self.spark.read.parquet(*[f"{self.root}/{p.folder}" for p in parts]) if parts else None

    def through(self):
        """What the last write noted as ``through``."""
        parts = self._parts()
        return parts[-1].through if parts else None

    def additions(self) -> int:
        """How many writes added rows since the table was last replaced."""
        return sum(not p.whole for p in self._parts())
