"""A table partitioned by year that supports overwriting individual partitions."""

import itertools
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.plans.frames import create_local_df, union_all
from blotter.sources.files import list_names
from blotter.sources.versioned import Version, VersionedFolder

YEAR = "report_year"

# Partition by a copy of the year column so that the data files still contain every column.
_FOLDER_YEAR = "year"
_ALL_YEARS = "all-years"
# Spark's partition name for null values.
_UNKNOWN_YEAR = "__HIVE_DEFAULT_PARTITION__"


def is_yearly_table(folder: VersionedFolder) -> bool:
    """Return whether the folder contains a :class:`YearlyTable`."""
    return folder.has(_ALL_YEARS)


class YearlyTable:
    """A Parquet table with one live partition per ``report_year``, supporting partition pruning."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.folder = VersionedFolder(spark, path)
        self.schema = schema

    def load(self, df: DataFrame) -> None:
        """Overwrite the whole table without a shuffle, so a large year is written in parallel."""
        with self.folder.publish(_ALL_YEARS) as path:
            self._write(df, path)

    def reload_year(self, df: DataFrame, year: int | None) -> None:
        """Overwrite the ``year`` partition (``None`` for null) with the matching rows of ``df``."""
        if not is_yearly_table(self.folder):
            self.load(df.limit(0))
        with self.folder.amend(_UNKNOWN_YEAR if year is None else str(year)) as path:
            self._write(df.filter(col(YEAR).eqNullSafe(year)), path)

    def live_folders(self) -> list[str]:
        """List the live partition folders, in which any Parquet reader sees each row once."""
        paths_by_year = {}
        for version in self.folder.published():
            paths_by_year.pop(version.label, None)
            paths_by_year |= self._year_folders(version)
        return sorted(paths_by_year.values())

    def superseded(self) -> list[str]:
        """List the folders of superseded versions and overwritten partitions."""
        partition_paths = {
            path for v in self.folder.live() for path in self._year_folders(v).values()
        }
        return sorted(
            [
                *self.folder.superseded(),
                *partition_paths.difference(self.live_folders()),
            ]
        )

    def read(self) -> DataFrame:
        """Read the latest version of every year partition."""
        spark = self.folder.spark
        live_paths = self.live_folders()
        schema = StructType([*self.schema]).add(_FOLDER_YEAR, "integer")
        dfs = []
        for base_path, folders in itertools.groupby(live_paths, posixpath.dirname):
            df = (
                spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*folders)
            )
            dfs.append(df.withColumn(YEAR, col(_FOLDER_YEAR)).select(self.schema.names))
        return union_all(dfs or [create_local_df(spark, [], self.schema.toDDL())])

    def _year_folders(self, version: Version) -> dict[str, str]:
        names = (
            name for name in list_names(self.folder.spark, version.path) if "=" in name
        )
        return {name.partition("=")[2]: f"{version.path}/{name}" for name in names}

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(*self.schema.names, col(YEAR).alias(_FOLDER_YEAR))
        df.write.partitionBy(_FOLDER_YEAR).parquet(path)
