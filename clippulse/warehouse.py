"""Storage layout of the tables and folders used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from clippulse.functions.clock import utc_date
from clippulse.sources.dated_table import DatedTable
from clippulse.sources.landing import read_landed_posts
from clippulse.sources.table import Table
from clippulse.support.scratch import create_scratch_folder

MAIN_TABLES = ("bronze", "silver", "features", "predictions")
FOLDERS = (
    "landing",
    "samples",
    "bronze",
    "silver",
    "gold",
    "features",
    "predictions",
    "state",
)


def window_date() -> Column:
    """Return the silver partition date: the UTC date of the window's end."""
    return utc_date("time_window.end")


def _with_window_date(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window_date", window_date())


class Warehouse:
    """The folders and tables that the jobs share.

    All paths default to locations under ``root``. Override one with a keyword from ``FOLDERS``,
    as in ``Warehouse(spark, root, landing="hdfs:///feeds/posts")``.
    """

    def __init__(self, spark: SparkSession, root: str, **path_overrides: str) -> None:
        unknown = sorted(set(path_overrides) - set(FOLDERS))
        if unknown:
            raise ValueError(f"unknown folders {unknown}; choose from {list(FOLDERS)}")

        def resolve_path(name: str, parent: str = root) -> str:
            return path_overrides.get(name) or f"{parent}/{name}"

        self.spark = spark
        self.root = root
        self.landing = resolve_path("landing")
        self.samples = resolve_path("samples")
        self.gold = resolve_path("gold")
        self.state = resolve_path("state")
        self.bronze = Table(
            spark, resolve_path("bronze"), "ingest_date date, source string"
        )
        self.silver = DatedTable(
            spark,
            resolve_path("silver"),
            "window_date date",
            _with_window_date,
            evolving=True,
        )
        self.features = Table(spark, resolve_path("features", self.gold))
        self.predictions = Table(spark, resolve_path("predictions", self.gold))
        self._further: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, **path_overrides: str) -> Warehouse:
        """Create an empty warehouse in shared scratch space, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark), **path_overrides)

    def table(self, name: str, partition_by: str = "") -> Table:
        """Return one of the four main tables by name, or an additional table under the root."""
        if name in MAIN_TABLES:
            return getattr(self, name)
        table = Table(self.spark, f"{self.root}/{name}", partition_by)
        return self._further.setdefault((name, partition_by), table)

    def dated_table(self, name: str, date_column: str) -> DatedTable:
        """Return an additional table under the root, partitioned by ``date_column``."""
        return DatedTable(self.spark, f"{self.root}/{name}", f"{date_column} date")

    def landed_posts(self) -> DataFrame:
        """Read all posts in the landing folder, with their ``landed_at`` timestamps."""
        return read_landed_posts(self.spark, self.landing)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job's progress and state."""
        return f"{self.state}/{job}"
