"""Storage layout for a run's stage tables and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recoup import schemas
from recoup.sources import files, filesystem

TABLE_FORMATS = ("parquet", "csv")


class StageNotRunError(FileNotFoundError):
    """Raised when a stage's input is missing or incomplete."""

    def __init__(self, path: str, stage: str):
        super().__init__(
            f"{path} is missing or unfinished: run the {stage} stage first"
        )


@dataclass(frozen=True)
class StageTable:
    """An intermediate table passed between stages, stored as CSV if its path ends in ``.csv`` and as Parquet otherwise."""

    path: str
    schema: schemas.Schema
    stage: str

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        write = files.write_csv if self.path.endswith(".csv") else files.write_parquet
        write(df.select(*self.schema), self.path)
        return self.read(df.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema. An uncommitted write is treated as a missing table."""
        if filesystem.get_commit_time(spark, self.path) is None:
            raise StageNotRunError(self.path, self.stage)
        if self.path.endswith(".csv"):
            return files.read_csv(spark, self.path, self.schema)
        return spark.read.schema(schemas.to_ddl(self.schema)).parquet(self.path)


@dataclass(frozen=True)
class RunFolder:
    """A run's output directory, with stage tables directly under ``root`` and CSV reports under ``root/reports``."""

    root: str
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"the table format must be one of {TABLE_FORMATS}, not {self.table_format!r}"
            )

    @property
    def profiles(self) -> StageTable:
        return self._table("profiles", schemas.PROFILES, "profile")

    @property
    def offers(self) -> StageTable:
        return self._table("offers", schemas.OFFERS, "offer")

    @property
    def results(self) -> StageTable:
        return self._table("results", schemas.RESULTS, "experiment")

    @property
    def settings(self) -> str:
        """Path of the file that records the settings of the latest end-to-end run."""
        return filesystem.join(self.root, "settings.json")

    def report(self, name: str) -> str:
        return filesystem.join(self.root, "reports", f"{name}.csv")

    def _table(self, name: str, schema: schemas.Schema, stage: str) -> StageTable:
        return StageTable(
            filesystem.join(self.root, f"{name}.{self.table_format}"), schema, stage
        )
