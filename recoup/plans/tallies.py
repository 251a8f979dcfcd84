"""Report aggregates shared across a run's stages, so that each stored table is aggregated only once."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from recoup.experiments.reports import Tally
from recoup.plans.run_folder import RunFolder
from recoup.sources.frames import create_small_df


@dataclass
class RunAggregates:
    """Aggregates of the stored tables, cached on first access. Create a new instance per run or restart to avoid stale values."""

    spark: SparkSession
    run: RunFolder

    @cached_property
    def profiles(self) -> DataFrame:
        """Borrower ``count`` per DPD bucket and risk tier, the two columns that determine the offer."""
        counts = (
            self.run.profiles.read(self.spark)
            .groupBy("dpd_bucket", "risk_tier")
            .count()
        )
        return create_small_df(
            self.spark, counts.collect(), dict(counts.dtypes)
        ).coalesce(1)

    @cached_property
    def results(self) -> Tally:
        return Tally.with_means(self.run.results.read(self.spark)).condensed()
