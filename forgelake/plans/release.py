"""Stage writes to several tables before committing any, so that a failed build leaves published data unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from forgelake.scoring.metrics import repository_metrics
from forgelake.scoring.scores import leaderboard
from forgelake.session import run_concurrently
from forgelake.sources.tables import StagedWrite
from forgelake.warehouse import marts
from forgelake.warehouse.store import Warehouse


class Release:
    """A set of staged table writes, invisible to other readers until committed. ``release[name]`` reads staged data."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._drafts: dict[str, StagedWrite] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._drafts[name].rows

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` as the next version of a table and return the staged data."""
        self._drafts[name] = self._warehouse.table(name).draft(df)
        return self[name]

    def add_parents(self, repositories: DataFrame, as_of: date) -> None:
        """Stage the repository dimension from the cleaned ``repositories``, and the date dimension up to ``as_of``."""
        spark = self._warehouse.spark
        run_concurrently(
            spark,
            lambda: self.add(
                "dim_repository", marts.build_repository_dimension(repositories)
            ),
            lambda: self.add("dim_date", marts.build_date_dimension(spark, as_of)),
        )

    def add_activity_marts(self, as_of: date) -> None:
        """Stage the contributor dimension, the daily fact table and the leaderboard.

        The repository dimension and the cleaned commits and pull requests must already be staged.
        """
        commits = self["stg_commits"]
        pull_requests = self["stg_pull_requests"]

        def stage_fact_and_leaderboard() -> None:
            fact_df = self.add(
                "fact_repo_activity", marts.daily_activity(commits, pull_requests)
            )
            self.add(
                "scoring_repositories",
                leaderboard(repository_metrics(self["dim_repository"], fact_df, as_of)),
            )

        run_concurrently(
            self._warehouse.spark,
            stage_fact_and_leaderboard,
            lambda: self.add(
                "dim_contributor",
                marts.build_contributor_dimension(commits, pull_requests),
            ),
        )

    def commit(self) -> list[str]:
        """Commit the staged writes sequentially, with no Spark jobs in between, and return the table names."""
        for staged_write in self._drafts.values():
            staged_write.commit()
        return list(self._drafts)

    def discard(self) -> None:
        """Delete the staged writes without committing them."""
        for staged_write in self._drafts.values():
            staged_write.discard()
