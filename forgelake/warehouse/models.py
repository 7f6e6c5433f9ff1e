"""Warehouse models over a data directory as lazy DataFrames, for jobs that do not materialize them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forgelake.sources.inputs import read_table
from forgelake.timeline import AS_OF
from forgelake.warehouse import cleaning, marts


@dataclass
class Models:
    """Expose each model as a property whose result matches a full build on ``as_of``."""

    spark: SparkSession
    data_dir: str
    as_of: date = AS_OF

    @cached_property
    def raw_repositories(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raw_repositories")

    @cached_property
    def raw_commits(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raw_commits")

    @cached_property
    def raw_pull_requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raw_pull_requests")

    @cached_property
    def raw_issues(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raw_issues")

    @cached_property
    def stg_repositories(self) -> DataFrame:
        return cleaning.clean_repositories(
            cleaning.get_active_repositories(self.raw_repositories), self.as_of
        )

    @cached_property
    def stg_commits(self) -> DataFrame:
        return cleaning.clean_commits(self.raw_commits)

    @cached_property
    def stg_pull_requests(self) -> DataFrame:
        return cleaning.clean_pull_requests(self.raw_pull_requests)

    @cached_property
    def stg_issues(self) -> DataFrame:
        return cleaning.clean_issues(self.raw_issues)

    @cached_property
    def latest_pull_requests(self) -> DataFrame:
        return cleaning.latest_pull_requests(self.raw_pull_requests)

    @cached_property
    def latest_issues(self) -> DataFrame:
        return cleaning.latest_issues(self.raw_issues)

    @cached_property
    def person_activities(self) -> DataFrame:
        return cleaning.person_activities(self.raw_commits, self.raw_pull_requests)

    @cached_property
    def dim_repository(self) -> DataFrame:
        return marts.build_repository_dimension(self.stg_repositories)

    @cached_property
    def dim_contributor(self) -> DataFrame:
        return marts.build_contributor_dimension(
            self.stg_commits, self.stg_pull_requests
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.build_date_dimension(self.spark, self.as_of)

    @cached_property
    def fact_repo_activity(self) -> DataFrame:
        return marts.daily_activity(self.stg_commits, self.stg_pull_requests)
