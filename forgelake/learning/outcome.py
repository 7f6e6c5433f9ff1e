"""Result type for machine learning jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forgelake.session import create_local_df
from forgelake.sources.tables import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionResult:
    """Model ``predictions`` and their holdout ``quality`` metrics. A metric is None if there are no rows to evaluate."""

    predictions: DataFrame
    quality: dict[str, float | None]

    def reported(self, job_name: str, output_dir: str | None = None) -> DataFrame:
        """Log the metrics and return the predictions. If ``output_dir`` is set, write both there as tables."""
        logger.info("Held-out quality of %s: %s", job_name, self.quality)
        if output_dir is None:
            return self.predictions
        spark = self.predictions.sparkSession
        metrics_df = create_local_df(
            spark, list(self.quality.items()), "measure string, value double"
        )
        StoredTable(spark, f"{output_dir}/quality").replace(metrics_df)
        return (
            StoredTable(spark, f"{output_dir}/predictions")
            .replace(self.predictions)
            .read()
        )
