"""Write job metrics, such as row counts or model accuracy, alongside the job's output."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, output_dir: str, **metrics: float | None) -> None:
    """Log the metrics and write them as a single JSON line to ``<output_dir>/report``."""
    log.info("%s: %s", output_dir, metrics)
    report_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(metrics)))
    report_df.write.mode("overwrite").text(f"{output_dir}/report")
