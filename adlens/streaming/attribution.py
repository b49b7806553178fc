"""Click attribution kept up to date while log rows arrive, in any order and however late.

The streaming state holds one small row per session and second. Each batch writes the
moments that it changed, then credits the clicks of the sessions they belong to once more,
from all that is known of these sessions. A click credited before its impression arrived is
thus corrected by a later batch, and the latest batch with a click has its credit. Batches
write folders of their own, which a batch repeated after a restart replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.attribution import (
    CREDIT_KEYS, CREDIT_VALUES, MOMENT_KEYS, MOMENT_VALUES, credit_moments, one_row_per_click, session_moments,
)
from adlens.schema import LOG_SCHEMA
from adlens.streaming.reports import BATCH_COLUMN, read_latest, read_stream, start_updates


def _write_credits(output_path: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        moments, credits = f"{output_path}/moments", f"{output_path}/credits"
        changed.write.mode("overwrite").parquet(f"{moments}/{BATCH_COLUMN}={batch_id}")
        touched = spark.read.schema(changed.schema).parquet(f"{moments}/{BATCH_COLUMN}={batch_id}").select("sessionid").distinct()
        known = spark.read.parquet(moments).where(F.col(BATCH_COLUMN) <= batch_id).join(touched, "sessionid", "left_semi")
        latest = known.groupBy(*MOMENT_KEYS).agg(F.max_by(F.struct(*MOMENT_VALUES), BATCH_COLUMN).alias("now")).select(*MOMENT_KEYS, "now.*")
        credit_moments(latest).write.mode("overwrite").parquet(f"{credits}/{BATCH_COLUMN}={batch_id}")

    return write


def run_click_attribution(
    spark: SparkSession, log_path: str, output_path: str, checkpoint: str, interval: str | None = None, **stream_opts
) -> StreamingQuery:
    """Stream click credits from a folder of typed log files; a restart with the same folders goes on where it stopped."""
    stream = read_stream(spark, log_path, LOG_SCHEMA, **stream_opts)
    return start_updates(session_moments(stream), output_path, checkpoint, interval=interval, write_batch=_write_credits(output_path))


def read_click_attribution(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per click so far, with its current credit."""
    return one_row_per_click(read_latest(spark, f"{output_path}/credits", CREDIT_KEYS, CREDIT_VALUES))
