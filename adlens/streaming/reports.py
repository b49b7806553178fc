"""Structured Streaming versions of the reports and profiles.

Each job is a stateful streaming aggregation in ``update`` mode: the state
store (kept in the checkpoint folder) holds the running metrics per key, and
every micro-batch writes the keys it changed, with their new totals, to
``<output>/batch_id=<n>``. A replayed batch after a restart overwrites its own
folder, so nothing is counted twice; :func:`read_latest` reads the current
value of every key as the row of its latest batch.

The hourly report keys its state by (day, hour) without a watermark: that
state holds one row per hour ever seen (about 8,800 a year), so it never needs
eviction, and no row is dropped however late it arrives. A watermark would
also drop rows whose time does not parse, which must form their own group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from adlens.functions.common import normalize_keys
from adlens.functions.metrics import metric_aggregates
from adlens.operators.lookup import filter_has_app, with_app_name
from adlens.operators.reports import AREA_KEYS
from adlens.operators.tagging import BUILTIN_TAGGERS, tag_rows, with_primary_id
from adlens.schema import LOG_SCHEMA
from adlens.sources.log import ingest_raw_log, parse_request_time

BATCH_COLUMN = "batch_id"
FILES_PER_BATCH = 1000  # so that a backlog is worked off in several batches
LINE_SCHEMA = StructType([StructField("value", StringType(), True)])

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# State kept on local disk in RocksDB rather than in executor memory, so per-user
# tag state can grow past what the executors' heaps hold.
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: int | None = FILES_PER_BATCH,
    file_pattern: str | None = None,
) -> DataFrame:
    """A Parquet folder as a stream of rows; ``file_pattern`` restricts which files are read."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def _batch_writer(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_updates(
    aggregated: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    interval: str | None = None,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation, writing each batch's changed keys under ``output_path``.

    ``write_batch`` may do something else with them; it must bear a repeated batch.

    By default the query processes what is available and stops; with
    ``interval`` (such as ``"1 minute"``) it keeps running, one micro-batch per
    interval. Unless the application configuration names a state store, state
    goes to RocksDB (a setting the session keeps for later streams too).
    """
    spark = aggregated.sparkSession
    if not _state_store_chosen(spark):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch or _batch_writer(output_path))
    )
    if name:
        writer = writer.queryName(name)
    if interval:
        writer = writer.trigger(processingTime=interval)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _state_store_chosen(spark: SparkSession) -> bool:
    """True when the user set the state store explicitly in the application's configuration."""
    if spark.sparkContext.getConf().contains(STATE_STORE_CONF):
        return True
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    return spark.conf.get(STATE_STORE_CONF, default) not in (default, ROCKSDB_STATE_STORE)


def compact(
    spark: SparkSession, output_path: str, keys: list[str], values: list[str], compacted_path: str, earlier: str | None = None
) -> None:
    """Write the latest row of every key, with its batch, to a new place.

    :func:`read_latest` then reads that and the batches after it. Batches up to
    the newest one compacted are no longer needed; ``earlier`` is the previous
    compaction, if there was one.
    """
    written = _written(spark, output_path, earlier)
    newest = F.max_by(F.struct(BATCH_COLUMN, *values), F.col(BATCH_COLUMN)).alias("_v")
    written.groupBy(*keys).agg(newest).select(*keys, "_v.*").write.parquet(compacted_path)


def _written(spark: SparkSession, output_path: str, compacted_path: str | None) -> DataFrame:
    batches = spark.read.parquet(output_path)
    if not compacted_path:
        return batches
    compacted = spark.read.parquet(compacted_path)
    last = compacted.agg(F.max(BATCH_COLUMN)).first()[0]
    return compacted.unionByName(batches.where(F.col(BATCH_COLUMN) > (-1 if last is None else last)))


def read_latest(
    spark: SparkSession, output_path: str, keys: list[str], values: list[str], compacted_path: str | None = None
) -> DataFrame:
    """The latest written value of every key of a streaming report."""
    written = _written(spark, output_path, compacted_path)
    latest = written.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def area_report_updates(log_stream: DataFrame) -> DataFrame:
    """Running independent metrics per province and city."""
    return log_stream.groupBy(*normalize_keys(log_stream, AREA_KEYS)).agg(
        *metric_aggregates("independent")
    )


def hourly_report_updates(log_stream: DataFrame) -> DataFrame:
    """Running independent metrics per (day, hour) of request time; unparsable times in one group."""
    t = parse_request_time("requestdate")
    keyed = log_stream.withColumns({"day": F.to_date(t), "hour": F.hour(t)})
    return keyed.groupBy("day", "hour").agg(*metric_aggregates("independent"))


def app_report_updates(line_stream: DataFrame, apps: DataFrame) -> DataFrame:
    """Running exclusive metrics per resolved app name, from raw lines and a static dictionary."""
    typed = ingest_raw_log(line_stream)
    named = with_app_name(filter_has_app(typed), apps, out="_resolved")
    return named.groupBy(F.col("_resolved").alias("appname")).agg(*metric_aggregates("exclusive"))


def user_profile_updates(log_stream: DataFrame, apps, stop, districts) -> DataFrame:
    """Running tag weights per (user_id, tag), kept as streaming state."""
    keyed = with_primary_id(log_stream)
    tags = tag_rows(keyed, apps, stop, districts, BUILTIN_TAGGERS, carry=("user_id",))
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def run_area_report(
    spark: SparkSession, log_path: str, output_path: str, checkpoint: str,
    interval: str | None = None, **stream_opts,
) -> StreamingQuery:
    """Stream the area report from a folder of typed log files."""
    stream = read_stream(spark, log_path, LOG_SCHEMA, **stream_opts)
    return start_updates(area_report_updates(stream), output_path, checkpoint, interval=interval)


def run_hourly_report(
    spark: SparkSession, log_path: str, output_path: str, checkpoint: str,
    interval: str | None = None, **stream_opts,
) -> StreamingQuery:
    """Stream the hourly report from a folder of typed log files."""
    stream = read_stream(spark, log_path, LOG_SCHEMA, **stream_opts)
    return start_updates(hourly_report_updates(stream), output_path, checkpoint, interval=interval)


def run_app_report(
    spark: SparkSession, lines_path: str, apps: DataFrame, output_path: str, checkpoint: str,
    interval: str | None = None, **stream_opts,
) -> StreamingQuery:
    """Stream the exclusive app report from a folder of raw line tables and a static dictionary."""
    stream = read_stream(spark, lines_path, LINE_SCHEMA, **stream_opts)
    return start_updates(app_report_updates(stream, apps), output_path, checkpoint, interval=interval)


def run_user_profiles(
    spark: SparkSession, log_path: str, apps, stop, districts, output_path: str, checkpoint: str,
    interval: str | None = None, **stream_opts,
) -> StreamingQuery:
    """Stream per-user tag weights from a folder of typed log files and static dictionaries."""
    stream = read_stream(spark, log_path, LOG_SCHEMA, **stream_opts)
    updates = user_profile_updates(stream, apps, stop, districts)
    return start_updates(updates, output_path, checkpoint, interval=interval)

