"""Batch jobs over the raw sensor log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import ingest
from pulsekit.session import new_work_dir
from pulsekit.sinks import versioned
from pulsekit.sources.tables import read_sensor_logs
from pulsekit.streaming.topic import publish


def sensor_log_ingest(spark: SparkSession, root: str, start: str = ingest.START,
                      quarantine: str | None = None) -> DataFrame:
    """Timed readings per source group; rejected lines are written to a quarantine table."""
    logs = read_sensor_logs(spark, root)
    quarantine = quarantine or new_work_dir(spark, "log-quarantine")
    versioned.write_version(ingest.rejected_lines(logs, start), quarantine)
    return ingest.log_readings(logs, start)


def log_reading_quality(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reading_quality(read_sensor_logs(spark, root))


def sensor_log_publish(spark: SparkSession, root: str, start: str = ingest.START,
                       users_per_group: int = ingest.USERS_PER_GROUP, servers: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """Send every valid log reading as keyed JSON messages, to Kafka or to a folder of message files; returns them."""
    readings = ingest.log_readings(read_sensor_logs(spark, root), start)
    messages = ingest.fan_out(readings, users_per_group)
    publish(messages, servers, folder or f"{new_work_dir(spark, 'publish')}/topic")
    return messages
