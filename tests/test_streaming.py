"""Streaming jobs equal their batch counterparts, whatever the trigger cuts,
file order or restarts."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from pulsekit.functions.decode import encode_reading
from pulsekit.operators.series import resolve_versions
import support

PARTS = 4


def _split_capture(spark, scratch):
    """The odd-rows capture cut into one file per arrival hour, in arrival
    order as a topic delivers it; late and early readings (by event time)
    and redelivered copies stay where they arrived."""
    src = spark.read.parquet(os.path.join(support.data_root("odd"), "sensor_messages.parquet"))
    staged = os.path.join(scratch, "staged")
    (src.withColumn("_f", F.date_format("arrival_ts", "yyyyMMddHH"))
     .repartition(2, "_f").write.partitionBy("_f").parquet(staged))
    files = []
    for part in sorted(glob.glob(os.path.join(staged, "_f=*"))):
        files += sorted(glob.glob(os.path.join(part, "*.parquet")))
    assert len(files) >= PARTS
    return src, files


def _feed(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(files[:upto]):
        target = os.path.join(folder, f"m-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(path, target)


def _rows(df, cols):
    return sorted(tuple(support._norm(r[c], 9) for c in cols) for r in df.select(*cols).collect())


def _landed_sizes(folder):
    """Bytes of the files of each topic, and of each file but for its last line."""
    found = {}
    for path in glob.glob(os.path.join(folder, "topic=*", "part=*", "*.txt")):
        with open(path, "rb") as lines:
            text = lines.read()
        found.setdefault(path.split("topic=")[1].split("/")[0], []).append((len(text), text[:-1].rfind(b"\n") + 1))
    return found


def test_writer_ids_compare_as_text(spark, scratch):
    from pulsekit.sinks.series import read_series, write_series
    for writer, avg in (("9", 90), ("10", 100)):
        rows = spark.sql(f"select 'u' uid, timestamp'2024-05-06 09:00:00' time, {avg} avg")
        write_series(rows, f"{scratch}/series", writer, 0, written_at="2024-05-06 09:00:02")
    assert [r["avg"] for r in read_series(spark, f"{scratch}/series").collect()] == [90]


@pytest.fixture(scope="module")
def in_folders(spark):
    """Small tables, the topic capture and the series table being folders of several files."""
    root, given = tempfile.mkdtemp(prefix="pulsekit-test-"), support.data_root("sf0.001")
    for path in glob.glob(f"{given}/*.parquet"):
        name = os.path.basename(path)
        if name in ("sensor_messages.parquet", "series_log.parquet"):
            spark.read.parquet(path).repartition(3).write.parquet(f"{root}/{name}")
        else:
            shutil.copy(path, root)
    return root
