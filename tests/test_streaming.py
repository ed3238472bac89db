import os
import random

from pyspark.sql import functions as F

from reliefcast.operators import clean, revisions
from reliefcast.streaming.panel import run_clean_panel_stream
from reliefcast.streaming.revisions import run_latest_revisions_stream


def _split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet folders of shuffled rows (one batch each)."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // parts + 1)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{i:03d}"))


def _land(batch_folder, stream_in):
    """Make one written batch visible to the stream as plain files in its input folder."""
    os.makedirs(stream_in, exist_ok=True)
    for name in os.listdir(batch_folder):
        if name.endswith(".parquet"):
            os.link(os.path.join(batch_folder, name),
                    os.path.join(stream_in, os.path.basename(batch_folder) + name))


def _as_set(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_latest_revisions_stream_is_order_and_batch_independent_and_resumes(spark, data_root, scratch):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "circle_revisions.parquet"))
    src = src.unionByName(src.limit(5))  # exact repeats of messages
    landing = os.path.join(scratch, "in")
    _split_into_files(src, landing, 4, seed=1)
    files = [os.path.join(landing, p) for p in sorted(os.listdir(landing))]
    stream_in = os.path.join(scratch, "stream_in")
    # first run sees three of the four batches, the restart sees the rest
    for f in files[:3]:
        _land(f, stream_in)
    root = os.path.join(scratch, "state")
    run_latest_revisions_stream(spark, stream_in, root)
    for f in files[3:]:
        _land(f, stream_in)
    got = run_latest_revisions_stream(spark, stream_in, root)
    again = run_latest_revisions_stream(spark, stream_in, root)
    want = revisions.latest_revisions(src)
    cols = ["object_id", "date", "revision_id", "revised_at", "source", "max_rain", "mean_rain"]
    assert _as_set(got, cols) == _as_set(want, cols)
    assert _as_set(again, cols) == _as_set(want, cols)


def test_clean_panel_stream_equals_the_batch_clean_panel(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "circle_months.parquet"))
    # a conflicting repeat that arrives in a later batch than its original (made-up value)
    first = raw.limit(1)
    conflict = first.withColumn("sum_rain", F.col("sum_rain") + 1.0)
    src = raw.unionByName(conflict)
    batches = os.path.join(scratch, "batches")
    _split_into_files(src, batches, 3, seed=5)
    stream_in = os.path.join(scratch, "raw")
    for f in sorted(os.listdir(batches)):
        _land(os.path.join(batches, f), stream_in)
    got = run_clean_panel_stream(spark, stream_in, os.path.join(scratch, "state"))
    want = clean.clean_panel(src)
    cols = ["object_id", "date", "district", "mean_rain", "kits_required"]
    assert _as_set(got, cols) == _as_set(want, cols)
    key = first.select("object_id").first()[0]
    assert got.where(F.col("object_id") == key).join(
        first.select("object_id", F.to_date(F.regexp_replace("timeperiod", "_", "-"), "yyyy-M").alias("date")),
        ["object_id", "date"]).count() == 0
    quarantine = spark.read.parquet(os.path.join(scratch, "state", "quarantine"))
    assert quarantine.where(F.col("object_id") == key).count() >= 2


def test_clean_panel_stream_resumes_and_a_late_conflict_retracts_a_published_row(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "circle_months.parquet"))
    first = raw.limit(1)
    # made-up conflicting repeat of an already published circle-month, arriving after a restart
    conflict = first.withColumn("sum_rain", F.col("sum_rain") + 7.0)
    batches = os.path.join(scratch, "batches")
    _split_into_files(raw, batches, 2, seed=9)
    conflict.coalesce(1).write.parquet(os.path.join(batches, "part-late"))
    stream_in = os.path.join(scratch, "raw")
    names = sorted(os.listdir(batches))
    for f in names[:2]:
        _land(os.path.join(batches, f), stream_in)
    state = os.path.join(scratch, "state")
    before = run_clean_panel_stream(spark, stream_in, state)
    key = first.select("object_id", F.to_date(F.regexp_replace("timeperiod", "_", "-"), "yyyy-M").alias("date"))
    assert before.join(key, ["object_id", "date"]).count() == 1
    _land(os.path.join(batches, names[2]), stream_in)
    after = run_clean_panel_stream(spark, stream_in, state)
    want = clean.clean_panel(raw.unionByName(conflict))
    cols = ["object_id", "date", "district", "mean_rain", "kits_required"]
    assert _as_set(after, cols) == _as_set(want, cols)
    assert after.join(key, ["object_id", "date"]).count() == 0
