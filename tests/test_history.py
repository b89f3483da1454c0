import pytest
from pyspark.sql import functions as F

from kiln.plans import history as H
from kiln.plans import training as T
from tests.oracle import check

CASES = [
    (H.history, H.HISTORY_SQL, ["run_id", "split", "tag", "step"]),
    (H.run_summary, H.RUN_SUMMARY_SQL, ["run_id"]),
    (H.lr_schedule, H.LR_SCHEDULE_SQL, ["step"]),
    (H.value_histogram, H.HISTOGRAM_SQL, ["split", "tag", "bucket_limit"]),
    (T.sample_batches, T.BATCH_SAMPLES_SQL, ["pred_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql, key):
    for folder in (sf001, odd):
        check(job(spark, folder), folder, sql, key, rtol=1e-9)


def test_history_table_equals_history(spark, sf001, tmp_path):
    a, b = (sorted(map(repr, df.collect())) for df in (H.history_table(spark, sf001, out_dir=str(tmp_path / "h")), H.history(spark, sf001)))
    assert a == b


def test_restarts_of_a_run(spark, tmp_path):
    # made-up log: steps 1 2 3, back to 2, then 3 logged twice at the same time with two losses
    steps = [(1, 1.0), (2, 0.9), (3, 0.8), (2, 0.85), (3, 0.7), (3, 0.6)]
    at = ["00:01", "00:02", "00:03", "00:04", "00:05", "00:05"]
    rows = [("a", "train", "Loss", s, v, f"2026-01-01 {t}:00") for (s, v), t in zip(steps, at)]
    log = spark.createDataFrame(rows, "run_id string, split string, tag string, step long, value double, wall_time string")
    log.withColumn("wall_time", F.to_timestamp("wall_time")).write.parquet(str(tmp_path / "train_scalars.parquet"))
    found = H.run_summary(spark, str(tmp_path)).first()
    assert (found["last_step"], found["restarts"], found["n_steps"]) == (3, 2, 3)


def test_histogram_limits():
    lim = H.histogram_limits()
    assert len(lim) == 1549 and lim[774] == 0.0 and lim[775] == 1e-12
