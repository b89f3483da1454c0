from kiln.operators.minibatches import train_in_order


def test_an_epoch_of_one_run_takes_one_job_for_the_same_batches(spark):
    rows = spark.range(100).selectExpr("id div 2 AS key", "id AS x").repartition(5).cache()  # keys come twice
    n = rows.count()
    look = lambda state, batch: (state + [(batch["step"].to_pylist(), batch["place"].to_pylist(), batch["x"].to_pylist())], 0.0, batch.num_rows)
    seen, jobs = [], []
    for known in (None, n):
        spark.sparkContext.setJobGroup(f"run-{known}", "")
        seen.append(train_in_order(rows, "key", 8, 3, 1, look, [], n_rows=known))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"run-{known}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows.unpersist()
    assert seen[0] == seen[1] and len(seen[1][1]) == 13
    assert jobs[1] < jobs[0] and jobs[1] <= 2
