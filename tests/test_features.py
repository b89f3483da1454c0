import pytest

from kiln.plans import features as FP
from tests.oracle import check

CASES = [
    (FP.activations, FP.ELEMENTWISE_SQL, ["pred_id"]),
    (FP.probabilities, FP.SOFTMAX_SQL, ["pred_id"]),
    (FP.normalized_word_vectors, FP.NORMALIZE_SQL, ["word"]),
    (FP.reductions, FP.REDUCE_SQL, ["pred_id"]),
    (FP.pair_similarity, FP.SIMILARITY_SQL, ["pred_id"]),
    (FP.pair_combinations, FP.COMBINE_SQL, ["pred_id"]),
    (FP.scale_shift, FP.PROJECT_SQL, ["pred_id"]),
    (FP.elementwise_maths, FP.MATH_SQL, ["pred_id"]),
    (FP.assembled, FP.ASSEMBLE_SQL, ["pred_id"]),
    (FP.slice_and_pad, FP.SLICE_PAD_SQL, ["pred_id"]),
    (FP.prototype_distances, FP.PROTOTYPES_SQL, ["pred_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql, key):
    for folder in (sf001, odd):
        check(job(spark, folder), folder, sql, key)


def test_softmax_is_stable_for_large_scores(spark):
    import math
    from kiln.functions import arrays as A
    from kiln.operators import metrics as M
    df = spark.createDataFrame([([1000.0, 999.0, -1000.0],)], "scores array<double>")
    out = M.with_log_partition(df).select(A.softmax("scores", "lse").alias("p")).collect()[0]["p"]
    assert all(math.isfinite(v) for v in out) and abs(sum(out) - 1) < 1e-12
