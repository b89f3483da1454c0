import pytest

from kiln.plans import evaluation as E
from tests.oracle import check

CASES = [
    (E.top1_by_model, E.TOP1_BY_MODEL_SQL, ["model"]),
    (E.top5_by_model, E.TOP5_BY_MODEL_SQL, ["model"]),
    (E.mae_by_model, E.MAE_BY_MODEL_SQL, ["model"]),
    (E.validate_by_model, E.VALIDATION_BY_MODEL_SQL, ["model"]),
    (E.predicted_class_counts, E.PREDICTED_CLASS_COUNTS_SQL, ["model", "predicted"]),
    (E.predicted_class, E.PREDICTED_CLASS_SQL, ["pred_id"]),
    (E.within_class_range, E.CLASS_RANGE_SQL, ["pred_id"]),
    (E.predicted_class_titles, E.CLASS_TITLES_SQL, ["pred_id"]),
    (E.best_k_classes, E.BEST_K_CLASSES_SQL, ["pred_id", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql, key):
    for folder in (sf001, odd):
        check(job(spark, folder), folder, sql, key)
