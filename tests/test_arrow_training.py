import numpy as np

from kiln.operators import arrow_training as AT


def _rows(spark, n=5000):
    return spark.range(n).selectExpr("array(id % 7, id % 11, 1D) AS x", "CAST(id % 3 AS INT) AS y")


def _moments(w, x, y):
    return float(y.sum()), (x.T @ x).reshape(-1) + len(x) * w[:9], len(x)


def test_packed_rows_give_the_same_sums(spark):
    rows, w = _rows(spark), np.arange(9.0)
    plain = AT.batch_sums(rows.repartition(5), ["x", "y"], _moments, w)
    with AT.packed(rows.repartition(5)) as packed:
        assert packed.columns == [AT.PACKED] and packed.count() <= 5
        assert packed.rdd.getNumPartitions() == 1  # they are too small for more
        again = AT.batch_sums(packed, ["x", "y"], _moments, w)
    assert plain[0] == again[0] and plain[2] == again[2] == 5000
    np.testing.assert_allclose(plain[1], again[1])


def test_the_driver_gets_one_vector_however_many_tasks_there_are(spark, monkeypatch):
    got = []
    added = AT._added

    def counted(batches):
        batches = list(batches)
        got.append(sum(b.num_rows for b in batches))
        return added(batches)

    monkeypatch.setattr(AT, "_added", counted)
    size = 3 * AT.PIECE
    total = AT.record_sums(_rows(spark).repartition(40), lambda w, b: (0.0, np.full(size, float(b.num_rows)), b.num_rows), np.zeros(size))
    assert got == [4] and total[2] == 5000  # two values more than three pieces hold
    np.testing.assert_array_equal(total[1], np.full(size, 5000.0))


def test_no_rows_have_no_sums(spark):
    with AT.packed(_rows(spark, 0)) as packed:
        assert AT.batch_sums(packed, ["x", "y"], _moments, np.zeros(9))[2] == 0
