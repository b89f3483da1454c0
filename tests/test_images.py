import numpy as np
import pytest

from kiln.operators import images as IM
from kiln.operators.table_functions import register
from kiln.plans import images as IP
from tests import brute_images as R


def _arr(r):
    return np.array(r["data"], dtype=np.float32).reshape(r["height"], r["width"], r["channels"])


def test_folder_load_and_quarantine(spark, sf001, odd, tmp_path):
    for i, folder in enumerate((sf001, odd)):
        by_id, label = R.images(folder)
        rows = IP.image_folder_load(spark, folder, out_dir=str(tmp_path / f"f{i}")).collect()
        exp = {k: r for k, r in by_id.items() if R.valid(r)}
        assert {r["image_id"] for r in rows} == set(exp)
        for r in rows:
            e = exp[r["image_id"]]
            assert r["label"] == (label[e["folder"]] if e["folder"] is not None else -1)
            assert (r["split"], r["height"], r["width"], r["channels"], r["file_name"]) == (
                e["split"], e["height"], e["width"], e["channels"], e["file_name"])
        q = spark.read.parquet(str(tmp_path / f"f{i}" / "quarantine")).collect()
        assert {r["image_id"] for r in q} == {k for k, r in by_id.items() if not R.valid(r)}
        assert {r["reason"] for r in q} <= {"truncated"}


def test_decode_crop_flip_planes(spark, sf001):
    by_id, _ = R.images(sf001)
    dec = {r["image_id"]: r for r in IP.image_decode(spark, sf001).collect()}
    assert set(dec) == {k for k, r in by_id.items() if R.valid(r)}
    for k, r in dec.items():
        assert np.array_equal(_arr(r), R.decoded(by_id[k]))
    for r in IP.image_center_crop(spark, sf001).collect():
        src = R.decoded(by_id[r["image_id"]])
        h, w, _ = src.shape
        t, l = (h - 24) // 2, (w - 24) // 2
        assert np.array_equal(_arr(r), src[t:t + 24, l:l + 24, :])
    for r in IP.image_hflip(spark, sf001).collect():
        assert r["flipped"]
        assert np.array_equal(_arr(r), R.decoded(by_id[r["image_id"]])[:, ::-1, :])
    for r in IP.image_to_planes(spark, sf001).collect():
        src = R.decoded(by_id[r["image_id"]])
        if src.shape[2] == 3:
            exp = np.stack([src[:, :, 2], src[:, :, 1], src[:, :, 0]])
        else:
            exp = src[:, :, 0]
        assert list(r["shape"]) == list(exp.shape)
        assert np.array_equal(np.array(r["data"], dtype=np.float32), exp.reshape(-1))


def test_random_crop_is_a_window(spark, sf001):
    by_id, _ = R.images(sf001)
    a = {r["image_id"]: r for r in IP.image_random_crop(spark, sf001, seed=3).collect()}
    b = {r["image_id"]: r for r in IP.image_random_crop(spark, sf001, seed=3).repartition(3).collect()}
    for k, r in a.items():
        src = R.decoded(by_id[k])
        padded = np.pad(src, ((4, 4), (4, 4), (0, 0)))
        out = _arr(r)
        ok = any(np.array_equal(out, padded[t:t + 32, l:l + 32, :])
                 for t in range(padded.shape[0] - 31) for l in range(padded.shape[1] - 31))
        assert ok
        assert b[k]["data"] == r["data"]


def test_channel_stats_normalize_subtract(spark, sf001):
    by_id, _ = R.images(sf001)
    train = [R.decoded(r).astype(np.float64) for r in by_id.values() if R.valid(r) and r["split"] == "train"]
    stats = {(r["channels"], r["channel"]): r for r in IP.image_channel_stats(spark, sf001).collect()}
    for c in (1, 3):
        imgs = [t for t in train if t.shape[2] == c]
        for ch in range(c):
            v = np.concatenate([t[:, :, ch].reshape(-1) for t in imgs])
            s = stats[(c, ch)]
            assert s["n_pixels"] == v.size
            assert abs(s["mean"] - v.mean()) < 1e-6 and abs(s["std"] - v.std()) < 1e-6
    norm = {r["image_id"]: r for r in IP.image_normalize(spark, sf001).collect()}
    for k, r in list(norm.items())[:40]:
        src = R.decoded(by_id[k]).astype(np.float64)
        c = src.shape[2]
        exp = np.stack([(src[:, :, p] - stats[(c, p)]["mean"]) / stats[(c, p)]["std"] for p in range(c)], axis=2)
        assert np.allclose(_arr(r), exp, atol=1e-5)
    sub = {r["image_id"]: r for r in IP.image_subtract_mean(spark, sf001).collect()}
    for shape in {t.shape for t in train}:
        mean = np.mean([t for t in train if t.shape == shape], axis=0)
        for k, r in sub.items():
            if (r["height"], r["width"], r["channels"]) == shape:
                assert np.allclose(_arr(r), R.decoded(by_id[k]) - mean, atol=1e-5)


def test_resize_samples_pixel_centres(spark, sf001):
    by_id, _ = R.images(sf001)
    rows = IP.image_resize(spark, sf001, 20, 50).collect()
    assert {r["image_id"] for r in rows} == {k for k, r in by_id.items() if R.valid(r)}
    for r in rows[:20]:
        src, out = R.decoded(by_id[r["image_id"]]).astype(float), _arr(r)
        for y, x in ((0, 0), (7, 13), (19, 49), (11, 30)):
            fy, fx = max(0, (y + 0.5) * src.shape[0] / 20 - 0.5), max(0, (x + 0.5) * src.shape[1] / 50 - 0.5)
            exp = sum(src[min(int(fy) + a, src.shape[0] - 1), min(int(fx) + b, src.shape[1] - 1)]
                      * (fy % 1 if a else 1 - fy % 1) * (fx % 1 if b else 1 - fx % 1) for a in (0, 1) for b in (0, 1))
            np.testing.assert_allclose(out[y, x], exp, atol=1e-5)


def test_lighting_shifts_each_channel_by_one_value(spark, sf001):
    by_id, _ = R.images(sf001)
    shifts = []
    for r in IP.image_lighting(spark, sf001).collect():
        gap = _arr(r) - R.decoded(by_id[r["image_id"]])
        assert np.ptp(gap, axis=(0, 1)).max() < 1e-5
        shifts.append(gap[0, 0])
    # each shift is a mix of the three fixed directions with weights in [0, 0.1)
    weights = np.linalg.solve(np.array(IM.LIGHTING_EIGVEC) * IM.LIGHTING_EIGVAL, np.array(shifts, dtype=float).T)
    assert weights.min() > -1e-2 and weights.max() < 0.11 and np.std(weights) > 0.01


def test_jitter_blends_in_order(spark, sf001):
    by_id, _ = R.images(sf001)
    image = np.arange(12, dtype=np.float32).reshape(2, 2, 3)
    grey = image @ np.array([0.299, 0.587, 0.114], dtype=np.float32)
    np.testing.assert_allclose(IM._jitter(image, [0.5, 1, 1], [1, 2, 3]), image / 2, rtol=1e-5)
    np.testing.assert_allclose(IM._jitter(image, [1, 0.25, 1], [3, 1, 2]), image / 4 + 0.75 * grey.mean(), rtol=1e-5)
    np.testing.assert_allclose(IM._jitter(image, [1, 1, 0.0], [2, 3, 1]), np.repeat(grey[:, :, None], 3, axis=2), rtol=1e-5)
    rows = IP.image_color_jitter(spark, sf001).collect()
    assert len(rows) == sum(R.valid(r) and r["channels"] == 3 for r in by_id.values())
    assert any(not np.allclose(_arr(r), R.decoded(by_id[r["image_id"]])) for r in rows)


def test_only_image_ids_are_shuffled(spark, sf001):
    from kiln.plans.images import labelled_images

    plan = labelled_images(spark, sf001)[0].select(*IP.FOLDER_LOAD_COLUMNS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(image_id") == 1 and "SortMergeJoin" not in plan and "first(pixels" not in plan


def test_shards_round_trip(spark, sf001, tmp_path):
    by_id, label = R.images(sf001)
    rows = IP.image_shards_build(spark, sf001, block_size=7, out_dir=str(tmp_path / "s")).collect()
    exp = {k: r for k, r in by_id.items() if R.valid(r) and r["folder"] is not None}
    assert {r["image_id"] for r in rows} == set(exp)
    for r in rows:
        assert bytes(r["pixels"]) == exp[r["image_id"]]["pixels"] and r["label"] == label[exp[r["image_id"]]["folder"]]
    import pyarrow.parquet as pq, glob
    for f in glob.glob(str(tmp_path / "s" / "split=*" / "*.parquet")):
        assert pq.read_metadata(f).num_rows <= 7


def test_partition_stage(spark, sf001):
    by_id, _ = R.images(sf001)
    rows = IP.udtf_partition_stage(spark, sf001).collect()
    raw_valid = sum(1 for r in __import__("pyarrow.parquet", fromlist=["x"]).read_table(f"{sf001}/image_files.parquet").to_pylist() if R.valid(r))
    assert len(rows) == 2 * raw_valid
    for r in rows[:40]:
        x = np.frombuffer(by_id[r["image_id"]]["pixels"], np.uint8).reshape(r["height"], r["width"], r["channels"])
        assert bytes(r["pixels"]) == (x if r["variant"] == "stored" else x[:, ::-1]).tobytes()


def test_table_functions_follow_their_input(spark):
    register(spark)
    spark.createDataFrame([(g, k, b"ab") for g in "xyz" for k in range(5)], "g string, k int, pixels binary").createOrReplaceTempView("some_rows")
    rows = spark.sql("SELECT * FROM numbered(TABLE(some_rows) PARTITION BY g ORDER BY k DESC)")
    assert rows.columns == ["g", "k", "pixels", "number"] and sorted((r.g, r.k, r.number) for r in rows.collect()) == [(g, k, 5 - k) for g in "xyz" for k in range(5)]
    images = spark.sql("SELECT * FROM with_mirrored(TABLE(SELECT pixels, 1 AS height, 2 AS width, 1 AS channels, k FROM some_rows WHERE g = 'x' AND k < 2))")
    assert sorted((r.k, r.variant, bytes(r.pixels)) for r in images.collect()) == [(k, v, p) for k in range(2) for v, p in (("mirrored", b"ba"), ("stored", b"ab"))]
    with pytest.raises(Exception, match="no column channels"):
        spark.sql("SELECT * FROM with_mirrored(TABLE(some_rows))").collect()
