import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from kiln.operators import nms
from kiln.operators.nms import greedy_keep
from kiln.plans import trees as TP
from tests.oracle import check


def _iou(a, b):
    w = min(a[2], b[2]) - max(a[0], b[0]) + 1
    h = min(a[3], b[3]) - max(a[1], b[1]) + 1
    if w < 0 or h < 0:
        return 0.0
    aa = (a[2] - a[0] + 1) * (a[3] - a[1] + 1)
    ab = (b[2] - b[0] + 1) * (b[3] - b[1] + 1)
    return w * h / (aa + ab - w * h)


def _brute(rows, thresh):
    groups = {}
    for r in rows:
        if r["score"] is None or r["x2"] < r["x1"] or r["y2"] < r["y1"]:
            continue
        groups.setdefault((r["image_id"], r["class_id"]), []).append(r)
    out = {}
    for g in groups.values():
        g.sort(key=lambda r: (-r["score"], r["det_id"]))
        kept = []
        for r in g:
            box = [float(r[c]) for c in ("x1", "y1", "x2", "y2")]
            if all(_iou(k[1], box) <= thresh for k in kept):
                kept.append((r, box))
        for rank, (r, _) in enumerate(kept, 1):
            out[r["det_id"]] = rank
    return out


def test_box_nms_matches_brute_force(spark, sf001, odd, tmp_path):
    for i, folder in enumerate((sf001, odd)):
        rows = pq.read_table(f"{folder}/detections.parquet").to_pylist()
        got = {r["det_id"]: r["rank"] for r in TP.box_nms(spark, folder, out_dir=str(tmp_path / f"q{i}")).collect()}
        assert got == _brute(rows, 0.4)
        q = spark.read.parquet(str(tmp_path / f"q{i}" / "quarantine")).count()
        assert q == sum(1 for r in rows if r["score"] is None or r["x2"] < r["x1"] or r["y2"] < r["y1"])


def test_greedy_keep_identical_boxes():
    x = np.array([0.0, 0.0, 50.0]); y = np.array([0.0, 0.0, 50.0])
    kept = greedy_keep(x, y, x + 10, y + 10, np.array([1, 0, 2]), 0.4)
    assert kept == [1, 2]


def _boxes(n_groups: int, n: int) -> pd.DataFrame:
    rng = np.random.default_rng(3)
    m = n_groups * n
    x, y = rng.uniform(0, 40, (2, m)).astype(np.float32)
    boxes = pd.DataFrame({"det_id": np.arange(m), "image_id": np.arange(m) // (2 * n), "class_id": (np.arange(m) // n % 2).astype(np.int32),
                          "x1": x, "y1": y, "x2": x + 20, "y2": y + 20, "score": rng.integers(0, 5, m).astype(np.float32)})
    return boxes.sort_values(["image_id", "class_id", "score", "det_id"], ascending=[True, True, False, True], ignore_index=True)


def test_groups_of_a_batch_are_suppressed_together(monkeypatch):
    calls = []
    monkeypatch.setattr(nms, "greedy_keep", lambda *args: calls.append(1) or greedy_keep(*args))
    boxes = _boxes(200, 6)
    got = pd.concat(nms._suppress_sorted(0.4)([boxes]))
    assert dict(zip(got["det_id"], got["rank"])) == _brute(boxes.to_dict("records"), 0.4)
    assert len(calls) == 2  # whole groups, and the last one, which the next batch could go on with


def test_groups_are_cut_by_batches_anywhere():
    boxes = _boxes(5, 9)
    for size in (1, 4, 9, 20):
        got = pd.concat(nms._suppress_sorted(0.4)(boxes[i:i + size] for i in range(0, len(boxes), size)))
        assert dict(zip(got["det_id"], got["rank"])) == _brute(boxes.to_dict("records"), 0.4)


def test_boxes_without_image_or_class_are_not_kept(spark):
    rows = [(1, 7, 1, 0.9), (1, 7, 1, 0.9), (2, None, 1, 0.8), (3, 7, None, 0.7), (4, None, None, None), (5, 8, 2, 0.6)]
    boxes = spark.createDataFrame([(d, i, c, 0.0, 0.0, 9.0, 9.0, s) for d, i, c, s in rows],
                                  "det_id long, image_id long, class_id int, x1 float, y1 float, x2 float, y2 float, score float")
    kept, quarantine = nms.suppress(boxes)
    assert sorted((r["det_id"], r["rank"]) for r in kept.collect()) == [(1, 1), (5, 1)]
    assert [r["det_id"] for r in quarantine.collect()] == [4]
    assert nms.suppress(boxes.limit(0))[0].collect() == []


def test_align_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        check(TP.tree_lines_align(spark, folder), folder, TP.ALIGN_SQL, ["split", "line_no"])


def test_tree_encode_structure(spark, sf001):
    samples = {(r["split"], r["line_no"]): r for r in TP.tree_lines_align(spark, sf001).collect()}
    rows = TP.tree_encode(spark, sf001).collect()
    longest = max(r["n_nodes"] for r in rows)
    for r in rows:
        p = samples[(r["split"], r["line_no"])]["parents"]
        tree = r["tree"]
        assert len(tree) == longest and r["n_nodes"] == len(p) + 1
        assert tree[0]["tag"] == -1 and tree[0]["left"] == p.index(0) + 2
        leaves = [j for j in range(1, len(p) + 1) if j not in p]
        for j in range(1, len(p) + 1):
            kids = [k + 1 for k in range(1, len(p) + 1) if p[k - 1] == j]
            node = tree[j]
            assert [node["left"], node["right"]][: len(kids)] == kids[:2]
            assert node["tag"] == (leaves.index(j) + 1 if j in leaves else 0)
        assert all(t["left"] == -1 for t in tree[r["n_nodes"]:])


def test_embedding_table(spark, sf001):
    rows = TP.embedding_table(spark, sf001, index_from=3).collect()
    words = sorted({w for r in pq.read_table(f"{sf001}/tree_lines.parquet").to_pylist() if r["file"] == "sents"
                    for w in r["content"].rstrip(" ").split(" ")}, key=lambda w: w.encode())
    by_index = {r["index"]: r for r in rows}
    assert sorted(by_index) == list(range(1, len(words) + 3))
    assert by_index[1]["word"] is None and by_index[2]["word"] is None
    assert [by_index[i + 3]["word"] for i in range(len(words))] == words
    wv = {r["word"]: r["vector"] for r in pq.read_table(f"{sf001}/word_vectors.parquet").to_pylist()}
    for r in rows:
        v = wv.get(r["word"])
        good = v is not None and len(v) == 50 and not any(x != x for x in v)
        assert r["found"] == good and len(r["vector"]) == 50
        if good:
            assert np.allclose(r["vector"], v)
        else:
            assert all(-0.05 <= x < 0.05 for x in r["vector"])
