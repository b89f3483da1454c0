"""NumPy versions of the image rules, used as brute-force checks."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq


def images(folder):
    rows = pq.read_table(f"{folder}/image_files.parquet").to_pylist()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["image_id"], r)
    folders = sorted({r["folder"] for r in rows if r["folder"] is not None})
    label = {f: i + 1 for i, f in enumerate(folders)}
    return by_id, label


def valid(r):
    return len(r["pixels"]) == r["height"] * r["width"] * r["channels"]


def decoded(r):
    return (np.frombuffer(r["pixels"], dtype=np.uint8).astype(np.float32) / np.float32(255)).reshape(
        r["height"], r["width"], r["channels"])
