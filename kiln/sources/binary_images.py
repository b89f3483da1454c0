"""Readers for the classic binary image formats, as Spark Python data sources.

IDX (big-endian int32 magic, count and dimensions, then one byte per pixel or label) and
CIFAR fixed-width records (one label byte, then the red, green and blue planes) are single
large files. The readers check headers and sizes once on the driver, then hand out record
ranges as input partitions; every task opens the file through Arrow's file systems (local,
HDFS or object stores), seeks to its range and decodes only those records.

Usage::

    register(spark)
    spark.read.format("idx_images").option("labels", labels_path).load(images_path)
    spark.read.format("cifar_records").load(path)
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

IDX_IMAGES_MAGIC = 2051
IDX_LABELS_MAGIC = 2049
CIFAR_SIDE = 32
CIFAR_RECORD = 1 + 3 * CIFAR_SIDE * CIFAR_SIDE


def filesystem_of(path: str):
    """(filesystem, path in it); ``path`` may be a URI."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _size(path: str) -> int:
    filesystem, p = filesystem_of(path)
    return filesystem.get_file_info(p).size


def _read_at(path: str, offset: int, length: int) -> bytes:
    filesystem, p = filesystem_of(path)
    with filesystem.open_input_file(p) as f:
        f.seek(offset)
        return f.read(length)


@dataclass
class RecordRange(InputPartition):
    """Records start..stop of one file; ``base`` records lie in the files before it."""

    start: int
    stop: int
    file: int
    base: int


def _ranges(counts: list[int], per: int) -> list[RecordRange]:
    parts, base = [], 0
    for file, n in enumerate(counts):
        parts += [RecordRange(start, min(start + per, n), file, base) for start in range(0, n, per)]
        base += n
    return parts or [RecordRange(0, 0, 0, 0)]


class IdxReader(DataSourceReader):
    def __init__(self, options):
        self.images = [p for p in options["path"].split(",") if p]
        self.labels = [p for p in options["labels"].split(",") if p]
        self.per = int(options.get("recordsPerPartition", "20000"))
        if len(self.images) != len(self.labels):
            raise ValueError(f"{len(self.images)} image files but {len(self.labels)} label files")
        self.shapes = [self._shape(i, l) for i, l in zip(self.images, self.labels)]

    @staticmethod
    def _shape(images: str, labels: str) -> tuple[int, int, int]:
        magic, n, rows, cols = struct.unpack(">iiii", _read_at(images, 0, 16))
        if magic != IDX_IMAGES_MAGIC:
            raise ValueError(f"{images}: image magic {magic}, expected {IDX_IMAGES_MAGIC}")
        label_magic, n_labels = struct.unpack(">ii", _read_at(labels, 0, 8))
        if label_magic != IDX_LABELS_MAGIC:
            raise ValueError(f"{labels}: label magic {label_magic}, expected {IDX_LABELS_MAGIC}")
        if n != n_labels:
            raise ValueError(f"{images}: {n} images but {n_labels} labels")
        if _size(images) != 16 + n * rows * cols or _size(labels) != 8 + n:
            raise ValueError(f"{images}: file sizes do not match the counts in their headers")
        return n, rows, cols

    def partitions(self):
        return _ranges([n for n, _, _ in self.shapes], self.per)

    def read(self, partition: RecordRange):
        count = partition.stop - partition.start
        if count <= 0:
            return
        _, rows, cols = self.shapes[partition.file]
        size = rows * cols
        pixels = _read_at(self.images[partition.file], 16 + partition.start * size, count * size)
        labels = _read_at(self.labels[partition.file], 8 + partition.start, count)
        for k in range(count):
            yield (partition.base + partition.start + k, labels[k] + 1, pixels[k * size : (k + 1) * size])


class IdxImages(DataSource):
    """IDX image and label files as (record, label, pixels); labels get + 1. Several files are
    given as comma-separated lists and numbered on."""

    @classmethod
    def name(cls):
        return "idx_images"

    def schema(self):
        return "record int, label int, pixels binary"

    def reader(self, schema):
        return IdxReader(self.options)


class CifarReader(DataSourceReader):
    def __init__(self, options):
        self.paths = [p for p in options["path"].split(",") if p]
        self.per = int(options.get("recordsPerPartition", "10000"))
        self.counts = []
        for p in self.paths:
            size = _size(p)
            if size % CIFAR_RECORD:
                raise ValueError(f"{p}: {size} bytes is not a whole number of {CIFAR_RECORD}-byte records")
            self.counts.append(size // CIFAR_RECORD)

    def partitions(self):
        return _ranges(self.counts, self.per)

    def read(self, partition):
        count = partition.stop - partition.start
        if count <= 0:
            return
        raw = _read_at(self.paths[partition.file], partition.start * CIFAR_RECORD, count * CIFAR_RECORD)
        rec = np.frombuffer(raw, dtype=np.uint8).reshape(count, CIFAR_RECORD)
        plane = CIFAR_SIDE * CIFAR_SIDE
        for k in range(count):
            r, g, b = rec[k, 1 : 1 + plane], rec[k, 1 + plane : 1 + 2 * plane], rec[k, 1 + 2 * plane :]
            bgr = np.stack([b, g, r], axis=1).reshape(-1)
            yield (partition.base + partition.start + k, int(rec[k, 0]) + 1, bgr.tobytes())


class CifarRecords(DataSource):
    """Fixed-width colour records as (record, label, pixels): label byte + 1, pixels
    interleaved B, G, R; a file whose length is not a whole number of records is an error."""

    @classmethod
    def name(cls):
        return "cifar_records"

    def schema(self):
        return "record int, label int, pixels binary"

    def reader(self, schema):
        return CifarReader(self.options)


def register(spark: SparkSession) -> None:
    from kiln.session import ship_package

    ship_package(spark)
    spark.dataSource.register(IdxImages)
    spark.dataSource.register(CifarRecords)
