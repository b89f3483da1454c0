"""A keyed table in hash buckets, of which a change rewrites only those it touches.

    rows/<attempt>/bucket=<k>/    rows of bucket k as one attempt to change it left them
    snapshots/<n>-<attempt>/      for every bucket, the attempt that its rows are in

Readers take the finished snapshot with the highest n. Files are never changed once written, and
what an attempt without a finished snapshot left behind is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The row of a snapshot with this bucket holds the number of buckets and the columns.
_LAYOUT = -1


@dataclass
class BucketedTable:
    """``buckets`` counts for a new table; an existing one keeps its own number."""

    spark: SparkSession
    root: str
    keys: Sequence[str]
    buckets: int = 32

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def snapshot(self) -> tuple[int, dict[int, str], StructType | None]:
        """(number, attempt by bucket, columns) of the newest finished snapshot; number -1 without one."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self._path("snapshots"))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        done = [p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        if not done:
            return -1, {}, None
        newest = max(done, key=lambda name: (int(name.partition("-")[0]), name))
        places = {r["bucket"]: r["place"] for r in self.spark.read.parquet(self._path(f"snapshots/{newest}")).collect()}
        n, _, columns = places.pop(_LAYOUT).partition(" ")
        self.buckets = int(n)
        return int(newest.partition("-")[0]), places, StructType.fromJson(json.loads(columns))

    def _rows(self, places: dict[int, str], columns: StructType) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*(self._path(f"rows/{attempt}/bucket={k}") for k, attempt in sorted(places.items())))

    def read(self) -> DataFrame:
        number, places, columns = self.snapshot()
        if columns is None:
            raise FileNotFoundError(f"no snapshot under {self._path('snapshots')}")
        return self._rows(places, columns)

    def merge(self, rows: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Folds ``rows`` into the table. ``fold`` gets the old and new rows of some buckets together and returns
        what they become, with the same columns; rows that share the keys are always in one bucket."""
        number, places, _ = self.snapshot()
        attempt = uuid.uuid4().hex
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        arrived = self._path(f"arrived/{attempt}")
        rows.write.parquet(arrived)
        new = self.spark.read.schema(rows.schema).parquet(arrived)
        touched = {r["bucket"] for r in new.select(bucket).distinct().collect()}
        if touched:
            old = self._rows({k: a for k, a in places.items() if k in touched}, new.schema)
            merged = fold(old.unionByName(new)).select("*", bucket)
            merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(self._path(f"rows/{attempt}"))
        layout = (_LAYOUT, f"{self.buckets} {new.schema.json()}")
        manifest = [layout, *(places | dict.fromkeys(touched, attempt)).items()]
        self.spark.createDataFrame(manifest, "bucket int, place string").coalesce(1).write.parquet(self._path(f"snapshots/{number + 1}-{attempt}"))
