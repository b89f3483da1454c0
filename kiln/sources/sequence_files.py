"""Hadoop sequence files as a Spark data source, and labelled images stored in them.

A sequence file is a row of records, each a key and a value, with a marker of 16 random bytes every
now and then. Large files are cut into ranges; a task looks for the first marker in its range and reads
on until it meets one beyond it, so every record is read once however many tasks share a file.

    register(spark)
    spark.read.format("sequence_files").load(path)     # file, position, key, value, problem
    rows.select("key", "value").write.format("sequence_files").mode("append").save(path)

Reads keys and values of the classes Text and BytesWritable, plain or compressed by record or by
block with zlib, gzip or bzip2. Writes plain files of Text.
"""

from __future__ import annotations

import bz2
import io
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from kiln.session import ship_package
from kiln.sources.binary_images import filesystem_of

SCHEMA = "file string, position bigint, key binary, value binary, problem string"
PACKAGE = "org.apache.hadoop.io."
ESCAPE = b"\xff\xff\xff\xff"
#: A marker follows after so many bytes of records.
MARKER_BYTES = 100_000
#: Bytes of records handed to Spark at once.
BATCH_BYTES = 1 << 22

_unzip = lambda data: zlib.decompress(data, wbits=47)  # zlib or gzip, whichever the header says
_CODECS: dict[str, Callable[[bytes], bytes]] = {
    PACKAGE + "compress.DefaultCodec": _unzip, PACKAGE + "compress.GzipCodec": _unzip, PACKAGE + "compress.BZip2Codec": bz2.decompress,
}


class CutOff(Exception):
    """The file ends within a record."""


def _exactly(f: io.BufferedIOBase, n: int) -> bytes:
    data = f.read(n)
    if len(data) < n:
        raise CutOff
    return data


def _read_number(f: io.BufferedIOBase) -> int:
    """A length in one byte, or after a byte that says in how many more."""
    first = struct.unpack("b", _exactly(f, 1))[0]
    if first >= -112:
        return first
    return int.from_bytes(_exactly(f, -112 - first), "big")


def _number(n: int) -> bytes:
    if n < 128:
        return bytes([n])
    data = n.to_bytes((n.bit_length() + 7) // 8, "big")
    return struct.pack("b", -112 - len(data)) + data


def _text(data: bytes) -> bytes:
    return _number(len(data)) + data


def _content(kind: str, data: bytes) -> bytes:
    """What a stored key or value of class ``kind`` holds."""
    if kind == PACKAGE + "BytesWritable":
        return data[4: 4 + struct.unpack(">i", data[:4])[0]]
    f = io.BytesIO(data)
    return _exactly(f, _read_number(f))


@dataclass
class Header:
    key: str
    value: str
    by_block: bool
    unpack: Callable[[bytes], bytes] | None
    marker: bytes
    end: int

    @classmethod
    def of(cls, f: io.BufferedIOBase, path: str) -> Header:
        if (magic := f.read(4)) != b"SEQ\x06":
            raise ValueError(f"{path}: starts with {magic!r}, not with that of a sequence file of version 6")
        text = lambda: _exactly(f, _read_number(f)).decode()
        key, value = text(), text()
        compressed, by_block = _exactly(f, 2)
        codec = text() if compressed else None
        for kind in (key, value):
            if kind not in (PACKAGE + "Text", PACKAGE + "BytesWritable"):
                raise ValueError(f"{path}: holds {kind}; Text and BytesWritable can be read")
        if codec and codec not in _CODECS:
            raise ValueError(f"{path}: is compressed with {codec}; {', '.join(_CODECS)} can be read")
        for _ in range(2 * struct.unpack(">i", _exactly(f, 4))[0]):
            text()
        return cls(key, value, bool(by_block), _CODECS[codec] if codec else None, _exactly(f, 16), f.tell())


def _find(f: io.BufferedIOBase, marker: bytes, end: int) -> int | None:
    """Goes to the end of the next marker that begins before ``end``; returns where it begins."""
    wanted, at, kept = ESCAPE + marker, f.tell(), b""
    while data := f.read(1 << 20):
        kept += data
        place = kept.find(wanted)
        if place >= 0:
            f.seek(at + place + len(wanted))
            return at + place if at + place < end else None
        at += len(kept) - min(len(kept), len(wanted) - 1)
        kept = kept[-(len(wanted) - 1):]
        if at >= end:
            return None
    return None


def _block(f: io.BufferedIOBase, header: Header) -> Iterator[tuple[bytes, bytes]]:
    n = _read_number(f)
    buffers = [_exactly(f, _read_number(f)) for _ in range(4)]
    key_sizes, keys, value_sizes, values = (io.BytesIO(header.unpack(b)) for b in buffers)
    for _ in range(n):
        yield keys.read(_read_number(key_sizes)), values.read(_read_number(value_sizes))


def read_range(f: io.BufferedIOBase, path: str, start: int, end: int) -> Iterator[tuple[int, bytes | None, bytes | None, str | None]]:
    """(position, key, value, problem) of the records that follow the markers in this range, and
    in the first range also of those before any marker. A cut-off record has only a problem."""
    f.seek(0)
    header = Header.of(f, path)
    if start > 0:
        f.seek(max(start, header.end))
        if _find(f, header.marker, end) is None:
            return
    while True:
        at = f.tell()
        try:
            size = f.read(4)
            if not size:
                return
            if len(size) < 4:
                raise CutOff
            if size == ESCAPE:
                if _exactly(f, 16) != header.marker:
                    yield at, None, None, "not a record"
                    return
                if at >= end:
                    return
                if header.by_block:
                    for key, value in _block(f, header):
                        yield at, _content(header.key, key), _content(header.value, value), None
                continue
            whole, key_size = struct.unpack(">i", size)[0], struct.unpack(">i", _exactly(f, 4))[0]
            if not 0 <= key_size <= whole:
                yield at, None, None, "not a record"
                return
            key, value = _exactly(f, key_size), _exactly(f, whole - key_size)
            yield at, _content(header.key, key), _content(header.value, header.unpack(value) if header.unpack else value), None
        except CutOff:
            yield at, None, None, "the file ends within this record"
            return


@dataclass
class FileRange(InputPartition):
    path: str
    start: int
    end: int


class SequenceReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        from pyarrow import fs

        self.parts, size = [], int(options.get("bytesPerPartition", 128 << 20))
        for path in filter(None, options["path"].split(",")):
            filesystem, place = filesystem_of(path)
            if filesystem.get_file_info(place).type == fs.FileType.Directory:
                found = filesystem.get_file_info(fs.FileSelector(place))
                prefix = path.rstrip("/")
                files = sorted((f"{prefix}/{i.base_name}", i.size) for i in found if i.is_file and i.base_name[0] not in "._")
            else:
                files = [(path, filesystem.get_file_info(place).size)]
            self.parts += [FileRange(p, start, min(start + size, n)) for p, n in files for start in range(0, n, size)]

    def partitions(self) -> list[FileRange]:
        return self.parts or [FileRange("", 0, 0)]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        filesystem, place = filesystem_of(partition.path)
        names = ["file", "position", "key", "value", "problem"]
        kinds = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.string()]
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        with filesystem.open_input_file(place) as raw:
            rows, size = [], 0
            for row in read_range(io.BufferedReader(raw, 1 << 20), partition.path, partition.start, partition.end):
                rows.append((partition.path, *row))
                size += len(row[1] or b"") + len(row[2] or b"")
                if size > BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class SequenceWriter(DataSourceWriter):
    """Every task writes one file to a folder of this write alone; the finished ones are moved
    to their place together."""

    def __init__(self, options: dict) -> None:
        self.path = options["path"].rstrip("/")
        self.own = f"_writing-{uuid.uuid4().hex}"

    def write(self, rows: Iterator) -> Written:
        filesystem, folder = filesystem_of(self.path)
        name, f, marker, since = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.seq", None, os.urandom(16), 0
        for row in rows:
            if f is None:
                filesystem.create_dir(f"{folder}/{self.own}", recursive=True)
                f = filesystem.open_output_stream(f"{folder}/{self.own}/{name}")
                kind = _text((PACKAGE + "Text").encode())
                f.write(b"SEQ\x06" + kind + kind + bytes(2) + bytes(4) + marker)
            key, value = (_text(bytes(row[c])) for c in ("key", "value"))
            if since > MARKER_BYTES:
                f.write(ESCAPE + marker)
                since = 0
            f.write(struct.pack(">ii", len(key) + len(value), len(key)) + key + value)
            since += len(key) + len(value)
        if f is not None:
            f.close()
        return Written(name if f is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        filesystem, folder = filesystem_of(self.path)
        filesystem.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.name:
                filesystem.move(f"{folder}/{self.own}/{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        """What was written stays in its folder, which readers skip."""


class SequenceFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sequence_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> SequenceReader:
        return SequenceReader(self.options)

    def writer(self, schema, overwrite: bool) -> SequenceWriter:
        if overwrite:
            raise ValueError("sequence files can only be appended")
        return SequenceWriter(self.options)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(SequenceFiles)


def write_image_records(images: DataFrame, path: str) -> None:
    """Stores ``images`` (file_name, label, height, width, pixels) as training clusters exchange them: the key
    is the name, a line feed and the label; the value is width and height in four bytes each, then the pixels."""
    register(images.sparkSession)
    four = lambda c: F.unhex(F.lpad(F.hex(c), 8, "0"))
    images.select(
        F.encode(F.concat_ws("\n", "file_name", F.col("label").cast("string")), "utf-8").alias("key"), F.concat(four("width"), four("height"), "pixels").alias("value"),
    ).write.format("sequence_files").mode("append").save(path)


def read_image_records(spark: SparkSession, path: str, bytes_per_partition: int = 128 << 20) -> tuple[DataFrame, DataFrame]:
    """(images, problems) from records as ``write_image_records`` stores them.

    Images have name, label, height, width and pixels; the name is null where a key holds only
    a label. Problems name the file, the position and what is wrong: a record cut off by the end
    of its file, a label that is no number, or pixels that don't fill height times width evenly.
    """
    register(spark)
    records = spark.read.format("sequence_files").option("bytesPerPartition", str(bytes_per_partition)).load(path)
    key = F.decode("key", "utf-8")
    four = lambda at: F.conv(F.hex(F.substring("value", at, 4)), 16, 10).cast("long")
    read = records.select(
        "file", "position", "problem", F.when(F.contains(key, F.lit("\n")), F.regexp_extract(key, r"(?s)^(.*)\n", 1)).alias("name"),
        F.regexp_extract(key, r"([^\n]*)$", 1).try_cast("int").alias("label"), four(5).alias("height"), four(1).alias("width"),
        F.expr("substring(value, 9)").alias("pixels"),
    )
    area = F.col("height") * F.col("width")
    whole = (F.octet_length("pixels") > 0) & (F.col("height") > 0) & (F.col("width") > 0) & (F.octet_length("pixels") >= area) & (F.octet_length("pixels") % F.greatest(area, F.lit(1)) == 0)
    problem = F.coalesce("problem", F.when(F.col("label").isNull(), "no label"), F.when(~F.coalesce(whole, F.lit(False)), "pixels of another size"))
    judged = read.withColumn("problem", problem)
    images = judged.where("problem is null").select("name", "label", F.col("height").cast("int").alias("height"), F.col("width").cast("int").alias("width"), "pixels")
    return images, judged.where("problem is not null").select("file", "position", "problem")
