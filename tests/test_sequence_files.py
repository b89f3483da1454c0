import io
import random

import pytest

from kiln.sources import sequence_files as SF

IMAGES = "file_name string, label int, height int, width int, pixels binary"


def made_up_images(n=300):
    draw = random.Random(1)
    return [(f"é{k % 250}\n.png" if k % 9 == 0 else f"{k % 250}.png", k % 12 + 1, 5 + k % 3, 40, draw.randbytes((5 + k % 3) * 40 * 3)) for k in range(n)]


def test_every_image_comes_back_once_from_ranges_of_one_file(spark, tmp_path, monkeypatch):
    rows = made_up_images(1500)
    SF.write_image_records(spark.createDataFrame(rows, IMAGES).coalesce(1), str(tmp_path / "a"))
    files = list((tmp_path / "a").glob("*.seq"))
    assert len(files) == 1
    for size in (1 << 30, 100_003, 9_001):
        images, problems = SF.read_image_records(spark, str(tmp_path / "a"), size)
        assert images.rdd.getNumPartitions() == -(-files[0].stat().st_size // size)
        assert sorted(map(tuple, images.collect())) == sorted(rows) and problems.count() == 0


def test_ranges_of_any_length_share_a_file(tmp_path, spark):
    SF.write_image_records(spark.createDataFrame(made_up_images(900), IMAGES).coalesce(1), str(tmp_path / "a"))
    data = next((tmp_path / "a").glob("*.seq")).read_bytes()
    whole = list(SF.read_range(io.BytesIO(data), "f", 0, len(data)))
    assert len(whole) == 900
    header = SF.Header.of(io.BytesIO(data), "f")
    markers = [at for at in range(len(data)) if data.startswith(SF.ESCAPE + header.marker, at)] if len(data) < 10**6 else []
    for cut in {1, header.end, len(data) - 1, *(m + d for m in markers for d in (-1, 0, 1, 4, 20, 21))}:
        assert [*SF.read_range(io.BytesIO(data), "f", 0, cut), *SF.read_range(io.BytesIO(data), "f", cut, len(data))] == whole


def test_a_cut_off_file_gives_all_records_before_the_cut(spark, tmp_path):
    rows = made_up_images(50)
    SF.write_image_records(spark.createDataFrame(rows, IMAGES).coalesce(1), str(tmp_path / "a"))
    data = next((tmp_path / "a").glob("*.seq")).read_bytes()
    last = list(SF.read_range(io.BytesIO(data), "f", 0, len(data)))[-1][0]
    for cut in (last + 2, last + 7, len(data) - 1):
        (tmp_path / f"{cut}.seq").write_bytes(data[:cut])
        images, problems = SF.read_image_records(spark, str(tmp_path / f"{cut}.seq"))
        assert sorted(map(tuple, images.collect())) == sorted(rows[:-1])
        assert [(r.position, r.problem) for r in problems.collect()] == [(last, "the file ends within this record")]


@pytest.mark.parametrize("codec", [None, "DefaultCodec", "GzipCodec", "BZip2Codec"])
def test_files_of_hadoops_own_writer(spark, tmp_path, codec):
    pairs = [(f"key {k}", "é" * (k % 300)) for k in range(5000)]
    path = str(tmp_path / "other")
    spark.sparkContext.parallelize(pairs, 2).saveAsSequenceFile(path, codec and SF.PACKAGE + "compress." + codec)
    SF.register(spark)
    for size in (1 << 30, 50_000):
        got = spark.read.format("sequence_files").option("bytesPerPartition", str(size)).load(path).collect()
        assert sorted((bytes(r.key).decode(), bytes(r.value).decode()) for r in got) == sorted(pairs)


def test_hadoops_own_reader_reads_our_files(spark, tmp_path):
    rows = [(f"{k}.png", k + 1, 1, 1, b"abc") for k in range(20)]  # sizes and pixels that are valid text
    SF.write_image_records(spark.createDataFrame(rows, IMAGES), str(tmp_path / "a"))
    got = spark.sparkContext.sequenceFile(str(tmp_path / "a" / "*.seq")).collect()
    assert sorted(got) == sorted((f"{k}.png\n{k + 1}", "\0\0\0\1\0\0\0\1abc") for k in range(20))


def test_keys_with_only_a_label_and_bad_records(spark, tmp_path):
    SF.register(spark)
    size = b"\0\0\0\1\0\0\0\2"
    rows = [(b"7", size + b"aabbcc"), (b"a.png\nx", size + b"aabbcc"), (b"b.png\n3", size + b"abc"), (b"c.png\n3", b"")]
    spark.createDataFrame(rows, "key binary, value binary").write.format("sequence_files").mode("append").save(str(tmp_path / "a"))
    images, problems = SF.read_image_records(spark, str(tmp_path / "a"))
    assert [tuple(r) for r in images.collect()] == [(None, 7, 2, 1, b"aabbcc")]
    assert sorted(r.problem for r in problems.collect()) == ["no label", "pixels of another size", "pixels of another size"]
