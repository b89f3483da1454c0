import duckdb
import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from kiln.operators import image_stages as IS
from kiln.plans import images as P


def _valid(folder):
    rows = duckdb.sql(f"SELECT DISTINCT ON (image_id) * FROM read_parquet('{folder}/image_files.parquet') ORDER BY image_id").df()
    for r in rows.itertuples():
        if len(r.pixels) == r.height * r.width * r.channels:
            yield r.image_id, r.split, np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width, r.channels) / 255.0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_held_out_images_are_prepared_as_the_training_images_say(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    images = list(_valid(folder))
    train = [x for _, split, x in images if split == "train"]
    means = {s: np.mean([x for x in train if x.shape == s], axis=0) for s in {x.shape for x in train}}
    spread = {c: np.concatenate([(x - means[x.shape]).reshape(-1, c) for x in train if x.shape[2] == c]).std(axis=0) for c in {s[2] for s in means}}
    expected = {}
    for i, split, x in images:
        if split == "val" and x.shape in means:
            x = (x - means[x.shape]) / np.where(spread[x.shape[2]] == 0, 1, spread[x.shape[2]])
            expected[i] = x[:, :, ::-1].transpose(2, 0, 1) if x.shape[2] == 3 else x[:, :, 0]
    got = {r.image_id: r for r in P.prepared_held_out(spark, folder, str(tmp_path / "m")).collect()}
    assert set(got) == set(expected) and len(got) > 0
    for i, x in expected.items():
        assert tuple(got[i].shape) == x.shape
        np.testing.assert_allclose(got[i].data, x.reshape(-1), atol=1e-4)


def test_stages_keep_other_columns_and_come_back_from_disk(spark, tmp_path):
    schema = "image_id long, height int, width int, channels int, pixels binary, name string"
    # made-up images: the second channel never varies, and the last one is truncated
    rows = [(k, 2, 2, 3, bytes([k, 7, 2 * k] * 4), f"n{k}") for k in range(5)] + [(9, 2, 2, 3, b"abc", "cut")]
    df = spark.createDataFrame(rows, schema)
    fitted = Pipeline(stages=[IS.ImageDecoder(), IS.ImageResizer(height=1, width=1), IS.MeanImage(), IS.ChannelScaler()]).fit(df)
    fitted.save(str(tmp_path / "chain"))
    again = PipelineModel.load(str(tmp_path / "chain"))
    by_id = lambda out: sorted((r.image_id, r.name, tuple(r.data)) for r in out.collect())
    assert by_id(again.transform(df)) == by_id(fitted.transform(df)) and len(by_id(again.transform(df))) == 5
    deviation = np.std(np.arange(5))
    for i, name, data in by_id(again.transform(df.where("image_id in (1, 4)"))):
        assert name == f"n{i}"
        np.testing.assert_allclose(data, [(i - 2) / deviation, 0, (i - 2) / deviation], atol=1e-5)


def test_only_decoding_and_planes_need_python(spark, sf001, tmp_path, capsys):
    P.prepared_held_out(spark, sf001, str(tmp_path / "m")).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 2  # each one more is a worker for every running task
