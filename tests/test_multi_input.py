import numpy as np
import pytest
from kiln.plans import multi_input as MI


def test_colour_of_grey_and_coloured_images(spark):
    rows = [(1, 1, 2, 1, bytearray([0, 255])), (2, 1, 2, 3, bytearray([0, 51, 255, 0, 51, 0]))]
    images = spark.createDataFrame(rows, "image_id long, height int, width int, channels int, pixels binary")
    found = {r["image_id"]: r["colour"] for r in MI.mean_colours(images).collect()}
    assert found[1] == pytest.approx([0.5, 0.5, 0.5]) and found[2] == pytest.approx([0.0, 0.2, 0.5])


def test_both_outputs_beat_their_baselines(spark, sf001):
    rows = MI.scored_colours(spark, sf001).collect()
    targets = {held: np.array([r["targets"] for r in rows if (r["example_id"] % 5 == 0) == held]) for held in (True, False)}
    share = targets[False].mean(axis=0)
    baseline = -(targets[True] * np.log(share) + (1 - targets[True]) * np.log(1 - share)).mean()
    found = MI.two_input_classifier(spark, sf001).first()
    assert found["n"] == len(targets[True])
    assert found["top1"] > found["score_top1"] and found["bce"] < baseline
