"""Patch statistics kept up to date, against the job that reads all images."""

import os

import numpy as np
import pytest

from tessera.plans import patch_statistics

SETTINGS = {"size": 12, "grid": (4, 3), "sigma": 3.0}


def cells(df):
    return {(r.matrix, r.row, r.col): r.value for r in df.collect()}


@pytest.fixture(scope="module")
def bundle(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "float_bundle.parquet")).repartition(4)


def test_failed_or_unfit_updates_change_nothing(spark, bundle, tmp_out, monkeypatch):
    assert patch_statistics.run_patch_covariance_update_job(bundle.limit(0), tmp_out, **SETTINGS) == 0
    assert patch_statistics.read_patch_statistics(spark, tmp_out).count() == 0
    half = bundle.where("image_id % 2 = 0")
    assert patch_statistics.run_patch_covariance_update_job(half, tmp_out, **SETTINGS) > 0
    before = cells(patch_statistics.read_patch_statistics(spark, tmp_out))
    with pytest.raises(ValueError):
        patch_statistics.run_patch_covariance_update_job(bundle, tmp_out, **{**SETTINGS, "sigma": 4.0})

    def fail(*args):
        raise OSError("made up for the test")

    monkeypatch.setattr(patch_statistics.matrix, "write_matrix", fail)
    with pytest.raises(OSError):
        patch_statistics.run_patch_covariance_update_job(bundle, tmp_out, **SETTINGS)
    assert cells(patch_statistics.read_patch_statistics(spark, tmp_out)) == before


def test_outdated_writers_are_refused(spark, tmp_out):
    manifest = patch_statistics.manifest
    seen = manifest.current(spark, tmp_out)
    manifest.publish(spark, tmp_out, {"a": ["x", "y"]}, seen)
    with pytest.raises(RuntimeError):
        manifest.publish(spark, tmp_out, {"a": ["z"]}, seen)
    assert manifest.current(spark, tmp_out) == manifest.State(1, {"a": ["x", "y"]})
