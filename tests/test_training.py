"""Tests for the output tables of preprocessing, the quality gate, training and the weekly pipeline."""

from dataclasses import replace
from pathlib import Path

import pytest
from reelrank.plans import preprocess
from tests.support import collect_sorted_rows


def raise_step_error(*_):
    raise OSError("This step fails on purpose.")


def test_preprocessing_writes_nothing_if_a_raw_file_is_missing(spark, odd, settings):
    odd.deliver(settings.paths, "ratings", "movies")

    with pytest.raises(FileNotFoundError, match="users.dat"):
        preprocess.preprocess_files(spark, settings)
    assert not Path(settings.paths.processed).exists()


def test_preprocessing_is_idempotent(spark, odd, settings):
    odd.deliver(settings.paths)

    first, second = (preprocess.preprocess_files(spark, settings) for _ in range(2))
    assert first == second
