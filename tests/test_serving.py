"""Tests for the serving fallback chain when recommendation sources are missing or failing."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelrank.models.factors import FactorModel
from reelrank.plans import serve
from reelrank.plans.serve import Service
from tests.support import assert_rows_equal, assert_tables_equal, make_df

IN_MODEL, WITH_LIST, STRANGER = 1, 2, 3


def raise_model_error(*_):
    raise ValueError("This model fails on purpose.")


def raise_storage_error(*_):
    raise OSError("This storage fails on purpose.")


def with_failing_column(df):
    return df.withColumn(
        "movie_id", F.raise_error(F.lit("Stopped on purpose.")).cast("bigint")
    )


@pytest.fixture
def asked(spark):
    rows = [(user_id, user_id, 32) for user_id in (IN_MODEL, WITH_LIST, STRANGER)]
    return make_df(spark, "request_id bigint, user_id bigint, effective_k int", rows)


@pytest.fixture
def champion(spark):
    movie_factors = [(movie_id, [float(movie_id)]) for movie_id in range(40)]
    return FactorModel(
        make_df(spark, "user_id bigint, vector array<double>", [(IN_MODEL, [1.0])]),
        make_df(spark, "movie_id bigint, vector array<double>", movie_factors),
        n_factors=1,
    )


def get_list_sources(service: Service, requests_df) -> list[str]:
    return [
        row.list_source
        for row in service.respond(requests_df).sort("user_id").collect()
    ]


def test_returns_empty_fallback_when_all_artifacts_are_missing(spark, settings, asked):
    service = serve.load_deployed_service(spark, settings)

    assert service.readiness()["health_status"] == "model_artifacts_missing"
    assert_rows_equal(
        service.respond(asked).select("fallback", "recommendations"), [(True, [])] * 3
    )


def test_publishing_is_idempotent_and_writes_one_partition_per_experiment(
    odd, settings
):
    first = serve.publish_lists(
        odd.table("stored_lists"), odd.movies(), settings.paths
    ).toArrow()
    second = serve.publish_lists(
        odd.table("stored_lists"), odd.movies(), settings.paths
    )

    assert_tables_equal(second, first)
    assert len(list(Path(settings.paths.experiments).glob("experiment=*"))) == 4
