"""Source tables with edge cases, malformed values and data skew.

All rows are synthetic test data, including the malformed lines and postal codes. One user, one
movie and one request are hot keys, each accounting for about a third of its table.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.operators.requests import RECOMMENDATION_ENDPOINT, RELOAD_ENDPOINT
from reelrank.sources.schemas import SOURCE_TABLES
from reelrank.sources.tables import source_path

KIOSK, BLOCKBUSTER = 7, 3
# Two of these IDs collide in their low 32 bits, and two others collide when cast to double.
USER_IDS = [-(2**63), -1, 0, *range(1, 36), 2**32 + 1, 2**63 - 2, 2**63 - 1]
MOVIE_IDS = [-5, 0, *range(1, 30), 2**32 + 1, 2**63 - 1]
LOG_START = datetime(2025, 12, 19, 22, 30, tzinfo=UTC)

TITLES = [
    "Plain (1999)",
    "Amélie à Noël (2001)",
    "Space after (1985) ",
    "Line feed after (1985)\n",
    "Two years (1970) (2024)",
    "  Padded \t(1979)",
    "No-break (1980)",
    "Wide digits (１９９０)",
    "(2010)",
    "Year zero (0000)",
    "\U0001f3ac (2019)",
    "￮ (2020)",
    "",
    None,
]
GENRES = [
    "Drama",
    "Sci-Fi|Children's",
    "War||War",
    " Drama|drama",
    "(no genres listed)",
    "",
    None,
]
MALFORMED_LINES = [
    *(
        "",
        "   ",
        "\t",
        "::",
        "::::",
        ":::::::",
        "::::::::",
        "1,2,3,4",
        "\xef\xbb\xbf1::2::3::4",
    ),
    *("1::2::3::4\r", "1::2\n::3::4", "1::Ā::x", '1::"a::b"', "1::\x00\x85\xff::x"),
    *(
        "+1::-2::+3.50::004",
        "1::2::1e0::4",
        "1::2::.5::4",
        "1::2::NaN::4",
        " 1::2::3::4",
    ),
    *("9223372036854775808::2::3::4", "1::M::2147483648::0::x", "1.0::Title::Drama"),
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = Random(0)
    return {
        "raw_ratings": _make_ratings(rng, 900),
        "raw_movies": _make_movies(rng),
        "raw_users": _make_users(rng),
        "rating_lines": _make_lines(_make_ratings(rng, 300)),
        "movie_lines": _make_lines(_make_movies(rng)),
        "user_lines": _make_lines(_make_users(rng)),
        "user_factors": _make_factors(rng, USER_IDS[::2]),
        "movie_factors": _make_factors(rng, [*MOVIE_IDS[2:], 999]),
        "stored_lists": _make_stored_lists(rng),
        "api_requests": _make_requests(rng),
        "model_runs": _make_runs(rng),
        "model_versions": _make_versions(rng),
        "champion_moves": _moves(),
        "run_user_factors": _make_run_factors(
            rng, {1: USER_IDS[::2], 2: USER_IDS[5:30], 3: USER_IDS}
        ),
        "run_movie_factors": _make_run_factors(
            rng, {1: MOVIE_IDS, 2: MOVIE_IDS[5:17], 5: MOVIE_IDS}
        ),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every source table as Parquet; tables with no rows given are written empty."""
    for name, ddl in SOURCE_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), source_path(str(data_dir), name)
        )
    return str(data_dir)


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.08):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_user_id(rng: Random) -> int | None:
    return _maybe_edge_case(
        rng, _maybe_edge_case(rng, rng.choice(USER_IDS), KIOSK, share=1 / 3), None
    )


def _make_ratings(rng: Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        movie_id = _maybe_edge_case(
            rng, rng.choice(MOVIE_IDS), BLOCKBUSTER, share=1 / 3
        )
        rating = rng.choice([1.0, 2.0, 3.0, 3.1, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0])
        epoch_seconds = int(LOG_START.timestamp()) + 300 * rng.randrange(-20, 60)
        rows.append(
            (
                _random_user_id(rng),
                _maybe_edge_case(rng, movie_id, None, share=0.02),
                _maybe_edge_case(rng, rating, None, nan, 0.0, 0.5, 6.0, -inf, inf),
                _maybe_edge_case(
                    rng,
                    epoch_seconds,
                    None,
                    0,
                    -1,
                    253_402_300_799,
                    epoch_seconds * 1000,
                    2**63 - 1,
                ),
            )
        )
    short_histories = [
        (100 + n, 40 + n + i, 3.1, 1 + i) for n in (1, 2, 3) for i in range(n)
    ]
    return rows + rows[:50] + short_histories


def _make_movies(rng: Random) -> list[tuple]:
    ids = [*MOVIE_IDS[:-3], *rng.choices(MOVIE_IDS, k=20), None, 500]
    return [(movie_id, rng.choice(TITLES), rng.choice(GENRES)) for movie_id in ids]


def _make_users(rng: Random) -> list[tuple]:
    return [
        (
            user_id,
            rng.choice(["M", "F", "M", "F", "m", " M", "", None]),
            rng.choice([1, 25, 56, 120, 0, 121, -3, None]),
            rng.choice([0, 4, 20, -1, 2**31 - 1, None]),
            rng.choice(
                ["01234", "12345-6789", "1234", " 12345", "１２３４５", "", None]
            ),
        )
        for user_id in [*USER_IDS[3:], *(_random_user_id(rng) for _ in range(60)), 600]
    ]


def _make_lines(rows: list[tuple]) -> list[tuple]:
    lines = [
        "::".join("" if value is None else str(value) for value in row) for row in rows
    ]
    return list(enumerate(MALFORMED_LINES[8:] + lines + MALFORMED_LINES))


def _make_factors(rng: Random, ids: list[int]) -> list[tuple]:
    invalid_vectors = [
        [],
        [1.0] * 7,
        [1.0] * 9,
        *([1.0] * 7 + [last] for last in (nan, inf, None)),
    ]
    vectors = [
        [rng.randrange(-2, 5) / 4 for _ in range(8)] for _ in range(len(ids) // 2)
    ]
    return [
        (
            entity_id,
            _maybe_edge_case(rng, rng.choice(vectors), *invalid_vectors, share=0.2),
        )
        for entity_id in ids
    ]


def _make_run_factors(rng: Random, ids_by_run: dict[int, list[int]]) -> list[tuple]:
    return [
        (run_id, *row)
        for run_id, ids in ids_by_run.items()
        for row in _make_factors(rng, ids)
    ]


def _moves() -> list[tuple]:
    """Build champion moves with a timestamp tie, a rollback, a re-promoted run and incomplete models."""
    minutes = [-900, -60, 40, 40, 90, 120, 170]
    moves = zip(minutes, [1, 2, 3, 4, 2, 6, 7], [2, 1, 4, 2, 1, 1, 3])
    return [
        (move_id, LOG_START + timedelta(minutes=minute), version, run_id)
        for move_id, (minute, version, run_id) in enumerate(moves)
    ][::-1]


def _make_stored_lists(rng: Random) -> list[tuple]:
    rows = [(1, "only far down", 11, 1, 1.0)]
    for model in ("live", "Live", "try/2=b", ""):
        for user_id in rng.sample(USER_IDS, 25):
            for rank in rng.sample(range(1, 70), rng.choice([1, 5, 30, 60])):
                score = _maybe_edge_case(rng, rng.random(), None, nan, 0.0)
                rows.append(
                    (user_id, model, rank, rng.choice([*MOVIE_IDS, 500, 501]), score)
                )
    return rows


def _make_requests(rng: Random) -> list[tuple]:
    def make_recommendation() -> dict:
        score = rng.choice([0.3, 4.2, 17.5, 0.0, 1.0, 100.0, 250.0, -1.0, None, nan])
        return {
            "movie_id": _maybe_edge_case(rng, rng.choice(MOVIE_IDS), None),
            "score": score,
        }

    rows = [
        (
            request_id,
            LOG_START
            + timedelta(seconds=150 * rng.randrange(90) + rng.choice([0, -1e-6])),
            _maybe_edge_case(
                rng, RECOMMENDATION_ENDPOINT, "/ready", RELOAD_ENDPOINT, share=0.15
            ),
            _random_user_id(rng),
            rng.choice([None, 1, 3, 10, 32, 50, 0, -1, 51]),
            _maybe_edge_case(rng, "ok", "not_ready", "OK", None, share=0.2),
            rng.choice([True, False, False, None]),
            rng.choice([0.003, 0.005, 0.06, 0.1, 0.4, 10.0, 90.0, -1.0, None, nan]),
            _maybe_edge_case(
                rng,
                [make_recommendation() for _ in range(rng.randrange(6))],
                None,
                [None],
            ),
        )
        for request_id in range(-5, 300)
    ]
    rows += rows[:40] + rows[10:11] * 170
    rng.shuffle(rows)
    return rows


def _make_runs(rng: Random) -> list[tuple]:
    def make_params() -> list[dict] | None:
        defaults = [
            ("n_factors", "020"),
            ("n_epochs", "3"),
            ("lr_all", "5e-3"),
            ("reg_all", "0.05"),
        ]
        pairs = [
            (name, _maybe_edge_case(rng, value, None, "", " 1", "1.", "1\n"))
            for name, value in defaults
        ]
        entries = [
            {"param_name": name, "param_value": value}
            for name, value in pairs + defaults
        ]
        return _maybe_edge_case(rng, entries, None, entries[:3])

    return [
        (
            run_id,
            _maybe_edge_case(rng, rng.randrange(1, 9), 2, share=1 / 3),
            rng.choice([1, 2, 3, None]),
            rng.choice(["svd", "svd", "als", "hybrid", "ncf", "SVD", "", None]),
            rng.choice(
                ["best_model", "best_model", "tuning_trial", "tuning_parent", None]
            ),
            LOG_START - timedelta(days=rng.randrange(3)),
            make_params(),
            rng.choice([0.8, 0.9, 1.0, None, nan]),
            0.7,
            rng.choice([0.0, 0.1, 0.2, None, nan]),
        )
        for run_id in range(400)
    ]


def _make_versions(rng: Random) -> list[tuple]:
    return [
        (
            experiment_id,
            name,
            version,
            rng.choice([1, None]),
            LOG_START,
            rng.random() < 0.5,
        )
        for experiment_id in (2, 3, 4, 99)
        for name in rng.sample(["prod", "PROD", "svd"], 2)
        for version in (1, 4, 2**31 - 1)[: rng.randrange(1, 4)]
    ]
