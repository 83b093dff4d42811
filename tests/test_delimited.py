"""Test the delimited file format on handcrafted files. The malformed lines are synthetic."""

import pytest

from reelrank.sources import delimited, schemas
from tests.support import assert_rows_equal, make_df


def test_read_rows_preserves_latin_1_text(spark, tmp_path):
    path = tmp_path / "movies.dat"
    path.write_bytes(
        b'1::Am\xe9lie (2001)::Comedy\r\n2:: "Q": a\tb ::\n\n   \n3:::x::y'
    )

    assert_rows_equal(
        delimited.read_rows(spark, str(path), schemas.MOVIES),
        [(1, "Amélie (2001)", "Comedy"), (2, ' "Q": a\tb ', None), (3, ":x", "y")],
    )


def test_count_matches_collect_with_malformed_lines(spark, tmp_path):
    path = tmp_path / "ratings.dat"
    path.write_text("1::2::3::4\n1::2::3::4\n1::x::3::4\n1::2::3\n1::2::3::4::5\n")
    df = delimited.read_rows(spark, str(path), schemas.RATINGS)

    assert df.count() == len(df.collect()) == len(df.select("rated_at").collect()) == 2


def test_parse_lines_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        "+1::-2::3.5::007": None,
        "::::::": None,
        "9223372036854775807::2::3::4": None,
        "9223372036854775808::2::3::4": "bad_number",
        "1::2::3.::4": "bad_number",
        "1::2::1e1::4": "bad_number",
        "1::2::3::4 ": "bad_number",
        "x::2::3": "too_few_fields",
        "x::2::3::4::": "too_many_fields",
        "１": "bad_character",
    }
    lines = make_df(spark, "line string", zip(expected_reasons))

    parsed = delimited.parse_lines(lines, schemas.RATINGS)
    assert_rows_equal(parsed.select("line", "reason"), expected_reasons.items())


def test_all_latin_1_characters_round_trip(spark, tmp_path):
    title = "".join(chr(code) for code in range(256) if chr(code) not in "\r\n")
    delimited.write_lines(
        make_df(spark, "line string", [(f"1::{title}::",)]), str(tmp_path / "out")
    )

    df = delimited.read_rows(spark, str(tmp_path / "out"), schemas.MOVIES)
    assert_rows_equal(df, [(1, title, None)])


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratings.dat"):
        delimited.read_lines(spark, str(tmp_path / "ratings.dat"))
