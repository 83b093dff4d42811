"""Tests for settings files and the command-line interface."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from reelrank import cli
from reelrank.settings import BadSettings, Paths, Settings, load_settings
from reelrank.sources.tables import source_path
from tests.quick_families import FAST_FAMILIES


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a command runner that returns the parsed JSON output, or stderr on failure."""
    path = tmp_path / "settings.toml"
    path.write_text(
        f'paths.root = "{tmp_path}"\ntuning.trials = 1\ntraining.n_iterations = 2\n'
    )

    def run_command(*args: str, status: int = 0):
        assert cli.main([*args, "--settings", str(path)]) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out)

    return run_command


def test_example_settings_match_defaults():
    example = load_settings(Path(__file__).parents[1] / "settings.example.toml")

    assert replace(example, spark={}) == Settings()


def test_settings_support_yaml_and_individual_path_overrides(tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text("seed: 7\npaths: {root: lake, raw: inbox}\nserving: {max_k: 20}\n")
    settings = load_settings(path)

    assert (settings.seed, settings.serving.max_k, settings.serving.default_k) == (
        7,
        20,
        10,
    )
    assert settings.paths == Paths.under("lake", raw="inbox")


def test_unknown_setting_raises_error(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("training.n_factor = 5")

    with pytest.raises(BadSettings, match="n_factor"):
        load_settings(path)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("preprocess", "ratings.dat is missing"),
        ("validate", "has_rows, has_report"),
        ("train", "preprocess"),
        ("promote", "no scored best model"),
        ("assess", "no champion"),
        ("experiment", "preprocess"),
        ("ready", "model_artifacts_missing"),
        ("serve requests --output answers", "model_artifacts_missing"),
    ],
)
def test_command_with_missing_input_fails_with_error_message(run, command, complaint):
    assert complaint in run(*command.split(), status=1)


def test_commands_run_end_to_end_from_raw_files_to_serving(
    run, medium, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "FAMILIES", FAST_FAMILIES)
    medium.deliver(settings.paths)
    requests = source_path(medium.folder, "api_requests")

    assert len(run("preprocess", "--sample-fraction", "0.5")) == 8
    assert all(check["passed"] for check in run("validate"))
    assert run("train")["recommendation_rows"] > 0
    assert not run("ready")["champion_loaded"]
    assert run("tune", "als")[0]["selected"]
    assert run("promote")["version_no"] == 1
    assert run("ready")["champion_loaded"]
    assert run("assess")["users_with_list"] > 0
    assert (
        run("serve", requests, "--output", str(tmp_path / "served"))["served_movies"]
        > 0
    )


def test_merge_and_stream_commands_update_tables_incrementally(run, odd, settings):
    odd.deliver(settings.paths, "ratings")
    delivery = settings.paths.raw_file("ratings")

    assert run("merge", delivery, "--label", "week-1")["winning_events"] > 0
    assert run("merge", delivery, "--label", "resent")["winning_events"] == 0
    assert "movies or users" in run(
        "merge", delivery, "--label", "resent", "--publish", status=1
    )
    assert (
        run("stream", "overview", source_path(odd.folder, "api_requests"))["rows"] > 0
    )
