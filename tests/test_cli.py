"""Tests for CLI options, output and exit codes."""

from pathlib import Path

import pytest

from litrank.cli import discover_jobs, build_parser, main


def test_options_use_job_parameter_types_and_defaults():
    options = build_parser().parse_args(
        "tune_score_parameters --input-dir in --k1-values 1 2.5".split()
    )
    assert (options.k1_values, options.b_values, options.corpus_dir) == (
        [1.0, 2.5],
        (0.25, 0.75, 1.0),
        None,
    )


@pytest.mark.parametrize(
    "command, missing",
    [
        ("rank_genes --corpus-dir corpus", "--keywords"),
        ("build_corpus --input-dir in", "--corpus-dir"),
        ("stream_answer_requests --input-dir in --corpus-dir corpus", "--state-dir"),
        ("rank_genes_batch --corpus-dir corpus", "--input-dir"),
    ],
)
def test_missing_required_option_is_reported(capsys, command, missing):
    with pytest.raises(SystemExit):
        main(command.split())
    assert f"required: {missing}" in capsys.readouterr().err


def test_failed_job_exits_with_error_and_publishes_nothing(spark, tmp_path, capsys):
    assert (
        main(
            [
                "build_corpus",
                "--input-dir",
                str(tmp_path),
                "--corpus-dir",
                str(tmp_path / "corpus"),
            ]
        )
        == 1
    )
    assert "holds no" in capsys.readouterr().err
    assert not (tmp_path / "corpus" / "manifests").exists()


def test_new_corpus_has_no_unused_folders(odd_corpus, capsys):
    assert main(["list_unused_folders", "--corpus-dir", odd_corpus, "--json"]) == 0
    assert capsys.readouterr().out == "[]\n"


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
