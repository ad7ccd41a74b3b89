"""Tests for shared folder resolution, concurrent Spark actions and the CLI."""

from types import SimpleNamespace

import pytest

import recenso
from recenso.cli import build_parser, main
from recenso.session import run_concurrently, new_output_path, get_shared_folder
from tests.support import assert_same_rows, run_sql_definition


def make_stub_session(master, checkpoint_dir):
    """Return a stub SparkSession with the given cluster master and checkpoint directory."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dir and f"{checkpoint_dir}/application",
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_output_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared")
    first_path = new_output_path(session)
    second_path = new_output_path(session)
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/recenso-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, None))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]


def test_cli_exposes_every_job_with_its_parameters_as_options():
    parser = build_parser()
    assert all(name in parser.format_help() for name in recenso.__all__)
    options = parser.parse_args(
        ["densest_neighbourhoods", "in", "--limit", "3", "--output-dir", "out"]
    )
    assert (
        options.staging_dir,
        options.limit,
        options.output_dir,
        options.municipality,
    ) == ("in", 3, "out", "3106200")


def test_cli_requires_warehouse_for_streaming_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stream_current_income", "in"])
    assert "required: --warehouse" in capsys.readouterr().err


def test_cli_prints_or_saves_result(spark, awkward, tmp_path, capsys):
    assert main(["check_not_null", awkward]) == 0
    assert "2200053" in capsys.readouterr().out
    main(["check_not_null", awkward, "--save", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql_definition("check_not_null", awkward),
    )


def test_cli_exits_nonzero_when_load_is_rejected(spark, awkward, capsys):
    assert main(["fact_renda", awkward]) == 1
    assert "indicador_renda" in capsys.readouterr().err
