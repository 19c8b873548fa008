import pytest
from tests.made_up import make_response
from threadmill import cli
from threadmill.functions.times import utc
from threadmill.plans.refresh import refresh_wide_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["mention_edges"].startswith("Extract who calls on whom")
    assert "run_stages" not in descriptions


def test_parses_job_arguments_by_type():
    raw_args = [("out_dir", "123"), ("first_built_at", "2024-03-01"), ("bots", '["x"]')]
    assert cli.parse_job_arguments(refresh_wide_table, raw_args) == {
        "out_dir": "123",
        "first_built_at": utc(2024, 3, 1),
        "bots": ["x"],
    }


@pytest.mark.parametrize("arguments", [["no_such_job"]])
def test_unknown_job_exits_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["job", *arguments, "--data", "anywhere"])


def test_stages_command_prints_row_counts(tracker, out_dir, capsys):
    data_dir = tracker(
        profile_files=[
            make_response("a.json", {"login": "ann"}),
            make_response("b.json", None),
        ]
    )
    for _ in range(2):
        cli.main(["stages", "--data", data_dir, "--out", out_dir, "--only", "users"])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert lines[1::2] == [
        ["users", "2", "1", "1"],
        ["users", "2", "1", "1", "(skipped)"],
    ]
