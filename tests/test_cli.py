"""Tests for each CLI command, run in the shared test Spark session."""

import pytest

from quayside.cli import main


@pytest.fixture
def run(spark, lakehouse, capsys):
    """Provide a function that runs a command on the test lakehouse and returns its exit code and captured output."""

    def run_command(command, *args):
        needs_lakehouse = command not in ("generate", "inspect", "run", "runs")
        lakehouse_args = (
            ["--lakehouse", lakehouse.root, "--prefix", lakehouse.prefix]
            if needs_lakehouse
            else []
        )
        exit_code = main([command, *lakehouse_args, *args])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_generate_load_and_undo_end_to_end(run, landing_root):
    landing_args = ("--landing-root", landing_root)
    table_args = ("--table", "dataset_a")
    assert run(
        "generate", *landing_args, "--records", "6", "--records-per-file", "1"
    ) == (0, "")
    assert (
        "2026-01-01\tdataset_a\tcreated\t6 rows"
        in run("run-interval", *landing_args)[1]
    )
    exit_code, output = run("backfill", *landing_args)
    assert (
        exit_code == 0
        and "2026-01-02\tdataset_a\toverwritten\t6 rows, added ['device', 'session_id']"
        in output
    )

    assert run("count", *table_args) == (0, "2026-01-01\t6\n2026-01-02\t6\n")
    assert run("preview", *table_args)[1].count("u_00") == 10
    assert run("compact", *table_args) == (0, "")
    assert run("undo", *table_args) == (0, "undid the load of 2026-01-02\n")
    assert run("count", *table_args, "--ingested-date", "2026-01-02") == (
        0,
        "2026-01-02\t0\n",
    )
    assert [
        line.split("\t")[1] for line in run("history", *table_args)[1].splitlines()
    ] == [*["load"] * 3, "undo"]
    assert run("serve", *table_args) == (0, "")
    assert len(run("expired", *table_args)[1].splitlines()) == 2
    assert (
        len(run("expired", *table_args, "--undoable-loads", "1")[1].splitlines()) == 1
    )


def test_failures_return_exit_code_one_and_error_message(run, land, landing_root):
    folder = land("2026-01-01/feed", {"0.tsv": "a\tb\n1\t2\n"})
    load_args = (
        "load-table",
        "--table",
        "feed",
        "--landing-path",
        folder,
        "--ingested-date",
        "2026-01-01",
    )
    for args, message in [
        (("run-interval", "--landing-root", landing_root), "unsupported_format"),
        (
            ("run-interval", "--landing-root", landing_root, "--interval", "latest"),
            "No interval 'latest'",
        ),
        (("catch-up", "--landing-root", f"{landing_root}_misspelt"), "does not exist"),
        ((*load_args, "--source-format", "tsv"), "'tsv'"),
        (("preview", "--table", "feed"), "does not exist"),
    ]:
        exit_code, output = run(*args)
        assert exit_code == 1 and message in output
    assert (
        "added ['a', 'b']"
        in run(*load_args, "--source-format", "CSV", "--option", "sep", "\t")[1]
    )


def test_rules_file_allows_rejected_batch_to_load(
    run, land, landing_root, tmp_path, capsys
):
    land(
        "", {"2026-01-01/stock/0.csv": "units\n1", "2026-01-03/stock/0.csv": "Units\n2"}
    )
    landing_args = ("--landing-root", landing_root)
    rules_path = tmp_path / "feeds.toml"
    exit_code, output = run("catch-up", *landing_args)
    assert exit_code == 1 and "2026-01-03\tstock\tname_clash" in output

    rules_path.write_text('[stock]\nrenames = { Units = "units" }')
    exit_code, output = run("catch-up", *landing_args, "--rules", str(rules_path))
    assert (exit_code, output) == (
        0,
        "2026-01-03\tstock\toverwritten\t1 rows, added [], filled []\n",
    )
    assert "2026-01-02|2026-01-02|1" in run("inspect", "gaps", *landing_args)[1]

    rules_path.write_text("[stock]\nmisspelt = true")
    with pytest.raises(SystemExit):
        run("catch-up", *landing_args, "--rules", str(rules_path))
    assert "misspelt" in capsys.readouterr().err


def test_streamed_files_can_be_curated_and_erased(
    run, lakehouse, land, landing_root, tmp_path
):
    land(
        "2026-01-01",
        {"dataset_a/0.json": '{"user_id": "a"}', "dataset_c/0.csv": "user_id\na\nb\na"},
    )
    landing_args = ("--landing-root", landing_root)
    keys_path = tmp_path / "keys.txt"
    assert run(
        "stream", *landing_args, "--table", "dataset_a", "--json", "user_id"
    ) == (0, "")
    assert run("curate", "--intervals", "2026-01-01", "--steps", "user_sketches") == (
        0,
        "",
    )
    assert lakehouse.analytics("user_sketches").read().first().row_count == 1

    keys_path.write_text("a\n\n")
    assert run("stream", *landing_args, "--table", "dataset_c", "--csv") == (0, "")
    erase_args = (
        "erase",
        "--table",
        "dataset_c",
        "--column",
        "user_id",
        "--keys",
        str(keys_path),
    )
    assert run(*erase_args) == (0, "2026-01-01\t2 rows erased\n")
    assert run("count", "--table", "dataset_c") == (0, "2026-01-01\t1\n")
