import os
import subprocess
import sys
from pathlib import Path

import pytest

from blotter import cli
from blotter.jobs.corrections import incident_table
from blotter.jobs.loading import ValidatedLoad
from blotter.queries.upkeep_sql import MERGED_INCIDENTS
from blotter.sources.results import read_result
from blotter.sources.tables import read_table, table_path
from tests.helpers import assert_matches_sql, assert_same_rows, rows
from tests.tables import HEADER, to_csv_line, make_incident


@pytest.fixture
def run(spark, tiny_dir, tmp_path, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""
    tables = (
        "incidents",
        "incident_feed",
        "legacy_tallies",
        "export_lines",
        "model_runs",
    )
    table_paths = {name: table_path(tiny_dir, name) for name in tables}

    def run_command(line):
        argv = [
            arg.format(tmp=tmp_path, data=tiny_dir, **table_paths)
            for arg in line.split()
        ]
        cli.main(argv, spark)
        return capsys.readouterr().out

    return run_command


HISTORY_ARGS = "--input {incidents} --format parquet"
STORED_REPORT_COMMAND = (
    "report --format parquet --input {tmp}/out --output {tmp}/report"
)


def test_report_runs_as_subprocess(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    lines = [
        HEADER,
        to_csv_line(make_incident(1, arrest=True)),
        to_csv_line(make_incident(2)),
    ]
    export_path.write_text("\n".join(lines))
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "blotter",
            "report",
            "--input",
            export_path,
            "--output",
            "out",
        ],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(cli.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "THEFT" in result.stdout and "read 2 rows with schema" in result.stderr
    assert rows(read_result(spark, tmp_path / "out", "overall")) == [
        (1, None, 2, 1, 50.0)
    ]


@pytest.mark.parametrize(
    "line, printed",
    [
        ("report --format synthetic --rows 500", "NARCOTICS"),
        ("classifiers --format synthetic --rows 10 --fraction 0", "type_index"),
        (f"reconcile {HISTORY_ARGS} --tallies {{legacy_tallies}}", "differs"),
        ("validate --lines {export_lines}", "accepted"),
        (f"refresh {HISTORY_ARGS} --feed {{incident_feed}}", "arrest_rate"),
        (
            f"republish {HISTORY_ARGS} --feed {{incident_feed}} --table {{tmp}}/table",
            "new_records",
        ),
        (f"hand-over {HISTORY_ARGS}", "weighted_f1"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_prints_result(run, line, printed):
    assert printed in run(line + " --output {tmp}/out")


def test_validate_records_file_and_line_number_of_rejected_line(spark, run, tmp_path):
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, to_csv_line(make_incident(1)), "", "2,cut"])
    )
    assert "bad_shape" in run("validate --exports {tmp}/export.csv --output {tmp}/out")
    [rejected] = ValidatedLoad(spark, tmp_path / "out").quarantine().collect()
    assert (Path(rejected.source_file).name, rejected.line_no) == ("export.csv", 4)


def test_report_merges_spelling_variants(spark, run, tmp_path):
    lines = (
        to_csv_line(make_incident(1, primary_type=text))
        for text in ("THEFT", "theft ", "THEFT")
    )
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    run(
        "report --input {tmp}/export.csv --merge-spellings primary_type --output {tmp}/out"
    )
    assert rows(read_result(spark, tmp_path / "out", "types")) == [
        (1, "THEFT", 3, 0, None)
    ]


def test_reloading_year_supersedes_its_partition(spark, run, tiny_dir):
    publish_command = f"publish {HISTORY_ARGS} --output {{tmp}}/out"
    assert run(publish_command) == run(publish_command + " --year 2009")
    [superseded_path] = run("superseded --output {tmp}/out").split()
    assert superseded_path.endswith("=2009")
    incidents = read_table(spark, tiny_dir, "incidents")
    parquet_df = spark.read.parquet(*run("current --output {tmp}/out").split())
    assert_same_rows(rows(parquet_df.select(incidents.columns)), rows(incidents))
    assert f" {incidents.count()}|" in run(STORED_REPORT_COMMAND)


def test_second_export_supersedes_first(run):
    for _ in range(2):
        run(f"export {HISTORY_ARGS} --output {{tmp}}/out")
    [superseded_path] = run("superseded --output {tmp}/out").split()
    [current_path] = run("current --output {tmp}/out").split()
    assert superseded_path != current_path
    assert list(Path(superseded_path).glob("*.csv")) and list(
        Path(current_path).glob("*.csv")
    )


def test_merged_table_is_readable_by_report_and_as_parquet_after_compaction(
    spark, run, tiny_dir, tmp_path
):
    merge_command = (
        f"merge {HISTORY_ARGS} --feed {{incident_feed}} --output {{tmp}}/out"
    )
    run(merge_command)
    merged = incident_table(spark, tmp_path / "out").read().drop("updated_at")
    assert_matches_sql(merged, tiny_dir, MERGED_INCIDENTS)
    assert f" {merged.count()}|" in run(STORED_REPORT_COMMAND)
    with pytest.raises(SystemExit, match="--compact"):
        run("current --output {tmp}/out")
    run(merge_command + " --compact")
    parquet_df = spark.read.parquet(*run("current --output {tmp}/out").split())
    assert_matches_sql(parquet_df.drop("updated_at"), tiny_dir, MERGED_INCIDENTS)


def test_released_model_is_usable_for_scoring_and_retraining(
    spark, run, tiny_dir, tmp_path
):
    read_table(spark, tiny_dir, "incident_feed").write.parquet(str(tmp_path / "inbox"))
    training_args = f"{HISTORY_ARGS} --model {{tmp}}/model --learner logistic"
    run(f"train {training_args}")
    assert "scored" in run(
        "score --feed {incident_feed} --model {tmp}/model --output {tmp}/batch"
    )
    stream_output = run(
        "stream-scores --watch {tmp}/inbox --model {tmp}/model --output {tmp}/stream"
    )
    assert "probability" in stream_output
    assert "challenger" in run(f"retrain {training_args} --feed {{incident_feed}}")


@pytest.mark.parametrize(
    "line, table, printed",
    [
        ("stream-feed rates", "incident_feed", "arrest_rate"),
        ("stream-monitor --runs {model_runs}", "scored_records", "forest"),
    ],
    ids=["feed", "monitor"],
)
def test_stream_handles_initially_empty_input_directory(
    spark, run, tiny_dir, tmp_path, line, table, printed
):
    line += " --watch {tmp}/inbox --output {tmp}/out"
    (tmp_path / "inbox").mkdir()
    run(line)
    read_table(spark, tiny_dir, table).write.mode("append").parquet(
        str(tmp_path / "inbox")
    )
    assert printed in run(line)


def test_query_result_can_be_printed_or_saved_repeatedly(run):
    assert "arrest_rate_pct" in run("query overall_arrest_rate --data {data}")
    for _ in range(2):
        saved_path = run(
            "query overall_arrest_rate --data {data} --save {tmp}/rate --save-as csv"
        )
    assert saved_path == run("current --output {tmp}/rate")
    [file] = Path(saved_path.strip()).glob("*.csv")
    assert file.read_text().startswith("total_records,")


def test_infer_stores_arbitrary_csv_with_inferred_schema(spark, run, tmp_path):
    (tmp_path / "wards.csv").write_text("Ward,Open Late\n007,TRUE\n")
    run("infer --exports {tmp}/wards.csv --output {tmp}/out")
    stored = spark.read.parquet(run("current --output {tmp}/out").strip())
    assert stored.first().asDict() == {"Ward": 7, "Open Late": True}


@pytest.mark.parametrize(
    "line", ["report --output x", "report --input x --output y --column z"]
)
def test_invalid_arguments_fail_fast(run, line):
    with pytest.raises(SystemExit):
        run(line)
