import csv
import itertools
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import avg

from blotter.jobs.loading import ValidatedLoad, export_incidents
from blotter.operators.prepare import complete_incidents
from blotter.queries import exports as queries
from blotter.queries import exports_sql as sql
from blotter.sources import archive, exports
from blotter.sources.incidents import read_incidents
from blotter.sources.layout import conform_to_schema
from blotter.sources.synthetic import ARREST_PROBABILITIES, generate_incidents
from blotter.sources.tables import read_table
from blotter.sources.versioned import VersionedFolder
from blotter.streaming.logs import ExportIngest
from blotter.streaming.sources import read_export_stream
from tests.helpers import (
    assert_matches_sql,
    by_query_name,
    get_physical_plan,
    rows,
    settings,
)
from tests.tables import (
    HEADER,
    to_csv_line,
    export_lines,
    make_dataframe,
    make_incident,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.csv_read_typed, sql.TYPED_RECORDS),
        (queries.csv_infer_schema, sql.INFERRED_TYPES),
        (queries.csv_read_inferred, sql.INFERRED_RECORDS),
        (queries.csv_validated_load, sql.VERDICT_COUNTS),
        (queries.csv_export_roundtrip, sql.ROUND_TRIP_INCIDENTS),
        (queries.naive_split_reconcile, sql.NAIVE_SPLIT_DIFFERENCES),
    ],
    ids=by_query_name,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def write_file(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


@pytest.fixture
def cut_lines():
    # Generate lines from characters that often break CSV parsers, truncated at every position.
    rng = random.Random(3)

    def generate_field():
        text = "".join(rng.choices("a \",\\\t#'é\0\u2028", k=rng.randrange(5)))
        needs_quotes = {'"', ","} & set(text) or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    full_lines = [
        ",".join(generate_field() for _ in range(rng.randint(1, 5))) for _ in range(400)
    ]
    return [line[:end] for line in full_lines for end in range(len(line) + 1)]


def parse_csv_fields(line, num_fields):
    return tuple(
        value or None
        for value in (next(csv.reader([line])) + [""] * num_fields)[:num_fields]
    )


def test_truncated_line_parsing_matches_python_csv(spark, tmp_path, cut_lines):
    lines = ["x," + line for line in cut_lines]
    fields = exports.read_text_fields(
        spark, write_file(tmp_path / "cut.csv", "a,b,c,d", *lines)
    )
    assert Counter(rows(fields)) == Counter(parse_csv_fields(line, 4) for line in lines)


def test_truncated_records_preserve_string_fields(spark, tmp_path, cut_lines):
    lines = [
        "x," * num_leading + line for num_leading in (1, 5, 9) for line in cut_lines
    ]
    records = exports.read_exports(
        spark, write_file(tmp_path / "cut.csv", HEADER, *lines)
    )
    expected = ((None, *parse_csv_fields(line, 7)[1:], *[None] * 4) for line in lines)
    assert Counter(rows(records)) == Counter(expected)


def test_tab_only_and_very_wide_lines_each_parse_as_one_record(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    malformed = [
        "\t",
        " \t",
        to_csv_line(make_incident(1)) + ',"x"' * 100_000,
        '2,"' + "," * 100_000,
    ]
    write_file(tmp_path / "inbox" / "export.csv", HEADER, *malformed, "  ", HEADER)
    input_dir = str(tmp_path / "inbox")
    ingest = ExportIngest(spark, tmp_path / "out")
    ingest.run(read_export_stream(spark, input_dir))
    expected = [
        (None, None),
        (None, None),
        (1, "C1"),
        (2, "," * 100_000),
        (None, "Case Number"),
    ]
    batch_dfs = [
        read(spark, input_dir) for read in (read_incidents, exports.read_exports)
    ]
    for records in (*batch_dfs, ingest.records()):
        assert Counter(rows(records.select("incident_id", "case_number"))) == Counter(
            expected
        )


def test_each_file_uses_its_own_header_across_input_splits(spark, tmp_path):
    write_file(
        tmp_path / "long.csv", "Beat,Year,ID", *(f"1,2020,{key}" for key in range(2000))
    )
    write_file(
        tmp_path / "short.csv", "incident_id,Arrest", "-1,true", "incident_id,Arrest"
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(spark, small_split_conf):
        actual = rows(
            read_incidents(spark, str(tmp_path))["incident_id", "report_year", "arrest"]
        )
    expected = [(key, 2020, None) for key in range(2000)] + [
        (-1, None, True),
        (None, None, None),
    ]
    assert Counter(actual) == Counter(expected)


def test_filters_do_not_duplicate_csv_parsing(spark, tmp_path):
    path = write_file(tmp_path / "one.csv", HEADER, to_csv_line(make_incident(1)))
    assert (
        get_physical_plan(complete_incidents(exports.read_exports(spark, path))).count(
            "from_csv"
        )
        == 1
    )


def test_large_export_is_restored_as_part_files_with_headers(spark, tmp_path):
    csv_lines = [to_csv_line(make_incident(key)) for key in range(25)]
    archived = export_lines(7, csv_lines) + export_lines(8, [])
    lines_df = make_dataframe(spark, "export_lines", reversed(archived))
    output_dir = Path(
        archive.restore_exports(lines_df, str(tmp_path / "files"), lines_per_file=10)
    )
    parts = [
        file.read_text().splitlines() for file in sorted(output_dir.rglob("part-*"))
    ]
    assert parts == [
        [HEADER, *body]
        for body in (csv_lines[:10], csv_lines[10:20], csv_lines[20:], [])
    ]
    assert exports.read_exports(spark, str(output_dir)).count() == 25


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": [HEADER, "", *map(str, range(3000))],
        "short.csv": [HEADER, "1", "1"],
    }
    for name, csv_lines in files.items():
        write_file(tmp_path / name, *csv_lines)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(spark, small_split_conf):
        numbered_df = archive.read_numbered_lines(spark, str(tmp_path))
        assert numbered_df.rdd.getNumPartitions() > 5
        lines = numbered_df.collect()
    assert len({(row.file_id, row.source_file) for row in lines}) == 2
    assert sorted(
        (Path(row.source_file).name, row.line_no, row.line_text) for row in lines
    ) == [
        (name, *line)
        for name, csv_lines in files.items()
        for line in enumerate(csv_lines, start=1)
    ]


def test_combined_exports_have_one_header_per_file_and_all_records(spark, tmp_path):
    csv_lines = [to_csv_line(make_incident(key)) for key in range(25)] + [HEADER]
    lines_df = make_dataframe(
        spark, "export_lines", export_lines(7, csv_lines) + export_lines(8, [""])
    )
    output_dir = Path(
        archive.write_combined_exports(lines_df.repartition(3), str(tmp_path / "files"))
    )
    files = [file.read_text().splitlines() for file in output_dir.glob("part-*")]
    assert [file[0] for file in files] == [HEADER] * 3
    assert sorted(line for file in files for line in file[1:] if line) == sorted(
        csv_lines
    )
    assert exports.read_exports(spark, str(output_dir)).count() == len(csv_lines)


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "flag": (["TRUE", "", "false"], "boolean"),
        "small": (["007", "-2147483648", "+1"], "int"),
        "large": (["1", "2147483648", ""], "bigint"),
        "huge": (["1", "9223372036854775808", ""], "double"),
        "real no.": (["1", "-.5", "2.5E-3"], "double"),
        "mixed": (["1", "true", ""], "string"),
        "padded": (["1", " 2", ""], "string"),
        "not finite": (["1.5", "NaN", ""], "string"),
        "unused": (["", '""', ""], "string"),
    }
    lines = [",".join(row) for row in zip(*(values for values, _ in columns.values()))]
    inferred_df = exports.read_inferred(
        spark, write_file(tmp_path / "f.csv", ",".join(columns), *lines)
    )
    assert inferred_df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert inferred_df.first()[:3] == (True, 7, 1)


def test_columns_are_resolved_by_name_in_file_with_extra_columns(spark, tmp_path):
    path = write_file(
        tmp_path / "wide.csv",
        "﻿Ward,Year,Arrest,Offence,Location Description,Date",
        '7,2023,True,THEFT,"SCHOOL, PUBLIC, BUILDING",01/05/2023 12:05:00 AM\r',
    )
    row = read_incidents(spark, path, roles={"primary_type": "Offence"}).first()
    assert (row.report_year, row.arrest, row.primary_type) == (2023, True, "THEFT")
    assert (
        row.location_description == "SCHOOL, PUBLIC, BUILDING" and row.district is None
    )
    assert row.date_text == "01/05/2023 12:05:00 AM"
    with pytest.raises(ValueError, match="'district' or 'District'"):
        read_incidents(spark, path, required=["district"])
    with pytest.raises(ValueError, match="not incident columns"):
        read_incidents(spark, path, roles={"ward": "Ward"})


@pytest.mark.parametrize("read", [exports.read_exports, exports.read_text_fields])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, read):
    swapped_header = HEADER.replace("Arrest,Domestic", "Domestic,Arrest")
    for name, header in {"old.csv": HEADER, "new.csv": swapped_header}.items():
        write_file(tmp_path / name, header, to_csv_line(make_incident(1)))
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read(spark, str(tmp_path)).collect()


def test_accepts_quoted_header_with_byte_order_mark(spark, tmp_path):
    header = "\ufeff" + ",".join(f'"{name}"' for name in HEADER.split(","))
    path = write_file(
        tmp_path / "quoted.csv", header + "\r", to_csv_line(make_incident(1)) + "\r"
    )
    assert read_incidents(spark, path).first().asDict() == make_incident(1)


def test_derives_date_text_and_year_from_timestamp_column(spark):
    timestamps = [
        (datetime(2021, 3, 14, 2, 30),),
        (datetime(1999, 12, 31, 12, 0, 9),),
        (None,),
    ]
    df = conform_to_schema(
        spark.createDataFrame(timestamps, "at timestamp_ntz"), {"date_text": "at"}
    )
    assert rows(df.select("date_text", "report_year")) == [
        ("03/14/2021 02:30:00 AM", 2021),
        ("12/31/1999 12:00:09 PM", 1999),
        (None, None),
    ]


def test_custom_date_format_preserves_wall_clock_time(spark, tmp_path):
    path = write_file(
        tmp_path / "iso.csv", "Date", "2021-03-14 02:30", "2021-02-30 13:00", "soon"
    )
    incidents = read_incidents(spark, path, date_format="yyyy-MM-dd HH:mm")
    assert rows(incidents.select("date_text", "report_year")) == [
        ("03/14/2021 02:30:00 AM", 2021),
        (None, None),
        (None, None),
    ]


def test_validated_load_output_matches_verdict_counts(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    lines_df = read_table(spark, odd_dir, "export_lines")
    load = ValidatedLoad(spark, tmp_path)
    load.run(
        make_dataframe(
            spark, "export_lines", export_lines(1, [to_csv_line(make_incident(5))])
        )
    )
    with stop_before_publishing(1):
        load.run(lines_df)
    assert [row.asDict() for row in load.accepted().collect()] == [make_incident(5)]

    load.run(lines_df)
    counts = Counter()
    for row in load.verdict_counts().collect():
        counts[row.verdict] += row.line_count
    assert len(counts) == 7 and counts.total() == lines_df.count()
    assert complete_incidents(load.accepted()).count() == counts.pop("accepted")
    quarantine = load.quarantine().collect()
    del counts["header"], counts["blank"]
    assert Counter(row.verdict for row in quarantine) == counts
    assert {(row.file_id, row.line_no, row.line_text) for row in quarantine} <= set(
        rows(lines_df)
    )


def test_export_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a ",\\\r\n\t\0'
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    records = [
        make_incident(key, description=text)
        for key, text in enumerate([*texts, "NULL", None])
    ]
    export_incidents(make_dataframe(spark, "incidents", [make_incident(-1)]), tmp_path)
    round_trip_df = export_incidents(
        make_dataframe(spark, "incidents", records), tmp_path
    )
    assert [row.asDict() for row in sorted(round_trip_df.collect())] == records

    written_descriptions = []
    for file in Path(VersionedFolder(spark, tmp_path).current()).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as handle:
            header, *body = csv.reader(handle)
        assert ",".join(header) == HEADER
        written_descriptions += [fields[5] for fields in body]
    assert sorted(written_descriptions) == sorted([*texts, "NULL", ""])


def test_synthetic_incidents_are_deterministic_and_match_arrest_probabilities(spark):
    synthetic_df = generate_incidents(spark, 40_000)
    assert rows(generate_incidents(spark, 50)) == rows(
        synthetic_df.filter("incident_id < 50")
    )
    assert rows(generate_incidents(spark, 50, seed=1)) != rows(
        generate_incidents(spark, 50)
    )
    complete_df = complete_incidents(synthetic_df)
    assert complete_df.count() == 40_000
    baseline_df = complete_df.filter("NOT domestic AND event_hour NOT BETWEEN 2 AND 5")
    rates = dict(rows(baseline_df.groupBy("primary_type").agg(avg("label"))))
    assert rates == pytest.approx(ARREST_PROBABILITIES, abs=0.03)
