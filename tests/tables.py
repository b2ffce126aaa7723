"""Builders for small test tables. All records are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.schema import EXPORT_SCHEMA, INCIDENT_SCHEMA, TABLE_SCHEMAS

HEADER = ",".join(EXPORT_SCHEMA.names)
NAN, INFINITY = float("nan"), float("inf")

# The last two sort differently in UTF-8 and in UTF-16.
EDGE_CASE_TYPES = [
    "THEFT ",
    " THEFT",
    "theft",
    "CAFÉ",
    "CAFÉ",
    "A, B",
    "～",
    "\U0001f600",
]
EDGE_CASE_LOCATIONS = [
    "",
    "  ",
    "NULL",
    None,
    'THE "PIER"',
    "SCHOOL, YARD",
    "A\\B",
    *"CDEFGHIJ",
]
EDGE_CASE_DESCRIPTIONS = [
    'say "hi", twice',
    "back\\",
    "\ttab ",
    "",
    None,
    '"',
    "#1",
    'a,"b' * 9000,
]
INVALID_DATES = [
    "",
    "2021-03-14",
    "2021-03-14T02:30:00",
    "02/30/2021 01:00:00 AM",
    "02/29/2100 01:00:00 AM",
    "03/14/2021 13:00:00 PM",
    "03/14/2021 00:10:00 AM",
    "03/14/2021 01:60:00 AM",
    "03/14/2021 01:00:60 AM",
    "03/14/2021 01:00:00",
    "3/14/2021 01:00:00 AM",
    "03/14/0000 01:00:00 AM",
    " 03/14/2021 01:00:00 AM",
    "03/14/2021 01:00:00 AM ",
    "03/14/2021  1:00:00 AM",
    "٠3/14/2021 01:00:00 AM",
]
# Covers DST gaps, a DST overlap, a leap day, and both 12 AM and 12 PM.
EDGE_CASE_DATES = [
    "03/14/2021 02:30:00 AM",
    "11/07/2021 01:30:00 am",
    "02/29/2000 12:00:00 AM",
    "03/08/2026 02:30:00 AM",
    "12/31/1969 12:59:59 pM",
]


def date_text(timestamp):
    return timestamp.strftime("%m/%d/%Y %I:%M:%S ") + (
        "PM" if timestamp.hour >= 12 else "AM"
    )


def make_incident(incident_id, **overrides):
    """Build a complete incident record from default values and the given overrides."""
    defaults = {
        "incident_id": incident_id,
        "case_number": f"C{incident_id}",
        "date_text": "01/05/2023 11:05:00 PM",
        "block_address": "001XX MAIN",
        "primary_type": "THEFT",
        "description": "PLAIN",
        "location_description": "STREET",
        "arrest": False,
        "domestic": False,
        "district": 1,
        "report_year": 2023,
    }
    return {**defaults, **overrides}


def make_message(message_id, incident_id, offset_minutes=0, **overrides):
    """Build a feed message updated and received `offset_minutes` after the start of 2026."""
    timestamp = datetime(2026, 1, 1) + timedelta(minutes=offset_minutes)
    timestamps = {"updated_at": timestamp, "received_at": timestamp}
    return {
        "message_id": message_id,
        **make_incident(incident_id),
        **timestamps,
        **overrides,
    }


def make_arrow_table(name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(folder, **records_by_table):
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def export_lines(file_id, csv_lines):
    numbered_lines = enumerate([HEADER, *csv_lines], start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in numbered_lines
    ]


def to_csv_line(record):
    def format_field(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if {'"', ","} & set(text) else text

    return ",".join(format_field(record[name]) for name in INCIDENT_SCHEMA.names)


def make_edge_case_tables():
    """Build tables containing nulls, duplicates, ties and hot keys."""
    rng = random.Random(7)
    incidents = [
        _make_edge_case_incident(rng, key, datetime(2021, 3, 1))
        for key in range(-5, 900)
    ]
    incidents += [
        make_incident(1000 + key, primary_type="UNSOLVED", arrest=None)
        for key in range(100)
    ]
    incidents += [
        make_incident(
            2**63 - 1,
            description="two\nlines\r\nand a third\r",
            date_text="03/14/2021\n",
        ),
        make_incident(2001, date_text=EDGE_CASE_DATES[0] + "\n"),
        dict.fromkeys(INCIDENT_SCHEMA.names) | {"incident_id": 2000},
    ]
    incidents += [
        make_incident(3000 + key, primary_type=f"RARE {key}") for key in range(12)
    ]
    return {
        "incidents": _with_duplicates(rng, incidents),
        "incident_feed": _with_duplicates(
            rng, [_make_edge_case_message(rng, key) for key in range(600)]
        ),
        "export_lines": _make_edge_case_export_lines(rng),
        "scored_records": _with_duplicates(rng, _make_edge_case_scored_records(rng)),
        "model_runs": _make_edge_case_model_runs(),
        "legacy_tallies": _with_duplicates(
            rng, [_make_edge_case_tally(rng) for _ in range(80)]
        ),
    }


def _with_duplicates(rng, records):
    records = records + rng.sample(records, len(records) // 10) + [records[7]] * 40
    rng.shuffle(records)
    return records


def _make_edge_case_incident(rng, incident_id, start):
    primary_type = rng.choice(
        ["THEFT", "THEFT", "DRUGS", "", None, rng.choice(EDGE_CASE_TYPES)]
    )
    timestamp = start + timedelta(
        hours=rng.randrange(0, 2400, 6), seconds=rng.choice([0, 0, 1])
    )
    edge_case_date = rng.choice([None, *INVALID_DATES, *EDGE_CASE_DATES])
    arrest = rng.random() < (0.9 if primary_type == "DRUGS" else 0.2)
    return make_incident(
        incident_id,
        case_number=rng.choice([None, "", f"C{incident_id // 2}"]),
        date_text=edge_case_date if rng.random() < 0.15 else date_text(timestamp),
        block_address=rng.choice(
            ["DESK", "DESK", None, "", *[f"B{rng.randrange(30)}"] * 2]
        ),
        primary_type=primary_type,
        description=(
            rng.choice(EDGE_CASE_DESCRIPTIONS) if rng.random() < 0.2 else "PLAIN"
        ),
        location_description=rng.choice(EDGE_CASE_LOCATIONS),
        arrest=None if rng.random() < 0.1 else arrest,
        domestic=rng.choice([True, None, *[False] * 6]),
        district=rng.choice([None, 0, -3, 99, 25, 2, *[1] * 6]),
        report_year=rng.choice([None, 2016, 2019, 2020, 2021, 2021, 2021]),
    )


def _make_edge_case_message(rng, message_id):
    start = datetime(2026, 1, 1)
    incident_id = rng.choice([3, rng.randrange(200), 5000 + rng.randrange(100)])
    return {
        "message_id": message_id,
        **_make_edge_case_incident(rng, incident_id, start),
        **({"primary_type": "BRAND NEW"} if rng.random() < 0.05 else {}),
        "updated_at": start + timedelta(days=rng.randrange(4)),
        "received_at": start
        + timedelta(
            hours=rng.randrange(0, 2400, 6), microseconds=rng.choice([0, 0, 1])
        ),
    }


def _make_edge_case_export_lines(rng):
    edge_case_values = [
        "007",
        "+7",
        "-0",
        "7.0",
        " 7",
        "1e3",
        "2147483648",
        "9" * 20,
        "TRUE",
        "yes",
        "٧",
    ]
    export_rows = export_lines(9, [])
    for file_id, num_records in {-1: 30, 2: 700, 2**40: 170}.items():
        csv_lines = [
            "",
            "   ",
            "\t",
            ",",
            '"',
            '""',
            '1,"',
            '1,"a""',
            HEADER,
            "," * 10,
            "," * 14,
        ]
        csv_lines.append(to_csv_line(make_incident(-7)) + "," * 100_000)
        for key in range(num_records):
            record = _make_edge_case_incident(rng, key, datetime(2021, 3, 1))
            if rng.random() < 0.15:
                column = rng.choice(
                    ["incident_id", "arrest", "district", "report_year"]
                )
                record[column] = rng.choice([None, *edge_case_values])
            line = to_csv_line(record)
            malformed_line = rng.choice(
                [line[: rng.randrange(len(line))], line + ',"extra, field",2']
            )
            csv_lines += [malformed_line if rng.random() < 0.2 else line] * rng.choice(
                [1, 1, 1, 2]
            )
        rng.shuffle(csv_lines)
        export_rows += export_lines(file_id, csv_lines)
    rng.shuffle(export_rows)
    return export_rows


def _make_edge_case_scored_records(rng):
    edge_case_scores = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        -0.0,
        0.0,
        1.0,
        -0.5,
        1.5,
        0.07,
        0.29,
        0.3,
    ]
    score_generators = {
        1: lambda: rng.choice([rng.random(), rng.choice(edge_case_scores)]),
        2: lambda: rng.choice([round(rng.random(), 2), rng.choice(edge_case_scores)]),
        3: lambda: 0.25,
        4: rng.random,
        5: lambda: None,
        6: lambda: 0.5 + rng.random() * 1e-12,
        99: rng.random,
    }
    return [
        {
            "record_id": record_id,
            "run_id": run_id,
            "primary_type": rng.choice(["THEFT", "1", "", None]),
            "district": rng.choice([1, 1, -2, None]),
            "arrest_label": {4: 0, 5: None}.get(
                run_id, rng.choice([0, 0, 0, 1, 1, None, 2])
            ),
            "prediction": rng.choice([0.0, 0.0, 1.0, 1.0, None, NAN, 0.5]),
            "score": generate_score(),
            "scored_at": datetime(2026, 1, 1) + timedelta(hours=rng.randrange(96)),
        }
        for run_id, generate_score in score_generators.items()
        for record_id in rng.sample(range(500), 400 if run_id == 1 else 120)
    ]


def _make_edge_case_model_runs():
    runs = [
        (1, "a", "logistic", 2.0),
        (2, "a", "logistic", 4.0),
        (3, "a", "forest", None),
        (4, "b", "forest", 1.0),
        (5, "b", "logistic", 3.0),
        (6, "b", "boosted", 0.0),
        (7, "c", "boosted", None),
        (8, "d", "stump", 1.0),
    ]
    return [dict(zip(TABLE_SCHEMAS["model_runs"].names, run)) for run in runs]


def _make_edge_case_tally(rng):
    return {
        "batch_id": rng.randrange(3),
        "report": rng.choice(["type", "location", "year", "arrest", "weather"]),
        "group_key": rng.choice(["THEFT", '"SCHOOL', "2021", "true", "NULL", "", None]),
        "tally": rng.choice([None, None, 0, 5, 100]),
    }
