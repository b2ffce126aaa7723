"""Schemas of the library's input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Incident fields in export order: (column name, CSV header name, data type).
_INCIDENT_FIELDS = (
    ("incident_id", "ID", LongType()),
    ("case_number", "Case Number", StringType()),
    ("date_text", "Date", StringType()),
    ("block_address", "Block", StringType()),
    ("primary_type", "Primary Type", StringType()),
    ("description", "Description", StringType()),
    ("location_description", "Location Description", StringType()),
    ("arrest", "Arrest", BooleanType()),
    ("domestic", "Domestic", BooleanType()),
    ("district", "District", IntegerType()),
    ("report_year", "Year", IntegerType()),
)

INCIDENT_SCHEMA = _struct(
    **{name: data_type for name, _, data_type in _INCIDENT_FIELDS}
)
EXPORT_SCHEMA = _struct(
    **{header: data_type for _, header, data_type in _INCIDENT_FIELDS}
)
HEADER_NAMES = {name: header for name, header, _ in _INCIDENT_FIELDS}

FEED_SCHEMA = _struct(
    message_id=LongType(),
    **{field.name: field.dataType for field in INCIDENT_SCHEMA},
    updated_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

SCORED_RECORD_SCHEMA = _struct(
    record_id=LongType(),
    run_id=LongType(),
    primary_type=StringType(),
    district=IntegerType(),
    arrest_label=IntegerType(),
    prediction=DoubleType(),
    score=DoubleType(),
    scored_at=TimestampNTZType(),
)

TABLE_SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_feed": FEED_SCHEMA,
    "scored_records": SCORED_RECORD_SCHEMA,
    "export_lines": _struct(
        file_id=LongType(), line_no=LongType(), line_text=StringType()
    ),
    "model_runs": _struct(
        run_id=LongType(),
        submission=StringType(),
        model_name=StringType(),
        train_seconds=DoubleType(),
    ),
    "legacy_tallies": _struct(
        batch_id=LongType(),
        report=StringType(),
        group_key=StringType(),
        tally=LongType(),
    ),
}
