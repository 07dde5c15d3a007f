"""Schemas for the inputs and the two core tables. All columns are nullable.

Dates and times are wall-clock values without a time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
INT = IntegerType()
STRING = StringType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by nullable ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``; raise ``ValueError`` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError("unexpected schema: " + "; ".join(errors))
    return df.select(*expected_types)


# The toll system's message log. source_index is unique and increases in arrival order.
LOG = build_schema(
    source_index=BIGINT,
    message_no=BIGINT,
    station=BIGINT,
    lane=BIGINT,
    transit_date=DATE,
    transit_secs=BIGINT,
    work_key=STRING,
    origin=BIGINT,
    destination=BIGINT,
    payment=BIGINT,
    entry_status=BIGINT,
    obu_payment=BIGINT,
    entry_station=BIGINT,
    entry_date=DATE,
    entry_secs=BIGINT,
    entry_lane=BIGINT,
    advance_flag=BIGINT,
)

# The message payload sent by a lane. Log rows that match on all these columns are duplicates.
MESSAGE_COLUMNS = [name for name in LOG.names if name != "source_index"]

# A transit with times formatted as HH:MM:SS. The CSV files use the same field order.
TRANSIT = build_schema(
    message_no=BIGINT,
    station=BIGINT,
    lane=BIGINT,
    transit_date=DATE,
    transit_time=STRING,
    work_key=STRING,
    origin=BIGINT,
    destination=BIGINT,
    payment=BIGINT,
    entry_status=BIGINT,
    obu_payment=BIGINT,
    entry_station=BIGINT,
    entry_date=DATE,
    entry_time=STRING,
    entry_lane=BIGINT,
)

# A row of the raw table. A travel_seconds of 0 means unknown.
RAW = build_schema(TRANSIT, travel_seconds=BIGINT)

# A row of the minute table. A min_travel_seconds of 0 means unknown.
MINUTE = build_schema(
    origin=BIGINT,
    destination=BIGINT,
    transit_date=DATE,
    minute_of_day=INT,
    vehicles=BIGINT,
    min_travel_seconds=BIGINT,
)

# A data point in a chart series.
REPORT = build_schema(
    station=BIGINT,
    anchor_date=DATE,
    weeks_back=INT,
    transit_date=DATE,
    metric=STRING,
    title=STRING,
    minute_of_day=INT,
    value=DOUBLE,
)

PLAZA = build_schema(
    station=BIGINT,
    plaza_name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    main_origin=BIGINT,
    main_destination=BIGINT,
)
PLACE = build_schema(node_id=BIGINT, node_name=STRING, lat=DOUBLE, lon=DOUBLE)
POINT = build_schema(
    build_schema(station=BIGINT, node_role=STRING, node_rank=INT), PLACE
)
NODE = build_schema(POINT, main_origin=BIGINT, main_destination=BIGINT)
PLAZA_CONFIG = build_schema(
    PLAZA, origins=ArrayType(PLACE), destinations=ArrayType(PLACE)
)

CSV_LINE = build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
CURSOR = build_schema(transit_date=DATE, last_index=BIGINT)
REPORT_REQUEST = build_schema(
    request_id=BIGINT, station=BIGINT, anchor_date=DATE, element_name=STRING
)
LOAD_REQUEST = build_schema(
    run_id=BIGINT,
    run_date=DATE,
    start_day=STRING,
    until_yesterday=BOOLEAN,
    only_print=BOOLEAN,
)

# A road patrol incident report. first_minute and last_minute are both inclusive.
INCIDENT_REPORT = build_schema(
    report_id=BIGINT,
    station=BIGINT,
    incident_date=DATE,
    first_minute=INT,
    last_minute=INT,
    cause=STRING,
)
