"""Schema definitions for the traffic tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `fields`, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SESSION_SCHEMA = build_schema(
    session_id=StringType(),
    # Client IDs look numeric but would lose precision as doubles.
    client_id=StringType(),
    visit_date=DateType(),
    visit_time=StringType(),
    visit_number=LongType(),
    utm_source=StringType(),
    utm_medium=StringType(),
    utm_campaign=StringType(),
    utm_adcontent=StringType(),
    utm_keyword=StringType(),
    device_category=StringType(),
    device_os=StringType(),
    device_brand=StringType(),
    device_model=StringType(),
    device_screen_resolution=StringType(),
    device_browser=StringType(),
    geo_country=StringType(),
    geo_city=StringType(),
)

HIT_SCHEMA = build_schema(
    session_id=StringType(),
    hit_date=DateType(),
    hit_time=DoubleType(),
    hit_number=LongType(),
    hit_type=StringType(),
    hit_referer=StringType(),
    hit_page_path=StringType(),
    event_category=StringType(),
    event_action=StringType(),
    event_label=StringType(),
    event_value=DoubleType(),
)

SESSION_FIELDS = tuple(SESSION_SCHEMA.fieldNames())
HIT_FIELDS = tuple(HIT_SCHEMA.fieldNames())
RECORD_SCHEMAS = {"sessions": SESSION_SCHEMA, "hits": HIT_SCHEMA}

# The only hit columns needed for labelling and activity metrics.
ANALYSIS_HIT_FIELDS = (
    "session_id",
    "hit_date",
    "hit_time",
    "event_action",
    "hit_page_path",
)

CREATED_AT_FIELD = StructField("created_at", TimestampType())

SESSION_EXPORT_SCHEMA = build_schema(
    StructField("line_no", LongType()), *SESSION_SCHEMA
)
EXPORT_FILE_SCHEMA = build_schema(
    file_name=StringType(), kind=StringType(), body=StringType()
)
INBOX_FILE_SCHEMA = build_schema(
    file_name=StringType(), arrived_at=TimestampType(), body=StringType()
)
SCORE_REQUEST_SCHEMA = build_schema(
    request_id=LongType(), received_at=TimestampType(), body=StringType()
)
BUSINESS_TERM_SCHEMA = build_schema(
    term_id=LongType(), list_name=StringType(), term=StringType()
)

# Categorical fields that are encoded as model inputs, in feature order.
CATEGORY_FIELDS = (
    "device_category",
    "utm_medium",
    "utm_source",
    "geo_country",
    "geo_city",
)

# The UTM, device and geographic session fields. Each may have a serving vocabulary.
DESCRIPTIVE_FIELDS = tuple(
    name for name in SESSION_FIELDS if name.startswith(("utm_", "device_", "geo_"))
)
