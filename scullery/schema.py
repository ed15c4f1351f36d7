"""Inspection feed schemas and warehouse table definitions."""

from scullery.operators.constraints import Field, Table

# Allowed values for categorical fields, as defined by the publisher.
BOROUGHS = ("Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island")
GRADES = ("A", "B", "C", "N", "P", "Z")
CRITICAL_FLAGS = ("Critical", "Not Critical", "Not Applicable")

# Letter grades, from best to worst. The other grades mean pending or not yet graded.
LETTER_GRADES = ("A", "B", "C")

# String fields in the source feed.
GEOGRAPHY_CODES = (
    "council_district",
    "community_board",
    "census_tract",
    "bin",
    "bbl",
    "nta",
)
RESTAURANT_TEXT = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
)
COORDINATES = ("latitude", "longitude")
SECONDARY_DATES = ("grade_date", "record_date")
TEXT_FIELDS = (
    "camis",
    *RESTAURANT_TEXT,
    "inspection_date",
    "inspection_type",
    "action",
    "score",
    "grade",
    *SECONDARY_DATES,
    "violation_code",
    "violation_description",
    "critical_flag",
    *COORDINATES,
    *GEOGRAPHY_CODES,
)
OPTIONAL_FIELDS = (*SECONDARY_DATES, *GEOGRAPHY_CODES)
LOCATION_TYPE = "struct<type: string, coordinates: array<double>>"

# The grain is the composite key of an inspection, compared with null-safe equality.
GRAIN = ("camis", "inspection_date", "inspection_program", "inspection_type")
ADDRESS_FIELDS = ("building", "street", "zipcode")
RESTAURANT_VALUES = (*RESTAURANT_TEXT, *COORDINATES)
INSPECTION_VALUES = (
    "action",
    "score",
    "grade",
    "grade_date",
    "is_closed",
    "is_uninspected",
)
VIOLATION_VALUES = (
    "violation_code",
    "violation_description",
    "critical_flag",
    "is_critical",
)

# The fields of a cleaned record.
CLEAN_FIELDS = (
    "camis",
    *RESTAURANT_TEXT,
    "inspection_date",
    "is_uninspected",
    "inspection_program",
    "inspection_type",
    "action",
    "is_closed",
    "score",
    "grade",
    *SECONDARY_DATES,
    *VIOLATION_VALUES,
    *COORDINATES,
    *GEOGRAPHY_CODES,
)

RESPONSE_SCHEMA = (
    "fetch_id bigint, page_offset bigint, page_limit int, fetched_at timestamp, "
    "http_status int, body string"
)
RAW_SCHEMA = (
    "src_ord bigint, load_date date, "
    + "".join(f"{name} string, " for name in TEXT_FIELDS)
    + f"location {LOCATION_TYPE}, loaded_at timestamp"
)

SCORE_TYPE = "decimal(5,1)"
COORDINATE_TYPE = "decimal(9,6)"

_PERMIT_ID_FIELD = Field("camis", required=True, max_length=12)
_GRAIN_FIELDS = (
    _PERMIT_ID_FIELD,
    Field("inspection_date", "date"),
    Field("inspection_program"),
    Field("inspection_type"),
)
_MONTH_PARTITION_EXPR = "coalesce(left(string(inspection_date), 7), 'undated')"
_LOADED_AT = Field("loaded_at", "timestamp_ntz", required=True)

DIM_RESTAURANT = Table(
    "dim_restaurant",
    (
        _PERMIT_ID_FIELD,
        Field("dba"),
        Field("boro", max_length=20),
        Field("building", max_length=50),
        Field("street"),
        Field("zipcode", max_length=5),
        Field("phone", max_length=12),
        Field("cuisine_description"),
        *(Field(name, COORDINATE_TYPE) for name in COORDINATES),
        _LOADED_AT,
    ),
    sort_by=("camis",),
    unique={"restaurant_key": ("camis",)},
)

FCT_INSPECTION = Table(
    "fct_inspection",
    (
        Field("inspection_id", "bigint", required=True),
        *_GRAIN_FIELDS,
        Field("action"),
        Field("score", SCORE_TYPE),
        Field("grade", max_length=1),
        Field("grade_date", "date"),
        Field("is_closed", "boolean"),
        Field("is_uninspected", "boolean", required=True, default=False),
        _LOADED_AT,
    ),
    sort_by=("inspection_date", "camis"),
    id_column="inspection_id",
    unique={"inspection_day_grain": GRAIN},
    checks={"score_non_negative": "score >= 0", "grade_valid": f"grade IN {GRADES}"},
    parent=DIM_RESTAURANT.name,
    partition_by=_MONTH_PARTITION_EXPR,
)

FCT_VIOLATION = Table(
    "fct_violation",
    (
        Field("violation_id", "bigint", required=True),
        *_GRAIN_FIELDS,
        Field("violation_code", required=True, max_length=10),
        Field("violation_description"),
        Field("critical_flag", max_length=20),
        Field("is_critical", "boolean"),
        _LOADED_AT,
    ),
    sort_by=("inspection_date", "camis"),
    id_column="violation_id",
    checks={"critical_flag_valid": f"critical_flag IN {CRITICAL_FLAGS}"},
    parent=DIM_RESTAURANT.name,
    partition_by=_MONTH_PARTITION_EXPR,
)

QUARANTINE = Table(
    "quarantine",
    (
        Field("quarantine_id", "bigint", required=True),
        Field("camis"),
        Field("dba"),
        Field("inspection_date"),
        Field("reject_reason", required=True),
        Field("raw_record"),
        Field("loaded_at", "timestamp", required=True),
    ),
    sort_by=("reject_reason",),
    id_column="quarantine_id",
)

# In dependency order: parent tables precede the tables that reference them.
WAREHOUSE = {
    t.name: t for t in (DIM_RESTAURANT, FCT_INSPECTION, FCT_VIOLATION, QUARANTINE)
}
