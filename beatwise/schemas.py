"""Fixed schemas of the feeds and of the merged crime table.

The feeds arrive as text: every column the project types as a date or a
double is still a string here, and is parsed by ``beatwise.functions.parsing``.
"""

from pyspark.sql import types as T

_S = T.StringType()

# Column order of a monthly street CSV file (bound by position, header ignored).
STREET_CSV_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude",
    "location", "lsoa_code", "lsoa_name", "crime_type", "last_outcome", "context",
]

# Column order of a monthly outcome CSV file.
OUTCOME_CSV_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude",
    "location", "lsoa_code", "lsoa_name", "outcome_type",
]

STREET_CSV = T.StructType([T.StructField(c, _S) for c in STREET_CSV_COLUMNS])
OUTCOME_CSV = T.StructType([T.StructField(c, _S) for c in OUTCOME_CSV_COLUMNS])

# Street feed as stored: one row per CSV data line plus its file and arrival time.
STREET_REPORTS = T.StructType(
    STREET_CSV.fields
    + [T.StructField("source_file", _S), T.StructField("received_at", T.TimestampType())]
)
OUTCOME_REPORTS = T.StructType(
    OUTCOME_CSV.fields
    + [T.StructField("source_file", _S), T.StructField("received_at", T.TimestampType())]
)

# Raw delivered CSV text, one row per physical line.
FEED_LINES = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", _S),
    T.StructField("received_at", T.TimestampType()),
])

POLICE_FORCES = T.StructType([
    T.StructField("district_slug", _S),
    T.StructField("force_name", _S),
    T.StructField("region", _S),
])

LSOA_AREAS = T.StructType([
    T.StructField("lsoa_code", _S),
    T.StructField("lsoa_name", _S),
    T.StructField("district_slug", _S),
    T.StructField("centroid_lat", T.DoubleType()),
    T.StructField("centroid_lon", T.DoubleType()),
])

OUTCOME_GROUPS = T.StructType([T.StructField("outcome_type", _S), T.StructField("outcome_group", _S)])

# The merged table: one row per crime.
MERGED_COLUMNS = ["crimeId", "districtName", "latitude", "longitude", "crimeType", "lastOutcome"]
MERGED = T.StructType([
    T.StructField("crimeId", _S),
    T.StructField("districtName", _S),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("crimeType", _S),
    T.StructField("lastOutcome", _S),
])


def typed_csv_schema(columns: list[str]) -> T.StructType:
    """Schema of parsed CSV rows: month a date, coordinates doubles, the rest text."""
    kinds = {"month": T.DateType(), "longitude": T.DoubleType(), "latitude": T.DoubleType()}
    return T.StructType(
        [T.StructField("file_name", _S), T.StructField("line_no", T.LongType())]
        + [T.StructField(c, kinds.get(c, _S)) for c in columns]
    )

# The winning rows kept beside the merged columns, so later deliveries merge exactly.
STREET_STATE = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("districtName", _S),
    T.StructField("crime_type", _S), T.StructField("last_outcome", _S),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
])
OUTCOME_STATE = T.StructType([T.StructField("month", T.DateType()), T.StructField("outcome_type", _S)])
STORED = T.StructType(
    MERGED.fields
    + [T.StructField("_street", STREET_STATE), T.StructField("_outcome", OUTCOME_STATE)]
)
