"""Field layouts of the two feeds, the keyed tables and their cells."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Positional fields of an event feed line, in feed order.
EVENT_FIELDS = [
    "rdf_name", "sn", "op_time", "event_id", "event_name", "event_time", "duration",
    "exceedance", "pilot_initiated", "has_lds", "event_type", "event_func", "insert_idx",
    "lds_data",
]

# Cell qualifier of each event field, in the same order as EVENT_FIELDS.
EVENT_QUALIFIERS = ["F", "SN", "OT", "EI", "EN", "T", "D", "X", "PI", "HL", "ET", "EF", "II", "LD"]

# Positional fields of a parameter series feed line, in feed order.
SERIES_FIELDS = [
    "rdf_name", "sn", "op_time", "series_id", "param_id", "param_type", "valid_z64",
    "offset_z64", "value_z64",
]

# The six stored cells of a series chunk: qualifier and the column holding its value.
SERIES_CELLS = [
    ("F", "rdf_name"), ("R", "param_id"), ("Y", "param_type"),
    ("D", "valid_bytes"), ("T", "offset_bytes"), ("V", "value_bytes"),
]

# Stored cells of a row of each table.
CELLS_PER_ROW = {"event": len(EVENT_FIELDS), "series": len(SERIES_CELLS)}

# Column family of every cell.
FAMILY = "f"

# Default key layout: number of salts and how many salts share one bucket (region).
NUM_SALTS = 100
SALTS_PER_BUCKET = 10
NUM_BUCKETS = 10


@dataclass(frozen=True)
class KeyLayout:
    """How a table spreads its keys: so many regions (buckets), each of so many salts."""

    regions: int = NUM_BUCKETS
    salts_per_region: int = SALTS_PER_BUCKET

    def __post_init__(self):
        if self.regions < 1 or self.salts_per_region < 1 or self.num_salts > 32767:
            raise ValueError("a layout has at least 1 region and 1 salt, and at most 32767 salts")

    @property
    def num_salts(self) -> int:
        return self.regions * self.salts_per_region

    def bucket_of_key(self, key: bytes) -> int:
        """Region of a row key, from its first two bytes."""
        return min(int.from_bytes(key[:2].ljust(2, b"\x00"), "big") // self.salts_per_region, self.regions - 1)


DEFAULT_LAYOUT = KeyLayout()

# Third field of a header line.
HEADER_MARK = "OPTIME"

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

EVENT_TABLE_COLUMNS = [
    "fleet_id", "sn", "op_ms", "event_id", "offset", "salt", "logical_key", "row_key",
    "bucket", "load_id", "rdf_name", "op_time", "event_name", "event_time", "duration",
    "exceedance", "pilot_initiated", "has_lds", "event_type", "event_func", "insert_idx",
    "lds_data",
]

SERIES_TABLE_COLUMNS = [
    "fleet_id", "sn", "op_ms", "series_id", "offset", "salt", "logical_key", "row_key",
    "bucket", "load_id", "rdf_name", "param_id", "param_type", "valid_bytes",
    "offset_bytes", "value_bytes", "truncated",
]

# Tie-break among versions of one key written by the same load: the greatest tuple wins.
EVENT_VERSION_ORDER = EVENT_FIELDS
SERIES_VERSION_ORDER = [
    "rdf_name", "param_id", "param_type", "valid_bytes", "offset_bytes", "value_bytes",
    "truncated",
]

REJECTS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Quarantine rows as stored; ``copies`` counts equal lines of a file whose lines have no number.
QUARANTINE_SCHEMA = T.StructType([
    *REJECTS_SCHEMA.fields,
    T.StructField("load_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("copies", T.LongType()),
])

# Search document mapping: (table column, document field, document type), as the
# indexer's row-to-document mapping declares it.
DOCUMENT_MAPPING = [
    ("rdf_name", "RDF_Name", "string"),
    ("sn", "SN", "string"),
    ("op_time", "OpTime", "string"),
    ("event_id", "Event_ID", "string"),
    ("event_name", "Event_Name", "string"),
    ("event_time", "Timestamp", "string"),
    ("duration", "Duration", "int"),
    ("exceedance", "Exceedence", "int"),
    ("pilot_initiated", "Pilot_initiated", "boolean"),
    ("has_lds", "Has_LDS", "boolean"),
    ("event_type", "Event_Type", "string"),
    ("event_func", "Event_Func", "string"),
    ("insert_idx", "Insert_IDX", "int"),
    ("lds_data", "LDS_Data", "string"),
]

# Date formats the indexer tries, in order, for its date fields (all read as UTC).
DATE_INPUT_FORMATS = ["MMMM d, yyyy", "yyyy-MM-dd", "MMMM d,yyyy", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"]
DATE_OUTPUT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Number of index shards the search index is written with.
INDEX_SHARDS = 2
