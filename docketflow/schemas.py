"""Declared schemas of the case tables, the pages and the dimensions.

Every read uses one of these, so a drifting file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_SNAPSHOT = "snapshot_date DATE, filing_year INT"

CASE_OVERVIEWS = (
    "case_code STRING, style STRING, case_type STRING, date STRING, url STRING, status STRING, location STRING"
)
CASE_PARTIES = "id BIGINT, case_code STRING, name STRING, addr STRING, others STRING, party_side STRING, removed STRING"
LAWYERS = "id BIGINT, case_code STRING, party_name STRING, name STRING, status STRING, striked BOOLEAN"
JUDGMENTS = "id BIGINT, case_code STRING, case_type STRING, party STRING, decision STRING, date STRING"
FILES = "id BIGINT, case_code STRING, url STRING, path STRING"
CASE_EVENTS = (
    "id BIGINT, case_code STRING, date STRING, title STRING, issued_date STRING, signed_date STRING, "
    "creation_date STRING, status_date STRING, status STRING, officer STRING, time STRING, result STRING, "
    "link STRING, canceled STRING"
)

# Record columns of each case table, without the snapshot columns.
RECORD_DDL = {
    "case_overviews": CASE_OVERVIEWS,
    "case_parties": CASE_PARTIES,
    "lawyers": LAWYERS,
    "judgments": JUDGMENTS,
    "files": FILES,
    "case_events": CASE_EVENTS,
}

CASE_TABLES = tuple(RECORD_DDL)
# Tables that the weekly merge carries forward (files are not merged).
MERGED_TABLES = ("case_overviews", "case_parties", "lawyers", "judgments", "case_events")

BLOBS = "path STRING, content BINARY"
COURT_PAGES = (
    "page_ord BIGINT, kind STRING, url STRING, location STRING, case_code STRING, html STRING, fetched_at TIMESTAMP"
)
DEMOGRAPHICS = "GEOID STRING, NAM STRING, AllPov DOUBLE, NHWhite DOUBLE, RentrUntsP DOUBLE, RentrUnts BIGINT, POC DOUBLE"
FILE_SIGNATURES = "ext STRING, magic_hex STRING, description STRING"

OTHER_DDL = {
    "blobs": BLOBS,
    "court_pages": COURT_PAGES,
    "demographics": DEMOGRAPHICS,
    "file_signatures": FILE_SIGNATURES,
}


def table_ddl(table: str) -> str:
    """Full DDL of a stored table, snapshot columns included for case tables."""
    if table in RECORD_DDL:
        return f"{RECORD_DDL[table]}, {_SNAPSHOT}"
    return OTHER_DDL[table]


def table_schema(table: str) -> StructType:
    return StructType.fromDDL(table_ddl(table))


def record_columns(table: str) -> list[str]:
    return [f.name for f in StructType.fromDDL(RECORD_DDL[table]).fields]
