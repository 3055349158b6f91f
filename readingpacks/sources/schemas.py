"""Explicit schemas for all tables. Schema inference is avoided because it would strip leading zeros from codes."""

from readingpacks.functions.forms import FORM_FIELDS


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


DISTRICT_FIELDS = (
    "dept",
    "dept_name",
    "commune",
    "commune_name",
    "district",
    "canton",
    "canton_name",
)
RECIPIENT_FIELDS = ("dept", "district", "last_name", "first_name", "sex")
REPORT_FIELDS = ("postcode", "town", "meeting_date", "organiser", "url", "doc")

_FORM_DDL = f"{_string_fields_ddl(*FORM_FIELDS)}, responses array<struct<{_string_fields_ddl('question_id', 'question', 'answer')}>>"
_COUNTS_DDL = "n_authors bigint, n_contributions bigint"
_RANKS_DDL = f"dept string, district string, {_COUNTS_DDL}, rank_national bigint, rank_dept bigint"
_ACCURACY_DDL = "n_held_out bigint, accuracy double, baseline_accuracy double"
_EXPORT_LINEAGE_DDL = "exported_at timestamp, record_no bigint, document_no int"

# Job input tables, each supplied as `<name>.parquet`.
INPUT_SCHEMAS = {
    "contributions": f"load_no bigint, {_FORM_DDL}",
    "export_records": "record_no bigint, file_name string, exported_at timestamp, payload string",
    "csv_files": "file_id bigint, kind string, file_name string, content binary",
    "registry_files": "file_name string, content binary",
    "listing_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "annotations": f"{_string_fields_ddl('theme', 'reference', 'question_id', 'tag')}, annotator bigint, weight double",
    "ledger": "entry_no bigint, target_id string, reference string",
    "meeting_docs": _string_fields_ddl(*REPORT_FIELDS),
    "district_communes": _string_fields_ddl(*DISTRICT_FIELDS),
    "postal_communes": f"{_string_fields_ddl('commune', 'commune_name', 'postcode')}, lon double, lat double",
    "recipients": _string_fields_ddl(*RECIPIENT_FIELDS),
    "departments": _string_fields_ddl("dept", "dept_name"),
    "withdrawals": "request_no bigint, reference string, withdrawn_at timestamp",
    "reinstatements": "notice_no bigint, reference string, reinstated_at timestamp",
    "pack_files": "file_no bigint, target_id string, content binary",
}

# Stored contributions and meeting reports track the source of each version in whichever of these columns apply.
LINEAGE_COLUMNS = frozenset(
    {
        "load_no",
        "exported_at",
        "record_no",
        "document_no",
        "fetched_at",
        "page_id",
        "link_no",
    }
)

# Tables written by the jobs.
STORED_SCHEMAS = {
    **INPUT_SCHEMAS,
    "contributions": f"load_no bigint, {_EXPORT_LINEAGE_DDL}, {_FORM_DDL}, payload_chars bigint",
    "csv_files": f"{INPUT_SCHEMAS['csv_files']}, uri string",
    "meeting_docs": f"fetched_at timestamp, page_id bigint, link_no int, {_string_fields_ddl(*REPORT_FIELDS)}",
    "authors": _string_fields_ddl("author_id", "author_type", "postcode"),
    "crosswalk": _string_fields_ddl(
        "target_id", *RECIPIENT_FIELDS, "commune", "postcode", "email"
    ),
    "ranks": _RANKS_DDL,
    "map_layer": f"{_string_fields_ddl('dept', 'district', 'first_name', 'last_name', 'url')}, longitude double, latitude double",
    "incoming_contributions": f"{_EXPORT_LINEAGE_DDL}, {_FORM_DDL}",
    "postcode_activity": (
        f"postcode string, longitude double, latitude double, {_COUNTS_DDL}, n_reports bigint, n_meetings bigint"
    ),
    "finished_packs": (
        "target_id string, folder string, quota int, reading_minutes bigint, reading_hours bigint, "
        "contents array<struct<reference string, digest binary>>, last_entry bigint"
    ),
    "pack_index": "url string, n_points bigint, status string, reading_hours bigint, location string",
    "removals": (
        f"{_string_fields_ddl('target_id', 'reference', 'theme')}, withdrawn_at timestamp, n_left bigint, "
        "replacement string, tier int, is_local boolean"
    ),
    "standing": (
        "reference string, is_requested boolean, withdrawn_at timestamp, reinstated_at timestamp, last_removed bigint"
    ),
    "erasures": f"{_string_fields_ddl('reference', 'table_name', 'version')}, n_rows bigint",
    "erasure_leftovers": _string_fields_ddl("folder"),
    "unchecked_files": "file_no bigint, target_id string",
    "heard_postcodes": _string_fields_ddl("postcode"),
    "current_keys": "reference string, postcode string, load_no bigint",
    "recipient_authors": "target_id string, n_authors bigint, n_joined_rows bigint",
    "author_sketches": "department string, day date, authors binary",
    "live_contributions": f"{_EXPORT_LINEAGE_DDL}, {_FORM_DDL}, n_versions bigint",
    "live_ranks": _RANKS_DDL,
    "annotated_answers": (
        f"load_no bigint, response_no int, {_string_fields_ddl('tag', 'reference', 'question_id', 'postcode', 'answer')}"
    ),
    "arrived_answers": (
        f"load_no bigint, response_no int, {_string_fields_ddl('reference', 'question_id', 'postcode', 'answer')}, batch_id bigint"
    ),
    "arrived_tags": f"{_string_fields_ddl('reference', 'question_id', 'tag')}, batch_id bigint",
    "undated_submissions": "load_no bigint, reference string, published_at string",
    "rejected_records": "file_name string, record_no bigint, reason string, content string",
    "hourly_submissions": "hour_start timestamp_ntz, theme string, n_rows bigint, n_references bigint",
    "author_visits": (
        "day date, author_id string, period timestamp_ntz, reference string, "
        "first_time timestamp_ntz, last_time timestamp_ntz"
    ),
    "author_sessions": (
        "author_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_references bigint, n_themes int"
    ),
    "area_samples": "department string, theme string, slot int, reference string",
    "quota_status": (
        "target_id string, theme string, n_missing int, reached_at timestamp_ntz, "
        "earliest array<struct<time timestamp_ntz, reference string>>"
    ),
    "tag_model": "question_id string, word string, tag string, weight bigint",
    "tag_accuracy": _ACCURACY_DDL,
    "theme_accuracy": _ACCURACY_DDL,
}
