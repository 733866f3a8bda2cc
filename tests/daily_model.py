"""Pure-Python reference implementation of the daily Spark sync jobs, processing one day and one row at a time."""

import json
import re
from datetime import datetime

from tablesync.schemas import MEMBERSHIPS, ORGANIZATIONS, STORED_TABLES
from tests.support import read_rows


class RunRejected(Exception):
    """Raised when a run fails validation and must not be applied."""


def reference_sync(data_dir, input_pages=None, max_delete_share=1):
    """Return the outcomes (without error messages) and final tables. ``input_pages`` overrides both page tables."""
    tables = {name: read_rows(data_dir, name) for name in STORED_TABLES}
    changes, listings = input_pages or (
        read_rows(data_dir, "org_pages"),
        read_rows(data_dir, "membership_pages"),
    )
    jobs = [
        ("organizations", "organizations", changes, _merge_organizations),
        ("extra_fields", "org_extra_fields", changes, _replace_attributes),
        ("memberships", "org_memberships", listings, _sync_memberships),
    ]
    outcomes = []
    for run_date in sorted({page["run_date"] for page in changes + listings}):
        for job, name, pages, apply_run in jobs:
            try:
                rows, written, deleted = apply_run(
                    tables[name], [p for p in pages if p["run_date"] == run_date]
                )
                if job == "memberships" and deleted > max_delete_share * len(
                    tables[name]
                ):
                    status, written, deleted = "blocked", 0, 0
                else:
                    status, tables[name] = (
                        "applied" if written or deleted else "no_change"
                    ), rows
            except RunRejected:
                status, written, deleted = "failed", 0, 0
            outcomes.append(
                (run_date, job, status, written, deleted, len(tables[name]))
            )
    return outcomes, tables


def reference_best_attempts(pages, is_change_feed):
    """Return the last successful page per run and request URL, falling back to the last attempt."""

    def is_successful(page):
        try:
            body = json.loads(page["body"])
        except (TypeError, ValueError):
            return False
        if page["http_status"] != 200 or not isinstance(body, dict):
            return False
        is_last = body.get("end_of_stream")
        return (
            not is_change_feed
            or is_last is True
            or (is_last is False and isinstance(body.get("next_page"), str))
        )

    ranked = sorted(pages, key=lambda page: (is_successful(page), page["page_no"]))
    return list(
        {(page["run_date"], page["request_url"]): page for page in ranked}.values()
    )


def _merge_organizations(stored, pages):
    rows = [
        cast_record(record, ORGANIZATIONS, lenient_integer)
        for record in _extract_records(pages, "organizations")
    ]
    rows.sort(
        key=lambda row: (
            row["updated_at"].timestamp() if row["updated_at"] else float("-inf")
        )
    )
    latest = {row["id"]: row for row in rows if row["id"] is not None}
    new_ids = latest.keys() - {row["id"] for row in stored}
    return (
        [latest.get(row["id"], row) for row in stored]
        + [latest[key] for key in new_ids],
        len(latest),
        0,
    )


def _replace_attributes(stored, pages):
    records = reversed(_extract_records(pages, "organizations"))
    first_fields_by_id = {
        lenient_integer(record.get("id")): record.get("organization_fields")
        for record in records
    }
    new_rows = [
        {"id": key, "nombre_atributo": name, "valor_atributo": str(value)}
        for key, attributes in first_fields_by_id.items()
        if key is not None and isinstance(attributes, dict)
        for name, value in attributes.items()
    ]
    replaced_ids = {row["id"] for row in new_rows}
    unchanged = [row for row in stored if row["id"] not in replaced_ids]
    return unchanged + new_rows, len(new_rows), len(stored) - len(unchanged)


def _sync_memberships(stored, pages):
    records = [
        {
            "is_default" if name == "default" else name: value
            for name, value in record.items()
        }
        for record in _extract_records(pages, "organization_memberships")
    ]
    snapshot = {
        row["id"]: row
        for row in (
            cast_record(record, MEMBERSHIPS, _as_strict_integer) for record in records
        )
    }
    snapshot.pop(None, None)
    if not snapshot or set(MEMBERSHIPS.names) - {
        name for record in records for name in record
    }:
        raise RunRejected
    versions = {
        (key, row["updated_at"]) for key, row in snapshot.items() if row["updated_at"]
    }
    unchanged = {
        row["id"]: row for row in stored if (row["id"], row["updated_at"]) in versions
    }
    deleted = sum(row["id"] not in snapshot for row in stored)
    return (
        list((snapshot | unchanged).values()),
        len(snapshot) - len(unchanged),
        deleted,
    )


def _extract_records(pages, records_key):
    """Return a run's records in feed order, raising ``RunRejected`` if the run is invalid or incomplete."""
    pages = [
        page for _, page in sorted({page["page_no"]: page for page in pages}.items())
    ]
    requested_urls = [page["request_url"] for page in pages]
    records, completed_slices = [], 0
    for page in pages:
        try:
            body = json.loads(page["body"])
        except (TypeError, ValueError):
            raise RunRejected from None
        if page["http_status"] != 200 or not isinstance(body, dict):
            raise RunRejected
        is_last = (
            body.get("end_of_stream")
            if records_key == "organizations"
            else body.get("next_page") is None
        )
        if not (
            is_last is True
            or (is_last is False and body.get("next_page") in requested_urls)
        ):
            raise RunRejected
        completed_slices += is_last
        records += [
            record if isinstance(record, dict) else {}
            for record in body.get(records_key) or []
        ]
    if not 1 <= completed_slices == sum(page["is_start"] for page in pages):
        raise RunRejected
    return records


def cast_record(record, schema, parse_integer):
    converters = {
        "bigint": parse_integer,
        "timestamp": _parse_timestamp,
        "string": _as_text,
        "boolean": lambda value: value if isinstance(value, bool) else None,
        "array<string>": _as_text_list,
    }
    return {
        column.name: converters[column.dataType.simpleString()](record.get(column.name))
        for column in schema
    }


def _as_text(value):
    """Return a UTF-8-safe string with unpaired surrogates replaced by ``?``, or None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _as_text_list(value):
    is_text_list = isinstance(value, list) and all(
        isinstance(item, str | None) for item in value
    )
    return [_as_text(item) for item in value] if is_text_list else []


def lenient_integer(value):
    if isinstance(value, int | float) or (
        isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value)
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def _as_strict_integer(value):
    return (
        lenient_integer(value)
        if type(value) is int or (isinstance(value, str) and value.isdigit())
        else None
    )


def _parse_timestamp(value):
    try:
        return None if value is None else datetime.fromisoformat(value)
    except (TypeError, ValueError):
        raise RunRejected from None
