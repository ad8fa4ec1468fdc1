"""Pure-Python reference implementation of the CSV dialect, used to verify the Spark version."""

from __future__ import annotations

import math
import re
from datetime import datetime

from pyspark.sql.types import StructType

from tickloom import schema

_ARRAY_SPECIAL_CHARS = set(' \t\n\r\x0b\x0c{},"\\')


def _format_array_element(name: str | None) -> str:
    if name is None:
        return "NULL"
    if name and name.lower() != "null" and _ARRAY_SPECIAL_CHARS.isdisjoint(name):
        return name
    return '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '"'


def text(value: object) -> str | None:
    """Serialize a value to field text, without CSV quoting."""
    if isinstance(value, datetime):
        return (
            value.isoformat(" ").rstrip("0")
            if value.microsecond
            else value.isoformat(" ")
        )
    if isinstance(value, list):
        return "{" + ",".join(map(_format_array_element, value)) + "}"
    if isinstance(value, float) and not math.isfinite(value):
        return str(value).replace("nan", "NaN").replace("inf", "Infinity")
    return None if value is None else str(value)


def format_record(row: dict, row_schema: StructType, quote_all: bool = False) -> str:
    """Format a row as a CSV record."""

    def format_field(content: str | None) -> str:
        if content is not None and (
            quote_all or not content or set(content) & set(',"\r\n')
        ):
            return '"' + content.replace('"', '""') + '"'
        return content or ""

    return ",".join(format_field(text(row[name])) for name in row_schema.names)


def _split_fields(line: str, backslashes: bool) -> list[tuple[str, bool]]:
    """Split a comma-separated line into ``(content, was_quoted)`` pairs."""
    fields, content, state = [], "", "start"
    for char in line + ",":
        if state == "escaped" or (
            state == "closed" and char == '"' and not backslashes
        ):
            content, state = content + char, "quoted"
        elif state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" and char == "\\" and backslashes:
            state = "escaped"
        elif state == "quoted":
            content += char
        elif char == ",":
            fields.append((content, state == "closed"))
            content, state = "", "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            raise ValueError("stray quote")
        else:
            content, state = content + char, "bare"
    if state != "start":
        raise ValueError("open quote")
    return fields


def _parse_timestamp(content: str) -> datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", content, re.ASCII
    ):
        raise ValueError(content)
    return datetime.fromisoformat(content)


def _parse_float(content: str) -> float:
    if not re.fullmatch(
        r"NaN|-?Infinity|[-+]?\d+(\.\d+)?([eE][-+]?\d+)?", content, re.ASCII
    ):
        raise ValueError(content)
    return float(content)


def _parse_integer(content: str) -> int:
    if (
        not re.fullmatch(r"-?\d+", content, re.ASCII)
        or not -(2**63) <= int(content) < 2**63
    ):
        raise ValueError(content)
    return int(content)


def _parse_array(content: str) -> list[str | None]:
    if content[:1] + content[1:][-1:] != "{}":
        raise ValueError(content)
    elements = _split_fields(content[1:-1], backslashes=True) if content != "{}" else []
    if any(
        not quoted and (not name or _ARRAY_SPECIAL_CHARS & set(name))
        for name, quoted in elements
    ):
        raise ValueError(content)
    return [
        name if quoted or name.lower() != "null" else None for name, quoted in elements
    ]


_PARSERS = (
    (schema.TIME, _parse_timestamp, "bad_time"),
    (schema.NUMBER, _parse_float, "bad_value"),
    (schema.COUNT, _parse_integer, "bad_number"),
    (schema.NAMES, _parse_array, "bad_list"),
)


def parse(line: str | None, row_schema: StructType) -> dict:
    """Parse a CSV record and return its ``status``, plus its typed fields if it is valid."""
    try:
        raw_values = [
            field if field or quoted else None
            for field, quoted in _split_fields(line or "", False)
        ]
        row = dict(zip(row_schema.names, raw_values, strict=True))
    except ValueError:
        return {"status": "bad_shape"}
    for data_type, parser, error_status in _PARSERS:
        try:
            row |= {
                f.name: parser(row[f.name])
                for f in row_schema
                if f.dataType == data_type and row[f.name] is not None
            }
        except ValueError:
            return {"status": error_status}
    return row | {"status": "ok"}
