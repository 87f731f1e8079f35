"""JSON expressions: extend a JSON object while keeping every field it already has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The JSON object in ``text`` as a map of variants (fields keep any type and nesting); null
    when ``text`` is not a JSON object."""
    return F.try_parse_json(text).try_cast("map<string,variant>")


def extend_map(obj: Column, fields: Column) -> Column:
    """JSON text of the object map ``obj`` with the fields of the struct ``fields`` added or
    overwritten; every other field is kept as it is, and null values of ``fields`` are written as
    explicit JSON nulls."""
    added = F.parse_json(F.to_json(fields, {"ignoreNullFields": "false"})).cast("map<string,variant>")
    kept = F.map_filter(obj, lambda k, v: ~F.array_contains(F.map_keys(added), k))
    return F.to_json(F.map_concat(kept, added))


def extend_object(text: Column, fields: Column) -> Column:
    """The JSON object in ``text`` extended with ``fields`` (see ``extend_map``); null when ``text``
    is not a JSON object."""
    return extend_map(json_object(text), fields)
