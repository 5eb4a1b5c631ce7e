"""Strict parsing of JSON case histories, ``{"All": {"dates": {"2022-03-06": 41, ...}}}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def is_json(text: Column) -> Column:
    """Return true if ``text`` is exactly one well-formed JSON value.

    Spark's parsers ignore anything after the first value. Only a single value is valid both as
    the sole element of an array and as an object member's value, so the text is parsed in both contexts.
    """
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    parsed_object = F.from_json(
        F.concat(F.lit('{"text":'), text, F.lit(',"end":1}')),
        "end int",
        _STRICT_JSON_OPTIONS,
    )
    return array_length.eqNullSafe(1) & parsed_object["end"].eqNullSafe(1)


def parse_history(text: Column) -> Column:
    """Parse into a struct with integer ``All.dates``. A type mismatch sets the corrupt record field, ``misfit``."""
    return F.from_json(
        text,
        "All struct<dates: map<string, bigint>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def extract_history_totals(text: Column, parsed: Column) -> Column:
    """Extract the map at ``All.dates``, with null for every value that is not an unquoted 64-bit integer.

    ``parsed`` is ``parse_history(text)``. The rare payload that does not match the schema is reparsed level
    by level with string values. That strips their quotes, so quoted values that could be mistaken for a number
    or an object are first prefixed with ``#``. Duplicate keys are preserved.
    """
    member = F.regexp_replace(text, r'(:\s*")(?=[-0-9\\{ ])', "$1#")
    for name in ("All", "dates"):
        members = F.map_entries(
            F.from_json(member, "map<string, string>", _STRICT_JSON_OPTIONS)
        )
        member = F.try_element_at(
            F.filter(members, lambda entry: entry["key"] == name), F.lit(-1)
        )["value"]
    string_map = F.from_json(member, "map<string, string>", _STRICT_JSON_OPTIONS)
    int_map = F.transform_values(
        string_map,
        lambda _, value: F.when(value.rlike(r"^-?\d+\z"), value.try_cast("bigint")),
    )
    return F.when(parsed["misfit"].isNull(), parsed["All"]["dates"]).otherwise(int_map)


def deduplicate_map_entries(map_col: Column) -> Column:
    """Return the ``(key, value)`` entries of a parsed map, keeping only the last entry for each key."""
    entries = F.map_entries(map_col)
    sorted_entries = F.sort_array(
        F.transform(
            entries,
            lambda entry, index: F.struct(
                entry["key"].alias("key"), index, entry.alias("entry")
            ),
        )
    )
    last_per_key = F.zip_with(
        sorted_entries,
        F.slice(sorted_entries, 2, F.size(map_col)),
        lambda entry, next_entry: F.when(
            ~entry["key"].eqNullSafe(next_entry["key"]), entry["entry"]
        ),
    )
    has_unique_keys = F.size(F.array_distinct(F.map_keys(map_col))) == F.size(map_col)
    return F.when(has_unique_keys, entries).otherwise(F.array_compact(last_per_key))
