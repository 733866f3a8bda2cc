"""Strict JSON parsing with Spark's built-in parser, rejecting non-standard syntax and partial results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    replace,
    reverse,
    sha2,
    size,
    struct,
    transform,
    try_parse_json,
    when,
    zip_with,
)

_CORRUPT_RECORD_COLUMN = "_unread_text"
_SENTINEL = "sentinel"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

MemberMapper = Callable[[Column, Column], Column]


def parse_json(text: Column | str, data_type: str) -> Column:
    """Call ``from_json`` with Spark's extensions to the JSON grammar disabled."""
    return from_json(text, data_type, _STRICT_JSON_OPTIONS)


def build_struct_type(
    field_names: Sequence[str], data_type: str, **other_fields: str
) -> str:
    """Build a struct DDL string with all ``field_names`` typed as ``data_type``, followed by ``other_fields``."""
    fields = [*((name, data_type) for name in field_names), *other_fields.items()]
    fields_ddl = ", ".join(
        f"`{name.replace('`', '``')}`: {field_type}" for name, field_type in fields
    )
    return f"struct<{fields_ddl}>"


def parse_member(json_object: Column | str, name: str, data_type: str) -> Column:
    """Parse one member of a JSON object, returning null unless its entire value matches ``data_type``.

    After a failed conversion, Spark may resume parsing at the wrong position, so partial results are unreliable.
    """
    parsed = parse_json(
        json_object, f"`{name}` {data_type}, {_CORRUPT_RECORD_COLUMN} string"
    )
    return _evaluate_once(
        parsed,
        lambda members: when(members[_CORRUPT_RECORD_COLUMN].isNull(), members[name]),
    )


def is_valid_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. The parser skips its members, which keeps the check cheap."""
    return _parse_strict_object(text, [], "string").isNotNull()


def parse_object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants, or null if ``text`` fails :func:`is_valid_json_object`."""
    fallback = when(
        is_valid_json_object(text),
        parse_fields_fallback(text, [*field_names, _SENTINEL]),
    )
    return coalesce(_parse_strict_object(text, field_names, "variant"), fallback)


def parse_fields_fallback(json_object: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants using a slow path that handles any JSON object.

    A variant cannot hold an object with duplicate keys. Such values become ``{}``, as no type conversion accepts them
    anyway.
    """

    def as_variant(text: Column, is_string: Column) -> Column:
        parsed = coalesce(
            try_parse_json(coalesce(text, lit("null"))), F.parse_json(lit("{}"))
        )
        return when(is_string, text.cast("variant")).otherwise(parsed)

    def select_last_values(members: Column) -> Column:
        positions = [
            array_position(members["key"], name).cast("int") for name in field_names
        ]
        return struct(
            *[
                get(members, pos - 1)["value"].alias(name)
                for pos, name in zip(positions, field_names)
            ]
        )

    return _evaluate_once(
        _map_members_reversed(json_object, as_variant), select_last_values
    )


def map_members(json_object: Column, mapper: MemberMapper) -> Column:
    """Map each key to ``mapper(text, is_string)`` of its last value. Return null if the input is not a valid object."""

    def to_deduplicated_map(members: Column) -> Column:
        def get_first_occurrences(keys: Column) -> Column:
            return transform(
                array_distinct(keys), lambda key: members[array_position(keys, key) - 1]
            )

        return map_from_entries(_evaluate_once(members["key"], get_first_occurrences))

    return when(
        is_valid_json_object(json_object),
        _evaluate_once(_map_members_reversed(json_object, mapper), to_deduplicated_map),
    )


def _map_members_reversed(json_object: Column, mapper: MemberMapper) -> Column:
    def apply_mapper(member: Column, padded_value: Column) -> Column:
        return member.withField(
            "value", mapper(member["value"], padded_value.startswith(" "))
        )

    members = map_entries(parse_json(json_object, "map<string, string>"))
    # 7 and "7" parse to the same text. After adding a space after every quote, only JSON strings start with a space.
    padded_values = map_values(
        parse_json(replace(json_object, lit('"'), lit('" ')), "map<string, string>")
    )
    return reverse(zip_with(members, padded_values, apply_mapper))


def _parse_strict_object(
    text: Column, field_names: Sequence[str], field_type: str
) -> Column:
    """Parse exactly one JSON object, returning null if it is malformed or has trailing content.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array and followed by a
    sentinel that is only reached if the text is well-formed. The sentinel holds the text's digest, so the input
    cannot forge it.
    """

    def parse_with_sentinel(digest: Column) -> Column:
        def unwrap_if_valid(items: Column) -> Column:
            return when(
                (size(items) == 2)
                & (get(items, 1)[_SENTINEL].cast("string") == digest),
                items[0],
            )

        wrapped = concat(
            lit('{"pair":['), text, lit(f',{{"{_SENTINEL}":"'), digest, lit('"}]}')
        )
        pair = parse_member(
            wrapped,
            "pair",
            f"array<{build_struct_type([*field_names, _SENTINEL], field_type)}>",
        )
        return _evaluate_once(pair, unwrap_if_valid)

    return _evaluate_once(sha2(text, 256), parse_with_sentinel)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once however often ``func`` references it."""
    return transform(array(expr), func)[0]
