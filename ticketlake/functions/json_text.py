"""Parse JSON stored in string columns, including the *legacy* format of older rows.

The legacy format is the Python ``repr`` of a list: strings may be single-quoted, and the constants are
``True``, ``False`` and ``None``.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from ticketlake.functions.columns import Sql, let, quote, schema_literal, sql_string

# Python constants and their JSON equivalents.
_CONSTANTS = {"True": "true", "False": "false", "None": "null"}
# The naive string replacements that SQL loaders apply to legacy text, in order.
_LITERAL_REPLACEMENTS = {"'": '"', ": True": ": true", ": False": ": false"}

_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_ESCAPED_SURROGATE_PAIR = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
# Numbers that Spark's parser reformats: those with a fraction or an exponent, and negative zero.
_INEXACT_NUMBER = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,\]}])"
)
_INEXACT_ENDING = r"[.eE+-]\d++\s*+[,\]}]"
# Unicode reserves these noncharacters for internal use by applications.
_NUMBER_MARKER = "\ufdd0\ufdef\ufdd1"
# Random envelope keys prevent the input from closing the envelope early or injecting a second one.
_OPENING = secrets.token_hex(6)
_CLOSING = secrets.token_hex(6)


def parse_json_strict(
    text: Sql, data_type: DataType, single_quotes: bool = False
) -> Sql:
    """Parse ``text`` as exactly one JSON value of ``data_type``, or return null.

    ``from_json`` alone is too permissive: it ignores trailing content and accepts a single object as an
    array. Wrapping the input in an envelope that must be fully parsed prevents both.
    """
    envelope_schema = (
        StructType()
        .add("content", MapType(StringType(), data_type))
        .add("flaw", "string")
    )
    options = f"""map('allowSingleQuotes', '{single_quotes}', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'flaw')"""
    wrapped = (
        f"""concat('{{"content":{{"{_OPENING}":', {text}, ',"{_CLOSING}":null}}}}')"""
    )
    is_valid = f"_envelope.flaw IS NULL AND map_keys(_envelope.content) = array('{_OPENING}', '{_CLOSING}')"
    parsed = f"from_json({wrapped}, {schema_literal(envelope_schema)}, {options})"
    return let(
        "_envelope", parsed, f"IF({is_valid}, map_values(_envelope.content)[0], NULL)"
    )


def protect_numbers(text: Sql) -> Sql:
    """Encode inexact numbers in JSON or legacy text as marker-prefixed strings; :func:`restore_numbers` undoes this.

    Spark parses such numbers as doubles, which turns ``4.50`` into ``4.5`` and can corrupt an id.
    Invalid input stays invalid, and input that cannot contain such a number is not tokenized.
    """
    other_token = rf"""[^'"\d-]++|{_DOUBLE_QUOTED}|{_SINGLE_QUOTED}|(?!{_INEXACT_NUMBER})[\d-][\d.eE+-]*+"""
    pattern = rf"\G((?:{other_token})*+)({_INEXACT_NUMBER})"
    protected = (
        f"""regexp_replace({text}, {sql_string(pattern)}, '$1"{_NUMBER_MARKER}$2"')"""
    )
    return f"IF({text} RLIKE r'{_INEXACT_ENDING}', {protected}, {text})"


def restore_numbers(value: Sql) -> Sql:
    """Restore the original number literals in a string parsed from protected JSON, including inside arrays."""
    pattern = f'^{_NUMBER_MARKER}(.*)|"{_NUMBER_MARKER}([^"]*)"'
    return f"IF(contains({value}, '{_NUMBER_MARKER}'), regexp_replace({value}, '{pattern}', '$1$2'), {value})"


def mark_strings(text: Sql) -> Sql:
    """Prefix every JSON string value with a dot so that it cannot be mistaken for an object after parsing."""
    pattern = rf'\G((?:[^"]++|{_DOUBLE_QUOTED}(?=\s*+:))*+)"({_DOUBLE_QUOTED[1:]})'
    return f"""regexp_replace({text}, {sql_string(pattern)}, '$1".$2')"""


def parse_objects(
    text: Sql,
    element_type: DataType,
    field: str | None = None,
    single_quotes: bool = False,
) -> Sql:
    """Parse the JSON array in ``text``, or under its top-level ``field``, into one entry per element.

    ``element_type`` is a struct, a map, or a string to keep each element as JSON. Return null if the text
    is malformed or the array is missing. An element that does not match the schema yields nulls without
    affecting the others; only arrays with such elements fall back to per-element parsing.
    """

    def parse_array(data_type: DataType) -> Sql:
        if field is None:
            return parse_json_strict(text, ArrayType(data_type), single_quotes)
        wrapper_schema = StructType().add(field, ArrayType(data_type))
        return (
            f"{parse_json_strict(text, wrapper_schema, single_quotes)}.{quote(field)}"
        )

    if element_type == StringType():
        return parse_array(element_type)
    # Parsing as VARIANT distinguishes an object from a string containing one; parsing as STRING does not.
    parsed_element = f"IF(schema_of_variant(get(_typed, _at)) = 'STRING', NULL, from_json(_item, {schema_literal(element_type)}))"
    fallback_expr = (
        f"transform({parse_array(StringType())}, (_item, _at) -> {parsed_element})"
    )
    return f"coalesce({parse_array(element_type)}, {let('_typed', parse_array(VariantType()), fallback_expr)})"


def parse_legacy_objects(text: Sql, element_type: StructType) -> Sql:
    """Parse an array like :func:`parse_objects`, accepting either JSON or the legacy format."""
    parsed = let(
        "_json",
        normalize_python_constants(text),
        parse_objects("_json", element_type, single_quotes=True),
    )
    return f"CASE WHEN {text} = '[]' THEN array() WHEN {text} != '' THEN {parsed} END"


def extract_members(members: Sql, names: Sequence[str]) -> Sql:
    """Look up lowercase ``names`` in a map and return a struct of values (``texts``) and a bitmask (``present``).

    Keys match case-insensitively, and the last duplicate wins. Maps with exactly these keys in this order,
    which covers nearly every record, take a fast path that skips the lookup.
    """
    joined_names = sql_string(",".join(names))
    name_literals = ", ".join(map(sql_string, names))
    has_expected_keys = f"size(_members) = {len(names)} AND lower(array_join(map_keys(_members), ',')) = {joined_names}"
    fast_path_expr = (
        f"struct(map_values(_members) AS texts, {2 ** len(names) - 1}L AS present)"
    )
    reverse_positions = let(
        "_keys",
        "reverse(transform(map_keys(_members), _key -> lower(_key)))",
        f"transform(array({name_literals}), _name -> INT(array_position(_keys, _name)))",
    )
    values = "transform(_places, _place -> get(map_values(_members), size(_members) - _place))"
    presence_mask = "aggregate(reverse(_places), 0L, (_bits, _place) -> 2 * _bits + IF(_place > 0, 1, 0))"
    lookup_expr = f"struct({values} AS texts, {presence_mask} AS present)"
    return let(
        "_members",
        members,
        f"IF({has_expected_keys}, {fast_path_expr}, {let('_places', reverse_positions, lookup_expr)})",
    )


def normalize_python_constants(text: Sql) -> Sql:
    """Replace unquoted ``True``, ``False`` and ``None`` with their JSON equivalents."""
    normalized = text
    for python_literal, json_literal in _CONSTANTS.items():
        # Each match resumes where the previous one ended and skips quoted strings.
        pattern = rf"""\G((?:[^'"{python_literal[0]}]++|{_DOUBLE_QUOTED}|{_SINGLE_QUOTED})*+){python_literal}"""
        normalized = (
            f"regexp_replace({normalized}, {sql_string(pattern)}, '$1{json_literal}')"
        )
    has_constants = " OR ".join(
        f"contains({text}, '{python_literal}')" for python_literal in _CONSTANTS
    )
    return f"IF({has_constants}, {normalized}, {text})"


def is_json_array(text: Sql) -> Sql:
    """Return whether the text is a strictly valid JSON array."""
    return f"isnotnull({parse_json_strict(text, ArrayType(StringType()))})"


def legacy_to_json(text: Sql) -> Sql:
    """Convert a legacy array to compact JSON, preserving fields, order, strings and numbers; null for other input."""
    compact = parse_json_strict(
        protect_numbers(normalize_python_constants(text)),
        StringType(),
        single_quotes=True,
    )
    restored = let(
        "_compact", compact, unescape_supplementary(restore_numbers("_compact"))
    )
    return rf"IF({text} RLIKE r'^\s*\[', {restored}, NULL)"


def apply_literal_replacements(text: Sql) -> Sql:
    """Apply naive replacements to legacy text. These break on apostrophes and ``None`` and can alter strings."""
    for old, new in _LITERAL_REPLACEMENTS.items():
        text = f"replace({text}, {sql_string(old)}, {sql_string(new)})"
    return text


def unescape_supplementary(text: Sql) -> Sql:
    """Unescape emoji and other supplementary characters, which Spark escapes when it reserializes JSON."""
    tokens = rf"regexp_extract_all({text}, r'{_ESCAPED_SURROGATE_PAIR}|\\.?|[^\\]+', 0)"
    unescaped = r"IF(startswith(_piece, r'\uD'), decode(unhex(replace(_piece, r'\u', '')), 'UTF-16BE'), _piece)"
    return rf"IF(contains({text}, r'\uD'), array_join(transform({tokens}, _piece -> {unescaped}), ''), {text})"


def leaf_paths(json_object: Sql, separator: str = "_") -> Sql:
    """Flatten a compact JSON object of any depth into one ``(path, is_null)`` struct per leaf.

    Scalars, arrays and nulls are leaves; an empty object has none. If flattened paths collide, as with
    ``a_b`` and ``a.b``, the last leaf wins.
    """

    def parse_members(parent: Sql, prefix: Sql) -> Sql:
        is_object = "startswith(_member.value, '{')"
        member = f"struct({prefix} || _member.key AS path, _member.value AS value, ({is_object}) IS TRUE AS nested)"
        return f"transform(map_entries(from_json({parent}, 'map<string,string>')), _member -> {member})"

    children = parse_members("_field.value", f"_field.path || {sql_string(separator)}")
    next_level = f"flatten(transform(_fields, _field -> IF(_field.nested, {children}, array(_field))))"
    depth_bound = f"length({json_object}) - length(replace({json_object}, '{{', ''))"
    leaves = f"""aggregate(array_repeat(0, {depth_bound}), {parse_members(mark_strings(json_object), "''")},
                           (_fields, _level) -> IF(array_contains(_fields.nested, true), {next_level}, _fields))"""
    is_last = (
        "NOT array_contains(slice(_leaves.path, _at + 2, size(_leaves)), _leaf.path)"
    )
    all_distinct = "size(array_distinct(_leaves.path)) = size(_leaves)"
    deduplicated = (
        f"IF({all_distinct}, _leaves, filter(_leaves, (_leaf, _at) -> {is_last}))"
    )
    return let(
        "_leaves",
        leaves,
        f"transform({deduplicated}, _leaf -> struct(_leaf.path, _leaf.value IS NULL AS is_null))",
    )
