"""Serialize and parse click JSON. These expressions never fail on malformed input.

`from_json` stops at the first closing brace and ignores trailing content. Each input is therefore wrapped as the
first element of an array, and is a valid object only if the second element is our end sentinel. The array and
sentinel field names are randomly generated at startup, so producers cannot spoof them.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.columns import ColumnOrName, as_column, evaluated_once
from clickweir.schema import CLICK_FIELDS, CLICK_SCHEMA

PARTS, END_MARK, LITERAL_MARK, MISFIT = (f"m{secrets.token_hex(8)}" for _ in range(4))
READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": MISFIT,
}
MEMBER_TYPES = {field.name: field.dataType.simpleString() for field in CLICK_SCHEMA} | {
    END_MARK: "string"
}

# JSON token patterns. All quantifiers are possessive, so matching runs in linear time without growing the stack.
STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
NEXT_LITERAL_PATTERN = (
    rf'\G((?:"{STRING_CONTENT}"|[^"\dtf-]++)*+)({NUMBER}|true|false)(?=\s*+[,\]}}])'
)
# Valid literal patterns for each non-string field.
ACCEPTED_LITERALS = {
    "duration_seconds": "-?[0-9]+",
    "is_bounce": "true|false",
    "conversion_value": "[-+.0-9eE]+",
}
# Matches string values in which Spark may have reformatted a number.
RESERIALIZED_VALUE_PATTERN = (
    r'\A(?:[\[{]|(?:0|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z)'
)


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def encode_click() -> Column:
    """Serialize the 13 click columns as one line of JSON, including null fields."""
    return F.to_json(F.struct(*CLICK_FIELDS), {"ignoreNullFields": "false"})


def with_click_fields(
    df: DataFrame, json_text: Column, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Parse `json_text` and add the requested click `fields` and an `is_object` flag.

    A missing or mistyped field becomes null without affecting the others. A non-string value in a string field
    becomes its JSON text, preserving the original number format (except in `timestamp`). All fields are null if the
    input is not a JSON object. Unrequested fields are skipped without being decoded.

    Nearly all records match the click schema. Only the rest go through a slower fallback parse, which first
    converts each number and boolean to a marked string and then validates the types.
    """
    parsed_fields = [*fields, END_MARK]
    fallback_conditions = (
        [f"_typed.{MISFIT} IS NOT NULL"]
        if any(field in ACCEPTED_LITERALS for field in fields)
        else []
    )
    fallback_conditions += [
        f"get(_typed.{PARTS}, 0).{field} RLIKE r'{RESERIALIZED_VALUE_PATTERN}'"
        for field in fields
        if field != "timestamp" and field not in ACCEPTED_LITERALS
    ]
    parsed = df.withColumn(
        "_typed",
        _parse_wrapped_json(
            json_text, {name: MEMBER_TYPES[name] for name in parsed_fields}
        ),
    )
    cases = f"WHEN {_is_object('_typed')} THEN _typed.{PARTS}[0]"
    if fallback_conditions:
        marked_json = F.regexp_replace(
            json_text, NEXT_LITERAL_PATTERN, f'$1"{LITERAL_MARK}$2"'
        )
        fallback_json = F.when(F.expr(" OR ".join(fallback_conditions)), marked_json)
        parsed = parsed.withColumn(
            "_loose",
            _parse_wrapped_json(fallback_json, dict.fromkeys(parsed_fields, "string")),
        )
        casts = ", ".join(
            f"{_cast_marked_literal(f'_loose.{PARTS}[0].{name}', name)} AS {name}"
            for name in parsed_fields
        )
        cases = f"WHEN {_is_object('_loose')} THEN struct({casts}) {cases}"
    clicks = parsed.withColumn("_click", evaluated_once(F.expr(f"CASE {cases} END")))
    return clicks.selectExpr(
        *df.columns,
        *(f"_click.{field}" for field in fields),
        "_click IS NOT NULL AS is_object",
    )


def _parse_wrapped_json(json_text: Column, field_types: dict[str, str]) -> Column:
    """Wrap the JSON in an array and parse it. Any schema mismatch populates the corrupt record column."""
    wrapped = F.concat(
        F.lit(f'{{"{PARTS}":['), json_text, F.lit(f',{{"{END_MARK}":""}}]}}')
    )
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    return F.from_json(
        wrapped, f"{PARTS} array<struct<{fields_ddl}>>, {MISFIT} string", READ_OPTIONS
    )


def _is_object(parsed_column: str) -> str:
    return f"{parsed_column}.{MISFIT} IS NULL AND get({parsed_column}.{PARTS}, 1).{END_MARK} IS NOT NULL"


def _cast_marked_literal(value: str, field: str) -> str:
    if field not in ACCEPTED_LITERALS:
        return f"""regexp_replace({value}, '^{LITERAL_MARK}|"{LITERAL_MARK}([^"]*)"', '$1')"""
    literal = f"regexp_extract({value}, '^{LITERAL_MARK}({ACCEPTED_LITERALS[field]})$')"
    return f"try_cast(nullif({literal}, '') AS {MEMBER_TYPES[field]})"
