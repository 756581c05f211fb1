"""Strict JSON parsing that runs once per row and behaves the same in every session.

Spark's parser ignores trailing content after the first value. Each input is therefore wrapped in an
array that ends with a sentinel, which is the second element only if the input is exactly one value.
Members are read through `functions.json_values.JsonMember`. Members that are not requested are
validated but never materialized, regardless of their size or nesting depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.json_values import SENTINEL

_SENTINEL_JSON = f'{{"{SENTINEL}":true}}'
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damaged",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column so that downstream filters and projections do not recompute it.

    Catalyst inlines an ordinary column's expression into every filter that uses it. It does not
    inline through a generator, so the value is wrapped in a one-element array and exploded.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_json_object(
    df: DataFrame, output_col: str, text: Column | str, members: Sequence[str]
) -> DataFrame:
    """Parse `members` from `text` into a struct; null unless it is a single strict JSON object."""
    parsed_df = with_column_evaluated_once(
        df,
        output_col,
        _parse_wrapped(
            _insert_type_markers(text, members), _struct(members), _SENTINEL_JSON
        ),
    )
    value, sentinel = (F.get(F.col(output_col)[SENTINEL], index) for index in (0, 1))
    return parsed_df.withColumn(
        output_col,
        F.when(F.col(output_col)["damaged"].isNull() & sentinel[SENTINEL], value),
    )


def with_json_objects(
    df: DataFrame, output_col: str, text: Column | str, members: Sequence[str]
) -> DataFrame:
    """Parse `text` into an array of structs. A single object becomes a one-element array.

    The result is null unless the input is a single strict JSON object or an array of only objects.
    """
    is_array = starts_with_brackets("_json", "[")
    array_json = F.when(is_array, F.col("_json")).otherwise(
        F.concat(F.lit("["), "_json", F.lit("]"))
    )
    wrapper = _parse_wrapped(
        array_json, f"array<{_struct(members)}>", f"[{_SENTINEL_JSON}]"
    )
    parsed_df = with_column_evaluated_once(
        df.withColumn("_json", _insert_type_markers(text, members)), output_col, wrapper
    )
    objects, sentinel = (F.get(F.col(output_col)[SENTINEL], index) for index in (0, 1))
    is_valid = (
        F.col(output_col)["damaged"].isNull()
        & F.get(sentinel, 0)[SENTINEL]
        & ((F.size(objects) == 1) | is_array)
        & (F.size(F.array_compact(objects)) == F.size(objects))
    )
    return with_column_evaluated_once(
        parsed_df, output_col, F.when(is_valid, objects)
    ).drop("_json")


def is_json(text: Column | str) -> Column:
    """Return whether `text` is exactly one strict JSON value of any type.

    Parses twice, since only a single value is valid both as a member value and as array contents.
    """
    as_member, as_array = (
        F.concat(
            F.lit(f'{{"value":{prefix}'), text, F.lit(f'{suffix},"{SENTINEL}":true}}')
        )
        for prefix, suffix in (("", ""), ("[", "]"))
    )
    sentinels = (
        F.from_json(wrapped, f"{SENTINEL} boolean", _STRICT_JSON_OPTIONS)[SENTINEL]
        for wrapped in (as_member, as_array)
    )
    return F.isnotnull(next(sentinels)) & F.isnotnull(next(sentinels))


def starts_with_brackets(text: Column | str, brackets: str) -> Column:
    """Return whether the JSON text starts with `brackets`, ignoring whitespace."""
    return F.regexp_like(
        text,
        F.lit(
            r"\A"
            + "".join(_WHITESPACE_PATTERN + "\\" + bracket for bracket in brackets)
        ),
    )


def array_length(text: Column | str) -> Column:
    """Count the top-level elements of a valid, non-empty JSON array of any nesting depth."""
    delimiters = F.regexp_replace(text, rf'{_STRING_PATTERN}|[^"\[\]{{}},]++', "")

    def update_state(acc: Column, char: Column) -> Column:
        depth = (
            acc[0] + char.isin("[", "{").cast("int") - char.isin("]", "}").cast("int")
        )
        return F.array(depth, acc[1] + ((char == ",") & (depth == 1)).cast("int"))

    return F.aggregate(F.split(delimiters, ""), F.lit([0, 1]), update_state)[1]


def _insert_type_markers(text: Column | str, members: Sequence[str]) -> Column:
    """Insert a type marker member before each of `members`, holding the start of its value.

    Quotes inside strings are escaped, so only member names match. Malformed JSON stays malformed.
    """
    names_pattern = "|".join("".join(map(_json_char_pattern, name)) for name in members)
    pattern = rf'"(?<!\\")({names_pattern})"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?=([-+.0-9eE]++|[^"\\]?))'
    return F.regexp_replace(text, pattern, f'"$1{SENTINEL}":"$2","$1":')


def _json_char_pattern(letter: str) -> str:
    return rf"(?:{letter}|\\u(?i:{ord(letter):04x}))"


def _struct(members: Sequence[str]) -> str:
    fields = "".join(
        f"`{name}` string, `{name}{SENTINEL}` string, " for name in members
    )
    return f"struct<{fields}{SENTINEL} boolean>"


def _parse_wrapped(text: Column, element_type: str, sentinel_json: str) -> Column:
    wrapped = F.concat(F.lit(f'{{"{SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    return F.from_json(
        wrapped,
        f"{SENTINEL} array<{element_type}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
