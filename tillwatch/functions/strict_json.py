"""Strict parsing of flat JSON objects.

``from_json`` parses ``"1.005"`` as 1.01 and ``"1,000"`` as 1000, and coerces numbers to strings.
Parsing to ``VARIANT`` instead distinguishes missing fields, nulls and values of the wrong type.

The variant parser rejects very long numbers and keys, deep nesting and duplicate keys in nested
values, and it rounds numbers with an exponent. Only the rows it rejects or rounds are reparsed
with the lossless parser in ``json_members``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.json_members import parse_json_members
from tillwatch.functions.sql import with_columns, let, literal
from tillwatch.functions.time import MINUTE, timestamp_literal, to_micros

# Epoch values above this are interpreted as milliseconds rather than seconds.
MAX_EPOCH_SECONDS = 20_000_000_000
# Spark JSON reader and writer options that preserve microsecond timestamp precision.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_INTEGER_PART_PATTERN = r"\A-?(0|[1-9]\d*)"
_NUMBER_PATTERN = _INTEGER_PART_PATTERN + r"(\.\d+)?([eE][+-]?\d+)?\z"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


@dataclass(frozen=True)
class JsonField:
    """SQL expressions for one top-level field parsed by :func:`with_json_fields`."""

    name: str

    @property
    def kind(self) -> str:
        """The value's Spark type name: null if the field is missing, ``VOID`` for a JSON null."""
        return f"_kind_{self.name}"

    @property
    def text(self) -> str:
        """A string's content or a number's digits; null if missing or null."""
        return f"_text_{self.name}"

    @property
    def is_missing(self) -> str:
        return f"({self.kind} IS NULL)"

    @property
    def is_missing_or_null(self) -> str:
        return f"(coalesce({self.kind}, 'VOID') = 'VOID')"

    @property
    def is_string(self) -> str:
        return f"({self.kind} <=> 'STRING')"

    @property
    def is_number(self) -> str:
        return f"({self.kind} IN ('BIGINT', 'DOUBLE') OR {self.kind} LIKE 'DECIMAL%')"

    @property
    def string(self) -> str:
        """The value if it is a string, else null."""
        return f"IF({self.is_string}, {self.text}, NULL)"

    def exact_number(self, precision: int, scale: int) -> str:
        """Return the value if it is a number that fits the decimal type exactly, else null."""
        return f"IF({self.is_number}, {parse_exact_decimal(self.text, precision, scale)}, NULL)"

    @property
    def strings(self) -> str:
        """The value of a field in ``lists`` if it is an array of non-null strings, else null."""
        items = f"coalesce(_lists.{self.name}, try_cast(_object.{self.name} AS array<string>))"
        is_list = f"{self.kind} IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
        validated_items = "IF(forall(items, item -> item IS NOT NULL), items, NULL)"
        return f"IF({is_list}, {let('items', items, validated_items)}, NULL)"


def with_json_object(
    df: DataFrame, json_col: str, schema: str, reparse_condition: str = "false"
) -> DataFrame:
    """Parse ``json_col`` into an ``_object`` column with the given ``schema``.

    ``_object`` is null unless the input is a single JSON object without duplicate keys. For rows
    matching ``reparse_condition``, ``_members`` holds the raw JSON text of each value.
    """
    # The parser ignores trailing content after the first value. To detect it, wrap the input in an
    # array followed by its hash: the hash comes second only if the input is exactly one value.
    wrapped_df = with_columns(
        df,
        _pair=f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))",
    )
    is_single_value = f"try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({json_col})"
    first_value = f"try_variant_get(_pair, '$[0]', '{schema}')"
    parsed_df = with_columns(
        wrapped_df, _object=f"IF({is_single_value}, {first_value}, NULL)"
    )
    reparsed_df = with_columns(
        parsed_df,
        _members=f"IF(_object IS NULL OR {reparse_condition}, {parse_json_members(json_col)}, NULL)",
    )
    # Replace values that also fail to parse individually with a small placeholder of the same kind.
    placeholder = r"parse_json(IF(json RLIKE r'\A[-\d]', '0e0', '{}'))"
    values = f"transform_values(_members, (name, json) -> nvl(try_parse_json(json), {placeholder}))"
    fallback_object = f"try_variant_get(to_variant_object({values}), '$', '{schema}')"
    return with_columns(
        reparsed_df, _object=f"coalesce(_object, {fallback_object})"
    ).drop("_pair")


def with_json_fields(
    df: DataFrame,
    json_col: str,
    field_names: Iterable[str],
    numbers: Iterable[str] = (),
    lists: Iterable[str] = (),
) -> DataFrame:
    """Parse ``json_col`` and add ``_is_object`` plus the columns each :class:`JsonField` reads.

    Fields also listed in ``numbers`` preserve the exact value and sign of the input.
    Fields also listed in ``lists`` can be read with :attr:`JsonField.strings`.
    """
    fields = [JsonField(name) for name in field_names]
    schema = f"struct<{', '.join(f'{field.name}: variant' for field in fields)}>"
    type_exprs = {
        field.kind: f"schema_of_variant(_object.{field.name})" for field in fields
    }
    text_exprs = {field.text: f"string(_object.{field.name})" for field in fields}
    reparse_conditions = ["false"]
    for field in map(JsonField, numbers):
        type_expr = type_exprs[field.kind]
        text_expr = text_exprs[field.text]
        reparse_conditions.append(
            f"({type_expr} = 'DOUBLE' OR {type_expr} = 'BIGINT' AND {text_expr} = '0')"
        )
        text_exprs[field.text] = (
            f"IF({reparse_conditions[-1]}, _members['{field.name}'], {text_expr})"
        )
    parsed_df = with_json_object(df, json_col, schema, " OR ".join(reparse_conditions))
    if array_schema := ", ".join(f"{name} array<string>" for name in lists):
        # Casting variant elements individually is several times slower than reparsing the JSON.
        is_fast_path = "_object IS NOT NULL AND _members IS NULL"
        parsed_df = with_columns(
            parsed_df,
            _lists=f"IF({is_fast_path}, from_json({json_col}, '{array_schema}'), NULL)",
        )
    return with_columns(
        parsed_df, _is_object="_object IS NOT NULL", **type_exprs, **text_exprs
    )


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s++\z', '')"


def parse_exact_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a JSON number as a decimal; null if it is invalid, overflows or needs rounding."""
    value = f"try_cast({text} AS decimal({precision},{scale}))"
    mantissa = rf"regexp_extract({text}, r'([\d.]+)')"
    n_digits = f"length(TRIM(TRAILING '0' FROM replace({mantissa}, '.', '')))"
    n_integer_digits = f"length(substring_index({mantissa}, '.', 1))"
    exponent = rf"double(regexp_extract({text} || 'e0', r'[eE]([+-]?\d+)'))"
    return rf"""CASE
        WHEN {text} RLIKE r'{_INTEGER_PART_PATTERN}(\.(?=\d)\d{{0,{scale}}})?\z' THEN {value}
        WHEN {text} IS NULL OR {text} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
        WHEN {n_digits} = 0 THEN 0BD
        WHEN {n_digits} - {n_integer_digits} - {exponent} <= {scale} THEN {value}
    END"""


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid.

    The offset is applied manually because Spark's cast only supports offsets up to 18 hours.
    """
    sign = f"substring({text}, -6, 1)"
    has_offset = f"{sign} IN ('+', '-')"
    local_time = (
        f"IF({has_offset}, left({text}, length({text}) - 6), replace({text}, 'Z', ''))"
    )
    offset_minutes = (
        f"int(substring({text}, -6, 3)) * 60 + int({sign} || substring({text}, -2))"
    )
    offset_micros = f"IF({has_offset}, ({offset_minutes}) * {to_micros(MINUTE)}L, 0)"
    timestamp = f"timestamp_micros(unix_micros(try_cast({local_time} || 'Z' AS timestamp)) - {offset_micros})"
    is_in_range = f"moment >= {timestamp_literal(datetime.min)} AND moment <= {timestamp_literal(datetime.max)}"
    range_checked = f"get(filter(array({timestamp}), moment -> {is_in_range}), 0)"
    is_boundary_year = f"left({text}, 4) IN ('0001', '9999')"
    return f"IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', IF({is_boundary_year}, {range_checked}, {timestamp}), NULL)"


def parse_epoch_timestamp(text: str) -> str:
    """Parse up to 13 digits of epoch seconds or milliseconds as a timestamp; null if invalid."""
    epoch_value = f"try_cast({text} AS bigint)"
    micros_per_unit = f"IF({epoch_value} > {MAX_EPOCH_SECONDS}, 1000, 1000000)"
    return rf"IF({text} RLIKE r'\A\d{{1,13}}\z', timestamp_micros({epoch_value} * {micros_per_unit}), NULL)"


def json_options_sql() -> str:
    """Return ``JSON_OPTIONS`` as a SQL map for ``to_json`` and ``from_json``."""
    return f"map({', '.join(literal(part) for pair in JSON_OPTIONS.items() for part in pair)})"
