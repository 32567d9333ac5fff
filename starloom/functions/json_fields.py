"""Typed field extraction from potentially malformed JSON documents.

A field that is missing, null or invalid for its type becomes null without affecting the other
fields. Malformed input never raises an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_TIMESTAMP_PATTERN = "(?!0000)" + _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_NUMBER_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def with_json_object(
    df: DataFrame, json_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``; null unless it is one complete object.

    Spark's parser ignores content after the first value and returns partial results for truncated
    input. To detect both, the input is wrapped in a two-element array with its own hash as a
    trailing sentinel, which the parser reaches only if the input ends where its object does. The
    few records flagged as corrupt are parsed again without ``fields_ddl`` to distinguish a field
    type mismatch from malformed JSON.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped_json = F.concat(
        F.lit('{"pair":['), json_col, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )

    def parse(*field_defs: str) -> Column:
        struct_fields = ", ".join([*field_defs, "seal string"])
        return F.from_json(
            wrapped_json,
            f"pair array<struct<{struct_fields}>>, flawed string",
            _STRICT_JSON_OPTIONS,
        )

    payload, trailer = (F.get("_json.pair", index) for index in (0, 1))
    is_valid_json = F.isnull("_json.flawed") | parse()["flawed"].isNull()
    valid_payload = F.when((trailer["seal"] == sentinel) & is_valid_json, payload)
    return (
        df.withColumn("_json", evaluate_once(parse(fields_ddl)))
        .withColumn(output_col, evaluate_once(valid_payload))
        .drop("_json")
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into filters."""
    return F.explode(F.array(expr))


def cast_json_field(field: str, data_type: str) -> Column:
    """Cast a JSON field to ``data_type``. String fields must have been parsed as variants.

    Objects and arrays are not valid strings. Dates are read from the first ten characters, and
    timestamps must have the form 1999-01-11T07:54:42Z. Decimals that need rounding become null.
    """
    is_number = rf"{field} RLIKE r'^{_NUMBER_PATTERN}\z'"
    match data_type.partition("(")[0]:
        case "string":
            is_scalar = f"left(string({field}), 1) NOT IN ('[', '{{')"
            value_expr = f"IF({is_scalar} OR schema_of_variant({field}) = 'STRING', {field}, NULL)"
        case "date":
            value_expr = (
                f"IF({field} RLIKE '^{_DATE_PATTERN}', left({field}, 10), NULL)"
            )
        case "timestamp_ntz":
            value_expr = rf"IF({field} RLIKE r'^{_UTC_TIMESTAMP_PATTERN}\z', left({field}, 19), NULL)"
        case "float":
            is_finite = f"abs(try_cast({field} AS float)) < float('inf')"
            value_expr = f"IF({is_number} AND {is_finite}, {field}, NULL)"
        case "decimal":
            is_exact = f"try_cast({field} AS {data_type}) = try_cast({field} AS decimal(38, 23))"
            value_expr = f"IF({is_exact}, {field}, NULL)"
        case _:
            value_expr = field
    return F.expr(f"try_cast({value_expr} AS {data_type})")
