"""Parse and query JSON objects whose schema is not known in advance.

Objects are stored as variants, which preserve numeric precision and distinguish a missing key from an explicit null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    explode,
    floor,
    length,
    lit,
    overlay,
    regexp_extract_all,
    reverse,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-+.\dE]*+|[^-"\d]++'
JSON_STRUCTURE_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?+|[^"{}]++|.'
JSON_FLOAT_PATTERN = r"\d(?:E-?\d+|\.0)(?:[,\]}]|\z)"


def optimizer_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that the optimizer does not re-evaluate it in each downstream filter."""
    return explode(array(expression))


def parse_json_objects(df: DataFrame, **json_columns: Column) -> DataFrame:
    """Parse each string column in ``json_columns`` into a variant column named after its keyword.

    The variant is null unless the string is exactly one complete JSON object. For duplicate keys at any
    depth, the last value is kept.
    """
    for name, text in json_columns.items():
        # Spark's parser ignores trailing content after the first value. To detect it, append a checksum,
        # which parses as the second array element only if nothing else follows the object.
        checksum = F.hash(text)
        wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
        parsed = when(text.rlike(r"\A\s*\{"), try_parse_json(wrapped))
        parsed = coalesce(
            parsed,
            when(
                text.rlike(r"(?s)\A\s*\{.*\}\s*\z"), _parse_with_duplicate_keys(wrapped)
            ),
        )
        is_complete = try_variant_get("_parsed", "$[1]", "int") == checksum
        df = df.withColumn("_parsed", optimizer_barrier(parsed))
        df = df.withColumn(
            name, when(is_complete, try_variant_get("_parsed", "$[0]", "variant"))
        )
    return df.drop("_parsed")


def has_key(json_col: str, key: str) -> Column:
    """Check whether the object has the top-level key, even if its value is null."""
    return _get_json_field(json_col, key, "variant").isNotNull()


def get_json_string(json_col: str, key: str) -> Column:
    """Extract a top-level value as a string, or null if missing or null. The numbers 100.0 and 1e2 normalize to 100."""
    return _normalize_number(_get_json_field(json_col, key, "string"), json_col, key)


def get_json_integer(json_col: str, key: str) -> Column:
    """Extract a top-level JSON number as a 64-bit integer, or null if the value is anything else."""
    return _normalize_number(
        to_json(_get_json_field(json_col, key, "variant")), json_col, key
    ).try_cast("bigint")


def members(json_col: str) -> Column:
    """Convert the object to a map from top-level key to variant."""
    return try_variant_get(json_col, "$", "map<string,variant>")


def json_equals(left: Column, right: Column) -> Column:
    """Compare two variants for null-safe JSON equality: numbers by value, strings exactly, ignoring key order."""
    return _canonical_json(left).eqNullSafe(_canonical_json(right))


def _parse_with_duplicate_keys(text: Column) -> Column:
    """Parse JSON with duplicate keys, which Spark's parser rejects by default. This is a slower fallback."""

    def is_key(token: Column) -> Column:
        return token.startswith('"') & token.endswith(":")

    def make_member(name: Column, source: Column) -> Column:
        return array(struct(name.alias("name"), source.alias("source")))

    def tail(items: Column) -> Column:
        return F.slice(items, 2, size(items))

    def append_source(stack: Column, source: Column) -> Column:
        current = stack[0][0]
        updated_members = concat(
            make_member(current["name"], concat(current["source"], source)),
            tail(stack[0]),
        )
        return concat(array(updated_members), tail(stack))

    # Parser state is a stack of open objects, innermost first. Each holds its members' source text in reverse order.
    initial_stack = array(make_member(lit(None), lit(""))).cast(
        "array<array<struct<name:string,source:string>>>"
    )

    def consume_token(stack: Column, token: Column) -> Column:
        name = try_parse_json(F.left(token, length(token) - 1)).cast("string")
        other_members = F.filter(
            stack[0], lambda member: ~member["name"].eqNullSafe(name)
        )
        object_text = concat(
            lit("{"), array_join(reverse(stack[0]["source"]), ""), token
        )
        return (
            when(token == "{", concat(initial_stack, stack))
            .when(
                (token == "}") & (size(stack) > 1),
                append_source(tail(stack), object_text),
            )
            .when(
                is_key(token),
                concat(
                    array(concat(make_member(name, token), other_members)), tail(stack)
                ),
            )
            .otherwise(append_source(stack, token))
        )

    def make_key_unique(token: Column, index: Column) -> Column:
        return when(
            is_key(token), overlay(token, concat(index, lit(" ")), 2, 0)
        ).otherwise(token)

    tokens = regexp_extract_all(text, lit(JSON_STRUCTURE_TOKEN_PATTERN), 0)
    # Prefix keys with their token index so the whole input is validated, including members that deduplication drops.
    is_valid = try_parse_json(
        array_join(transform(tokens, make_key_unique), "")
    ).isNotNull()
    return when(
        is_valid,
        try_parse_json(aggregate(tokens, initial_stack, consume_token)[0][0]["source"]),
    )


def _canonical_json(value: Column) -> Column:
    """Serialize a variant to canonical JSON. Spark sorts keys and drops trailing zeros, but exponents need expanding."""

    def to_plain_notation(token: Column) -> Column:
        number = token.try_cast("decimal(38,18)")
        is_lossless = number.cast("double") == token.try_cast("double")
        return when(is_lossless, to_json(number.cast("variant"))).otherwise(token)

    def normalize_floats(text: Column) -> Column:
        tokens = regexp_extract_all(text, lit(JSON_TOKEN_PATTERN), 0)
        normalized = array_join(transform(tokens, to_plain_notation), "")
        return when(text.rlike(JSON_FLOAT_PATTERN), normalized).otherwise(text)

    # Transform a single-element array so the variant is serialized once instead of in each branch.
    return transform(array(to_json(value)), normalize_floats)[0]


def _normalize_number(text: Column, json_col: str, key: str) -> Column:
    """Return ``text``, or plain integer digits if the field is a whole number parsed as a double due to an exponent."""
    variant = _get_json_field(json_col, key, "variant")
    number = _get_json_field(json_col, key, "double")
    is_double = (text.endswith(".0") | text.contains("E")) & (
        schema_of_variant(variant) == "DOUBLE"
    )
    is_safe_integer = (F.abs(number) < 2**53) & (number == floor(number))
    return when(is_double & is_safe_integer, floor(number).cast("string")).otherwise(
        text
    )


def _get_json_field(json_col: str, key: str, data_type: str) -> Column:
    return try_variant_get(json_col, f"$.{key}", data_type)
