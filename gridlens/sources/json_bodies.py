"""Parse arrays of items from JSON response bodies using an explicit schema.

A body is parsed to a variant and then cast, because the cast nulls only a malformed item, whereas
``from_json`` would null the whole array. However, a variant holds the entire body, has a size limit
and rejects duplicate keys. Such bodies fall back to streaming, one nesting level at a time: each
pass splits an array or object into its elements' JSON strings, and only scalars become variants.
Both paths return the same items, but streaming may reformat a number, e.g. 0.0001 as 1.0E-4.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from gridlens.operators.joins import spread

# A variant is capped at 128 MiB and can be several times its JSON size. Smaller bodies always fit.
LARGE_BODY_BYTES = 8 << 20
STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
PATH_STEP = re.compile(r"\.(\w+)|\[(\d+)\]")
# An opening bracket written as a Unicode escape, after any escaped backslashes.
ESCAPED_BRACKET = r"(?<!\\)((?:\\\\)*+)(\\u00[57][bB])"


def with_items(payloads: DataFrame, path: str, item_schema: str) -> DataFrame:
    """Add a ``readable`` flag and ``items``, the array at ``path`` (null if the body has none).

    A body of any size is readable if it is a single well-formed JSON value. Duplicate keys resolve
    to the last value, and items or fields that do not match the schema become null.
    """
    # The parser ignores content after the first value. To detect it, wrap the body in an array with
    # its hash as a sentinel, which is the second element only if the body was exactly one value.
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(F.lit("["), "body", F.lit(","), sentinel, F.lit("]"))
    variant = F.when(
        F.octet_length("body") < LARGE_BODY_BYTES, F.try_parse_json(wrapped_body)
    )
    raw_elements = F.call_function(
        "from_json", _pad_brackets(wrapped_body), F.lit("array<string>"), F.expr(STRICT)
    )
    parsed = (
        spread(payloads)
        .withColumn("tree", variant)
        .withColumn("texts", F.when(F.col("tree").isNull(), raw_elements))
    )
    parsed_sentinel = F.coalesce(
        F.try_variant_get("tree", "$[1]", "string"), F.get("texts", 1)
    )
    is_readable = parsed_sentinel.eqNullSafe(sentinel)
    array_type = f"array<{item_schema}>"
    fallback_items = F.expr(
        _parse_value_sql(
            _extract_path_sql("get(texts, 0)", path), DataType.fromDDL(array_type)
        )
    )
    items = F.when(F.col("tree").isNull(), fallback_items).otherwise(
        F.try_variant_get("tree", path.replace("$", "$[0]"), array_type)
    )
    return parsed.select(
        *payloads.columns,
        is_readable.alias("readable"),
        F.when(is_readable, items).alias("items"),
    )


def explode_items(
    parsed: DataFrame, position: str = "position", item: str = "item"
) -> DataFrame:
    """Explode ``items`` into one row per item with its zero-based position.

    An unreadable body produces one row with a null item and position.
    """
    passthrough_columns = [
        name for name in parsed.columns if name not in ("body", "items")
    ]
    exploded = parsed.select(
        *passthrough_columns, F.posexplode_outer("items").alias(position, item)
    )
    return exploded.filter(F.col(position).isNotNull() | ~F.col("readable"))


def _pad_brackets(text: Column) -> Column:
    """Insert a space before every opening bracket in JSON text.

    Strings are extracted without their quotes, so one containing JSON could be mistaken for an
    array or object. The space disambiguates: it is skipped between values but kept inside strings.
    """
    padded_escapes = F.regexp_replace(text, ESCAPED_BRACKET, "$1 $2")
    text = F.when(
        text.contains(r"\u005") | text.contains(r"\u007"), padded_escapes
    ).otherwise(text)
    for bracket in "[{":
        text = F.replace(text, F.lit(bracket), F.lit(f" {bracket}"))
    return text


def _unpad_brackets(text: str) -> str:
    return f"replace(replace({text}, ' [', '['), ' {{', '{{')"


def _split_json_sql(text: str, bracket: str, schema: str) -> str:
    """Build SQL to parse one level of padded JSON; null unless it starts with ``bracket``."""
    guarded_text = (
        f"get(filter(array({text}), whole -> startswith(whole, '{bracket}')), 0)"
    )
    return f"from_json({guarded_text}, '{schema}', {STRICT})"


def _get_element_type(kind: DataType) -> str:
    return "string" if isinstance(kind, ArrayType | StructType) else "variant"


def _extract_path_sql(text: str, path: str) -> str:
    """Build SQL to extract the value at a path of keys and array indexes from padded JSON."""
    for key, index in PATH_STEP.findall(path):
        if key:
            text = f"{_split_json_sql(text, '{', f'`{key}` string')}.`{key}`"
        else:
            text = f"get({_split_json_sql(text, '[', 'array<string>')}, {index})"
    return text


def _parse_value_sql(value: str, kind: DataType, depth: int = 0) -> str:
    """Build SQL to parse a value as type ``kind``, one nesting level at a time."""
    lambda_var = f"part_{depth}"
    if isinstance(kind, ArrayType):
        elements = _split_json_sql(
            value, "[", f"array<{_get_element_type(kind.elementType)}>"
        )
        return f"transform({elements}, {lambda_var} -> {_parse_value_sql(lambda_var, kind.elementType, depth + 1)})"
    if not isinstance(kind, StructType):
        scalar = f"try_variant_get({value}, '$', '{kind.simpleString()}')"
        return _unpad_brackets(scalar) if isinstance(kind, StringType) else scalar
    schema = ", ".join(
        f"`{field.name}` {_get_element_type(field.dataType)}" for field in kind
    )
    fields = ", ".join(
        f"'{field.name}', {_parse_value_sql(f'{lambda_var}.`{field.name}`', field.dataType, depth + 1)}"
        for field in kind
    )
    # Bind the object to a lambda argument so it is parsed once instead of once per field.
    struct_lambda = (
        f"{lambda_var} -> if({lambda_var} IS NULL, NULL, named_struct({fields}))"
    )
    return (
        f"transform(array({_split_json_sql(value, '{', schema)}), {struct_lambda})[0]"
    )
