"""Parse CSV files whose headers may differ from file to file.

Spark's CSV reader matches columns by position across all files of a scan, so files with missing,
extra or reordered columns are parsed with column expressions and matched by name instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.joins import spread

QUOTE = '"'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINE_END_PATTERN = r"\r?\n|\r\z"
# Matches a field and its trailing comma. Commas inside quotes are part of the field.
FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++)*+),'


def _unquote(field: Column) -> Column:
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(2 * QUOTE), F.lit(QUOTE)
    )
    return F.when(field.startswith(QUOTE) & field.endswith(QUOTE), inner).otherwise(
        field
    )


def fields_of(line: Column) -> Column:
    """Split a CSV line into fields, or return null if it has an unclosed quote."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1
    )
    has_balanced_quotes = F.regexp_count(line, F.lit(QUOTE)) % 2 == 0
    return F.when(~line.contains(QUOTE), F.split(line, ",")).when(
        has_balanced_quotes, F.transform(quoted_fields, _unquote)
    )


def split_lines(
    files: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty data line, with a string column for each of ``columns``.

    Empty fields and missing columns are null. A line with an unclosed quote or a different field
    count from its header is not ``intact``, and all its values are null. A file whose header lacks
    a ``required`` column is not ``readable`` and yields a single row with a null ``position``.
    ``places`` holds the header index of each of ``columns``, or -1 if it is missing.
    """
    text = F.ltrim("body", F.lit(BYTE_ORDER_MARK))
    records = F.transform(
        F.array_remove(F.split(text, LINE_END_PATTERN), ""), fields_of
    )
    data_lines = F.when(
        F.col("readable"), F.slice("records", 2, F.array_size("records"))
    )
    lines = (
        spread(files)
        .select("payload_id", records.alias("records"))
        .withColumns(parse_header_layout(F.get("records", 0), columns, required))
        .select("*", F.posexplode_outer(data_lines).alias("position", "fields"))
        .filter(F.col("position").isNotNull() | ~F.col("readable"))
    )
    return map_fields_to_columns(lines, columns)


def parse_header_layout(
    header: Column, columns: Sequence[str], required: Sequence[str]
) -> dict[str, Column]:
    """Derive the ``readable``, ``width`` and ``places`` columns from a file's header fields."""
    indices = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(header, name) - 1
    )
    missing_columns = F.array_except(
        F.lit(list(required)).cast("array<string>"), header
    )
    return {
        "readable": F.array_size(missing_columns).eqNullSafe(0),
        "width": F.array_size(header),
        "places": indices.cast("array<int>"),
    }


def map_fields_to_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map ``fields`` to the ``split_lines`` schema using the ``parse_header_layout`` columns."""
    is_well_formed = F.coalesce(F.array_size("fields") == F.col("width"), F.lit(False))
    column_exprs = [
        f"if(intact, nullif(get(fields, places[{index}]), ''), NULL) AS `{name}`"
        for index, name in enumerate(columns)
    ]
    flagged = lines.withColumn("intact", is_well_formed)
    return flagged.selectExpr(
        "payload_id", "readable", "places", "position", "intact", *column_exprs
    )
