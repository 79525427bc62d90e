"""Column expressions and small DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def sanitize_utf8(name: str) -> Column:
    """Apply ``null_to_empty`` and replace invalid UTF-8 bytes so Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(name))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # translate is several times slower than lower, so use it only for non-ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark may otherwise inline the expression into a lambda and re-evaluate it for every element.
    """
    return F.transform(F.array(value), body)[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct column from named expressions."""
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names not in ``names``, matching case-insensitively like Spark."""
    excluded = {name.lower() for name in names}
    remaining = [name for name in df.columns if name.lower() not in excluded]
    return ["`{}`".format(name.replace("`", "``")) for name in remaining]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, replacing any with the same names.

    Predicates are not pushed down through a generator, so filters do not re-evaluate the struct.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct)))


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``size`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are excluded. Rows
    with the same id are deduplicated by taking the maximum text.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return (
        docs_df.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "text", "label")
    )
