"""Read the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.tables import get_table_path

REQUIRED_COLUMNS = {
    "documents": {"doc_id", "text"},
    "labels": {"doc_id"},
    "benchmark": {"item_id", "text"},
    "embeddings": {"vec_id", "embedding", "label"},
    "pages": {"page_id", "url", "html"},
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its required columns, keeping any corpus-specific metadata."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    if missing := REQUIRED_COLUMNS[name] - {column.lower() for column in df.columns}:
        raise ValueError(f"The table {name} lacks the columns {sorted(missing)}.")
    return df
