"""Input tables for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.formats import read_table


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `table_name`.parquet from `data_dir`. The jobs expect at least these columns:

    - documents: doc_id, text, lang, source
    - benchmark: item_id, text
    - embeddings: vec_id, embedding, label
    - conversations: conv_id, turn, role, text
    """
    return read_table(spark, f"{data_dir}/{table_name}.parquet")
