"""Five-stage pipeline from raw documents to token ids. Each stage reads the full output of the previous one.

Every stage processes texts of any length without truncation, passes through extra columns regardless of
name, accepts nulls in every column and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.jobs import PIECE_MODEL
from loanloom.llm.language import drop_rejected, fit_language_model
from loanloom.llm.pieces import PieceCodec, encode_pieces
from loanloom.llm.secret_scan import redact_secrets
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.llm.tables import read_corpus_table
from loanloom.llm.tokenizer_files import tokenizer_path
from loanloom.runtime import new_temp_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the languages labelled in `docs`.

    Texts that are null, empty or contain no letters are also dropped. The filter ignores a row's own
    label, null or not, and treats duplicate rows identically.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate group.

    Null ids sort last and ties are broken by digest. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain an n-gram from the benchmark table in `sf_dir`.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and recompute `n_chars` for modified texts.

    No rows are dropped. Owners are identified by `source`, with null counted as a separate owner.
    Duplicates of a single text do not qualify a credential as an example.
    """
    redacted = redact_secrets(
        docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    )
    updated = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return redacted.withColumn(
        "row", F.coalesce(F.when(F.expr("text != row.text"), updated), "row")
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether the encoding round-trips.

    No rows are dropped, and null and empty texts have no pieces. The three output columns overwrite
    input columns with the same names.
    """
    encoded = encode_pieces(docs, PieceCodec.load(spark, tokenizer_path(PIECE_MODEL)))
    return encoded.drop("text").withColumn(
        "n_pieces", F.size("piece_ids").cast("bigint")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes Parquet under `output_dir` for the next to read."""
    out_dir = output_dir or new_temp_path(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
