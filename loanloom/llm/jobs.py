"""Jobs that run the corpus operators on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.chat import format_chats, thread_messages
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.embedding_dedup import find_embedding_groups
from loanloom.llm.frames import sanitize_text
from loanloom.llm.language import fit_language_model, identify_language
from loanloom.llm.masked_lm import train_and_score
from loanloom.llm.passages import remove_repeats
from loanloom.llm.pieces import PieceCodec, encode_pieces
from loanloom.llm.secret_scan import BASE_KINDS, find_secrets
from loanloom.llm.simhash import find_near_duplicate_groups
from loanloom.llm.tables import read_corpus_table
from loanloom.llm.token_counts import count_tokens
from loanloom.llm.tokenizer_files import tokenizer_path
from loanloom.runtime import new_temp_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, in reply order and with quoted text removed."""
    return format_chats(
        thread_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as 16 hex digits and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_file: str | None = None,
    token_limit: int = 512,
) -> DataFrame:
    """Return each document's size in bytes and tokens. A new cache is created if `cache_dir` is not set."""
    with_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents").withColumn(
            "n_bytes", F.octet_length(sanitize_text()).cast("bigint")
        ),
        tokenizer_file or tokenizer_path(COUNTING_TOKENIZER),
        cache_dir or new_temp_path(spark, "token_cache"),
    )
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > token_limit).alias("over_limit"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    codec = PieceCodec.load(spark, model_file or tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), codec)
    return encoded.selectExpr(
        "doc_id", "bigint(size(piece_ids)) AS n_pieces", "round_trip", "piece_ids"
    )


def _format_spans(secrets: Column) -> Column:
    """Format distinct findings as comma-separated kind:start:end, sorted by start and then by kind order."""
    kind_order = F.lit([*BASE_KINDS, "live"])
    sort_keys = F.transform(
        secrets,
        lambda s: F.struct(
            s.start, F.array_position(kind_order, s.kind), s.end, s.kind
        ),
    )
    sorted_spans = F.sort_array(
        F.array_distinct(
            sort_keys.cast("array<struct<start:int,place:long,end:int,kind:string>>")
        )
    )
    return F.array_join(
        F.transform(sorted_spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
        ",",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets by base kind. `spans` adds a "live" span for each owner-specific credential.

    A base span covers the full match, including the name in an assignment. All other spans cover only the value.
    `unclear_spans` lists findings from any detector that are classified as neither live nor example.
    """
    base_spans = F.col("base_matches")
    live_secrets = F.filter("secrets", lambda secret: secret.verdict == "live")
    live_spans = F.transform(
        live_secrets,
        lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"), F.expr("'live' AS kind")
        ),
    )
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.concat(base_spans, live_spans)).alias("spans"),
        *(
            F.expr(
                f"bigint(size(array_distinct(filter(secrets, s -> s.verdict = '{verdict}').start))) AS n_{verdict}"
            )
            for verdict in ("live", "example", "unclear")
        ),
        _format_spans(
            F.filter("secrets", lambda secret: secret.verdict == "unclear")
        ).alias("unclear_spans"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document and report the removed spans."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size(repeats) > 0 AS has_repeats",
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed_chars",
        "repeats",
        "text",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near duplicates with the same label and flag each group's representative."""
    groups = find_embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood under a masked language model trained on all documents."""
    return train_and_score(read_corpus_table(spark, data_dir, "documents"))
