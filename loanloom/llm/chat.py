"""Convert message threads into chats, in reply order and with quoted text removed.

Messages are rows of (conv_id, turn, role, text). Exact duplicates are dropped, other columns are
ignored, and all rows with a null `conv_id` form one conversation. `turn` defines chronological order,
with nulls last and ties broken by digest. Quote matching shuffles passage hashes rather than text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.frames import map_texts, row_digest, repartition_if_few_splits
from loanloom.llm.quoting import strip_quotes, passages
from loanloom.llm.reply_order import MAX_MESSAGES_PER_TASK, compute_reply_positions
from loanloom.operators.skew import join_lookup, add_row_numbers
from loanloom.runtime import keeps_only_result, materialize

# ChatML format string for one message; the placeholders are role and text.
CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
_COLUMNS = ["conv_id", "turn", "role", "text"]
_MESSAGE_KEY_COLS = ["thread", "number"]


def _with_message_key(messages: DataFrame) -> DataFrame:
    return messages.select(*_COLUMNS, row_digest(*_COLUMNS).alias("message_key"))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return one row per distinct message with its `thread`, row `number`, `thread_size`, `turn` and `passages`."""

    def parse(texts: pa.StringArray) -> list:
        return [[passages(text) for text in texts.to_pylist()]]

    schema = "passages array<struct<level: int, passage: binary, words: int>>"
    parsed = map_texts(
        repartition_if_few_splits(_with_message_key(messages)), parse, schema
    )
    # Wrap the id in a struct to make the join key null-safe.
    hashed = parsed.select(
        F.struct("conv_id").alias("thread"), "turn", "message_key", "passages"
    )
    deduped = materialize(hashed.dropDuplicates(["message_key"]))
    order_by = [F.asc_nulls_last("turn"), "message_key"]
    numbered = add_row_numbers(
        deduped.drop("passages"), ["thread"], order_by, "number", "thread_size"
    )
    return materialize(
        numbered.join(deduped.select("message_key", "passages"), "message_key")
    )


def _match_quotes(parsed: DataFrame) -> DataFrame:
    """Count the quoted `words` per message, quote `level` and earlier `source` message."""
    exploded = parsed.select(*_MESSAGE_KEY_COLS, "turn", F.inline("passages"))
    unquoted = exploded.filter("level = 0").groupBy("thread", "passage")
    sources = unquoted.agg(
        F.min("number").alias("source"), F.min_by("turn", "number").alias("source_turn")
    )
    matched = join_lookup(
        exploded.filter("level > 0"), sources, ["thread", "passage"], ["number"]
    )
    by_source = matched.filter("source < number").groupBy(
        *_MESSAGE_KEY_COLS, "turn", "level", "source", "source_turn"
    )
    return by_source.agg(F.sum("words").alias("words"))


def find_quotation_links(messages: DataFrame) -> DataFrame:
    """Link each `turn` to every earlier `source_turn` it quotes, per quote `level` and weighted by matched `words`.

    A passage is attributed to the first message in the conversation that contains it unquoted.
    Quotes that match no earlier message produce no link.
    """
    return _match_quotes(_parse_messages(messages)).select(
        "thread.conv_id", "turn", "level", "source_turn", "words"
    )


@keeps_only_result
def _places(messages: DataFrame, max_messages_per_task: int) -> DataFrame:
    parsed = _parse_messages(messages)
    rank_window = Window.partitionBy(*_MESSAGE_KEY_COLS).orderBy(
        "level", F.desc("words"), F.desc("source")
    )
    best_matches = (
        _match_quotes(parsed)
        .withColumn("choice", F.row_number().over(rank_window))
        .filter("choice = 1")
    )
    linked = parsed.drop("passages").join(
        best_matches.select(*_MESSAGE_KEY_COLS, "source"), _MESSAGE_KEY_COLS, "left"
    )
    tree = materialize(
        linked.selectExpr(
            "*", "nvl(source, number - 1) AS parent", "source IS NOT NULL AS by_quote"
        )
    )
    positions = materialize(compute_reply_positions(tree, max_messages_per_task))
    parents = positions.toDF("thread", "parent", "reply_to")
    joined = join_lookup(tree, parents, ["thread", "parent"], ["number"], "left").join(
        positions, _MESSAGE_KEY_COLS
    )
    return joined.select("message_key", "position", "reply_to", "by_quote")


def thread_messages(
    messages: DataFrame, max_messages_per_task: int = MAX_MESSAGES_PER_TASK
) -> DataFrame:
    """Deduplicate messages, strip quoted text and add each message's depth-first `position` in the reply tree.

    A message's parent is the one it quotes most at its shallowest matched level, with ties going to the
    later one. Without a match (`by_quote` is false), the parent is the previous message. `reply_to` is the
    parent's position, or null for the first message. Null and quote-only texts become empty strings.
    """
    deduped = _with_message_key(messages).dropDuplicates(["message_key"])
    joined = deduped.join(_places(messages, max_messages_per_task), "message_key").drop(
        "message_key"
    )
    return map_texts(
        joined,
        lambda texts: [[strip_quotes(text) for text in texts.to_pylist()]],
        "text string",
    )


def format_chats(
    threaded: DataFrame, template: str = CHATML_TEMPLATE, part_messages: int = 512
) -> DataFrame:
    """Aggregate `thread_messages` output into ordered `messages` and a rendered `chat` per `conv_id` and `part_no`.

    Conversations are split into parts of at most `part_messages` messages to bound row size.
    `template` is formatted with each message's role ("unknown" if null) and text.
    """
    message = F.struct("position", "reply_to", "turn", "role", "text")
    parts = threaded.groupBy(
        "conv_id", F.expr(f"(position - 1) div {part_messages}").alias("part_no")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if("by_quote").alias("n_linked"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )
    rendered = F.transform(
        "messages",
        lambda m: F.format_string(template, F.nvl(m.role, F.lit(UNKNOWN_ROLE)), m.text),
    )
    return parts.withColumn("chat", F.array_join(rendered, ""))
