"""Reconstruct email or forum conversations from quoted text, without using headers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    ifnull,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from hemline.llm.frames import broadcast_if_small, materialize_lookup, with_positions
from hemline.llm.quotes import passage_hashes, split_quotes
from hemline.llm.union_find import find_roots
from hemline.sources.workspace import materialize, materialize_result

_PASSAGE = pa.struct(
    [
        ("hash", pa.int64()),
        ("level", pa.int32()),
        ("n_chars", pa.int32()),
        ("is_short", pa.bool_()),
    ]
)
_PARSED = pa.struct(
    [
        ("text", pa.string()),
        ("quote_depth", pa.int32()),
        ("passages", pa.list_(_PASSAGE)),
    ]
)


def link_replies(messages: DataFrame, stock_phrase_chars: int = 25) -> DataFrame:
    """Find each message's parent and its position in a conversation.

    ``messages`` has ``message_id``, ``sent`` (any type that sorts by time), ``role`` and ``text``.
    A passage's source is the message that contains it unquoted. Multiple candidate sources are
    disambiguated by adjacent and nested quotes, and remaining ties go to the earliest. A message's
    parent is the earlier source it quotes at the shallowest level, with ties broken by most quoted
    text and then by most recent. The first reply to a message continues its conversation. Each
    later reply starts a new one in the same thread, so every turn replies to the previous turn.
    Sentences of any length are matched, but one shorter than ``stock_phrase_chars`` that occurs in
    several messages, such as "Hello", is ignored when it is part of a longer quote.

    Returns the four input columns, with quotes stripped from ``text``, plus ``quote_depth``,
    ``parent_id``, ``thread_id`` and ``conversation_id`` (the ids of their first messages), and a
    zero-based ``turn``. ``conversation_no`` identifies a conversation even if those ids are
    duplicated or null.

    Null text is treated as empty, and long text is not truncated. A message with no matching quote
    starts a thread. Null timestamps sort first, with ties ordered by id. Null ids and roles are
    preserved. Rows are deduplicated on all four columns. Empty input gives empty output. Other
    columns are ignored.
    """

    @arrow_udf(from_arrow_type(_PARSED))
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            _parse_messages(texts, stock_phrase_chars), _PARSED, size=len(texts)
        )

    raw = messages.select(
        "message_id", "sent", "role", ifnull("text", lit("")).alias("raw")
    )
    # Parse messages without shuffling them, then use a surrogate key until the final join.
    key_cols = xxhash64("role", "raw").alias(
        "content"
    ), monotonically_increasing_id().alias("row")
    parsed = raw.withColumn("x", parse("raw")).select(
        "message_id", "sent", "role", "x.*", *key_cols
    )
    parsed = materialize(parsed)
    positions = broadcast_if_small(materialize_result(lambda: _places(parsed)))
    return parsed.join(positions, "row").drop("row", "content", "passages")


def build_conversations(
    linked_messages: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Aggregate linked messages into ``messages`` arrays in reply order, for use in a chat template.

    Conversations longer than ``turns_per_part`` are split across rows numbered by ``part``.
    ``answers`` is the parent id of the row's first message.
    """
    turn = struct("turn", "message_id", "role", "text", "parent_id")
    turns = sort_array(collect_list(turn))
    return (
        linked_messages.withColumn("part", expr(f"turn div {turns_per_part}"))
        .groupBy("thread_id", "conversation_id", "conversation_no", "part")
        .agg(turns.alias("turns"))
        .selectExpr(
            "thread_id",
            "conversation_id",
            "conversation_no",
            "part",
            "turns[0].parent_id AS answers",
            "bigint(size(turns)) AS n_turns",
            "transform(turns, x -> struct(x.message_id, x.role, x.text AS content)) AS messages",
        )
    )


def _places(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and return the parent, thread, conversation and turn of each ``row``."""
    dedup_keys = ["sent", "message_id", "content"]
    deduplicated = materialize(
        parsed.groupBy(*dedup_keys).agg(F.min("row").alias("row"))
    )
    ordered = with_positions(deduplicated, [], dedup_keys).withColumnRenamed(
        "position", "node"
    )
    numbered = materialize(ordered.select("row", "node", "message_id"))
    nodes = broadcast_if_small(numbered)
    passages = (
        parsed.select("row", "passages").join(nodes, "row").select("node", "passages")
    )
    parents = materialize(_find_parents(materialize(passages)))

    threads = find_roots(parents).selectExpr("node", "root AS thread")
    first_replies = parents.groupBy("parent").agg(F.min("node").alias("node"))
    turns = find_roots(first_replies).selectExpr(
        "node", "root AS conversation", "depth AS turn"
    )
    positions = numbered.drop("message_id")
    for lookup in (parents, threads, turns):
        positions = positions.join(lookup, "node", "left")
    positions = positions.withColumns(
        {x: coalesce(x, "node") for x in ("thread", "conversation")}
    )
    for name in ("parent", "thread", "conversation"):
        ids = nodes.selectExpr(f"node AS {name}", f"message_id AS {name}_id")
        positions = positions.join(ids, name, "left")
    return positions.selectExpr(
        "row",
        "parent_id",
        "thread_id",
        "conversation_id",
        "conversation AS conversation_no",
        "coalesce(turn, 0) AS turn",
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``node`` that quotes an earlier message.

    Passages are grouped by ``writers``, a hash of their set of source messages, so a long text
    shared by several messages is disambiguated once rather than once per sentence.
    """
    passages = parsed.select("node", inline("passages"))
    unquoted = passages.where("level = 0")
    sources = materialize(
        unquoted.groupBy("hash").agg(
            F.min("node").alias("first"),
            bit_xor(xxhash64("node")).alias("writers"),
            (count("*") > 1).alias("is_shared"),
        )
    )
    quoted = materialize(
        passages.where("level > 0")
        .join(sources, "hash")
        .where("first < node AND NOT (is_short AND is_shared)")
        .groupBy("node", "level", "writers", "first", "is_shared")
        .agg(F.sum("n_chars").alias("n_chars"))
        .withColumn("shallowest", F.min("level").over(Window.partitionBy("node")))
        .where("level = shallowest")
    )

    ambiguous_keys = quoted.where("is_shared").select("writers").distinct()
    ambiguous = sources.where("is_shared").join(ambiguous_keys, "writers", "left_semi")
    candidates = unquoted.join(materialize_lookup(ambiguous), "hash").select(
        "node", "level", "writers"
    )
    context_sources = (
        _context_hashes(candidates.distinct(), parsed)
        .groupBy("clue")
        .agg(F.min("node").alias("writer"))
    )
    # Each context hash maps to its earliest source. Take the latest of those, since any earlier
    # candidate lacks at least one of the hashes.
    resolved = (
        _context_hashes(quoted.where("is_shared"), parsed)
        .join(materialize(context_sources), "clue")
        .where("writer < node")
        .groupBy("node", "writers")
        .agg(F.max("writer").alias("writer"))
    )
    return (
        quoted.join(resolved, ["node", "writers"], "left")
        .groupBy("node", coalesce("writer", "first").alias("parent"))
        .agg(F.sum("n_chars").alias("n_chars"))
        .groupBy("node")
        .agg(F.max(struct("n_chars", "parent"))["parent"].alias("parent"))
    )


def _context_hashes(occurrences: DataFrame, parsed: DataFrame) -> DataFrame:
    """Hash the context around each (``node``, ``writers``, ``level``) occurrence of shared text.

    Emits one ``clue`` hash per passage at that level or deeper, since quotes may be trimmed. Also
    emits a cumulative hash of the nested quotes down to each depth, since their combination may be
    rare even when the individual passages are not.
    """
    depth = col("level") - col("own_level")
    context = (
        occurrences.select("node", "writers", col("level").alias("own_level"))
        .join(parsed.select("node", "passages"), "node")
        .select("node", "writers", "own_level", inline("passages"))
        .where(depth >= 0)
    )
    passage_hash = xxhash64("writers", depth, "hash")
    cumulative_window = Window.partitionBy("node", "writers", depth > 0).orderBy(
        "level"
    )
    cumulative_hash = xxhash64(
        F.sum(passage_hash.cast("decimal(19, 0)")).over(cumulative_window)
    )
    hashes = context.select(
        "node", "writers", array(passage_hash, cumulative_hash).alias("clues")
    )
    return hashes.select("node", "writers", explode("clues").alias("clue"))


def _parse_messages(texts: pa.Array, min_chars: int) -> Iterator[tuple]:
    for text in texts:
        unquoted_text, quotes = split_quotes(text.as_py())
        passages = [
            (passage_hash, level, *length_info)
            for level, block in [(0, unquoted_text), *quotes]
            for passage_hash, length_info in passage_hashes(block, min_chars).items()
        ]
        yield unquoted_text, max((level for level, _ in quotes), default=0), passages
