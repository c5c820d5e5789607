"""Thread messages that quote each other, such as mailing list posts, into conversations for chat training.

Reply headers are not required: each reply is linked to the message it quotes. Only built-in Spark functions
are used, and no stage shuffles an entire forum, conversation or frequent passage into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from starhouse.llm.storage import early_shuffle_cleanup
from starhouse.operators.ordering import max_before, add_running_aggregates
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize

_QUOTE_PREFIX_PATTERN = r"\A[ \t>]*> ?"
# The attribution line that introduces a quotation, in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?m)^.*(wrote|writes|schrieb.{0,200}|a écrit|escribió)\h?:\s*\z"
)
_SENTENCE_END_PATTERN = r"[.!?]\s|\n\h*\n"


def link_conversations(messages: DataFrame) -> DataFrame:
    """Link (forum, message_id, sent_at, author, text) rows into conversations and strip quoted text.

    Each quoted sentence or line is matched to the latest earlier message in the forum that contains it unquoted,
    ignoring case, punctuation and wrapping. The parent is the message with the most matched text at the shallowest
    matched quote level, with ties broken by the latest message. Messages are ordered by ``sent_at``, then id.

    The output has one row per input row: ``forum``, ``conversation_id`` and ``started_at`` (from the root message),
    ``turn`` (zero-based position in a pre-order traversal of the reply tree), ``depth``, message_id, sent_at,
    ``parent_id``, the ``quote_level`` of the parent match, author, and the unquoted ``text``.
    Null text is treated as empty, and other nulls sort first. Rows with the same forum, timestamp and id are
    treated as one message. A message with no matched quotations starts a new conversation.
    """
    with early_shuffle_cleanup(messages.sparkSession):
        parsed_df = _parse_quote_runs(messages)
        nodes_df = materialize(
            parsed_df.select("message")
            .distinct()
            .join(_find_parents(parsed_df), "message", "left")
        )
        threaded_df = materialize(
            nodes_df.join(_compute_reply_order(nodes_df), "message")
        )
    unquoted_text = array_join(
        F.filter("runs", lambda run: run["level"] == 0)["text"], "\n"
    )
    unquoted_df = parsed_df.select(
        "message", "author", btrim(unquoted_text, lit(" \t\r\n")).alias("text")
    )
    return lookup(unquoted_df, threaded_df, "message").select(
        "message.forum",
        col("root.message_id").alias("conversation_id"),
        col("root.sent_at").alias("started_at"),
        "turn",
        "depth",
        "message.message_id",
        "message.sent_at",
        col("parent.message_id").alias("parent_id"),
        "quote_level",
        "author",
        "text",
    )


def render_transcripts(
    conversations_df: DataFrame,
    template: str = "<|%s|>\n%s\n<|end|>\n",
    turns_per_part: int = 64,
) -> DataFrame:
    """Render linked conversations as ``text``, formatting each turn's author and text with the template.

    Long conversations are split across rows, numbered by ``part``. A null author is rendered as "unknown".
    """
    turn_text = format_string(
        template, coalesce("author", lit("unknown")), "text"
    ).alias("text")
    turns = sort_array(collect_list(struct("turn", turn_text)))
    part = floor(col("turn") / turns_per_part).alias("part")
    return conversations_df.groupBy("forum", "conversation_id", "started_at", part).agg(
        count("*").alias("turns"), array_join(turns["text"], "").alias("text")
    )


def _parse_quote_runs(messages: DataFrame) -> DataFrame:
    """Split each ``message`` into ``runs`` of lines by quote ``level``, stripping prefixes and attribution lines."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    lines, starts = col("lines"), col("starts")

    def is_run_start(line_index: Column) -> Column:
        return ~lines[line_index]["level"].eqNullSafe(
            get(lines, line_index - 1)["level"]
        )

    def build_run(start: Column, run_index: Column) -> Column:
        level = lines[start]["level"]
        stop = coalesce(get(starts, run_index + 1), size(lines))
        text = array_join(F.slice(lines, start + 1, stop - start)["text"], "\n")
        text = when(
            get(lines, stop)["level"] > level,
            regexp_replace(text, _ATTRIBUTION_PATTERN, ""),
        ).otherwise(text)
        return struct(level.alias("level"), btrim(text, lit("\n")).alias("text"))

    return (
        messages.select(
            struct("forum", "sent_at", "message_id").alias("message"),
            "author",
            transform(split(coalesce("text", lit("")), r"\r?\n"), parse_line).alias(
                "lines"
            ),
        )
        .withColumn("starts", F.filter(sequence(lit(0), size(lines) - 1), is_run_start))
        .select("message", "author", transform(starts, build_run).alias("runs"))
    )


def _find_parents(parsed_df: DataFrame) -> DataFrame:
    """Return the ``parent`` and ``quote_level`` of each message that quotes an earlier one."""
    text = col("text")
    sentences_and_lines = concat(split(text, _SENTENCE_END_PATTERN), split(text, "\n"))
    normalized = transform(
        sentences_and_lines,
        lambda passage: regexp_replace(passage, r"[^\p{L}\p{N}]+", ""),
    )
    # Use inline_outer: with inline, Spark would add an empty-array filter that re-parses the text for every line.
    passages_df = materialize(
        parsed_df.select("message", inline_outer("runs"))
        .withColumn("text", lower(text))
        .select("message", "level", explode(array_distinct(normalized)).alias("text"))
        .filter(text != "")
        .select(
            "message",
            "level",
            xxhash64("message.forum", text).alias("passage"),
            length(text).alias("size"),
        )
    ).withColumn("is_own", col("level") == 0)

    # A sort-based as-of join avoids pairing every quotation with every original, as an equi-join would.
    latest_original = max_before(when(col("is_own"), col("message")))
    matched_df = add_running_aggregates(
        passages_df, "passage", ["message", "is_own"], parent=latest_original
    )
    candidates_df = (
        matched_df.filter("NOT is_own AND parent IS NOT NULL")
        .groupBy("message", "parent", "level")
        .agg(F.sum("size").alias("size"))
    )
    best_match = F.max(struct((-col("level")).alias("nearness"), "size", "parent"))
    return candidates_df.groupBy("message").agg(
        best_match["parent"].alias("parent"),
        (-best_match["nearness"]).alias("quote_level"),
    )


def _compute_reply_order(nodes_df: DataFrame) -> DataFrame:
    """Compute each ``message``'s ``root``, ``depth`` and ``turn`` from prefix sums over an Euler tour of its tree.

    Uses pointer jumping: each step points to its predecessor, and every iteration doubles the pointer distance.
    No two steps point to the same step, so the joins are free of skew for any tree shape.
    """
    steps_df = materialize(_build_euler_tour(nodes_df))
    while not (pending_df := steps_df.filter("previous IS NOT NULL")).isEmpty():
        predecessors_df = steps_df.select(
            col("step").alias("previous"), struct("*").alias("reached")
        )
        updated_df = pending_df.join(predecessors_df, "previous").select(
            "step",
            "reached.previous",
            "reached.root",
            *[
                (col(name) + col(f"reached.{name}")).alias(name)
                for name in ("entered", "left")
            ],
        )
        steps_df = materialize(
            steps_df.filter("previous IS NULL")
            .unionByName(updated_df)
            .hint("rebalance")
        )
    return steps_df.filter("step.enters").selectExpr(
        "step.message", "root", "entered - left - 1 AS depth", "entered - 1 AS turn"
    )


def _build_euler_tour(nodes_df: DataFrame) -> DataFrame:
    """Build each message's entry ``step`` and its exit step after all replies, each linked to the ``previous`` step."""
    message = col("message")
    replies_df = nodes_df.filter("parent IS NOT NULL").select("message", "parent")
    siblings_df = add_running_aggregates(
        replies_df, "parent", ["message"], elder=max_before(message)
    )
    last_replies_df = replies_df.groupBy(col("parent").alias("message")).agg(
        F.max(message).alias("last_reply")
    )

    def build_step(name: str, is_entry: bool) -> Column:
        return when(
            isnotnull(name),
            struct(col(name).alias("message"), lit(is_entry).alias("enters")),
        )

    entry_values = [
        build_step("message", True),
        coalesce(build_step("elder", False), build_step("parent", True)),
        1,
        0,
    ]
    exit_values = [
        build_step("message", False),
        coalesce(build_step("last_reply", False), build_step("message", True)),
        0,
        1,
    ]
    adjacency_df = (
        nodes_df.select("message")
        .join(siblings_df, "message", "left")
        .join(last_replies_df, "message", "left")
    )
    stacked_steps = stack(*map(lit, [2, *entry_values, *exit_values])).alias(
        "step", "previous", "entered", "left"
    )
    return adjacency_df.select(stacked_steps, message.alias("root")).withColumns(
        {name: col(name).cast("bigint") for name in ("entered", "left")}
    )
