"""Convert message threads with quoted replies into chat transcripts.

In mail and forum threads, posting order differs from reply order, but a reply quotes its parent.
Quoted passages are therefore normalised, hashed and joined to the message where they first
appeared. The resulting reply tree is split into linear conversations and the quotes are removed.
Lines that start with ``>`` but match nothing in their thread are kept as original content.

Messages have conv_id (the thread), turn (the posting order), role and text; other columns are
ignored. Rows are deduplicated, and ties on turn are broken by role and text. A null conv_id is
treated as a regular thread, a null turn sorts first, a null role becomes ``unknown`` and a null
text is empty. Empty input gives an empty result. No step loads a whole thread into one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.llm.frames import (
    join_aggregates,
    let,
    with_row_numbers,
    stage,
    workspace,
)

QUOTE_MARKS = r"(?md)^ {0,3}>(?!=)[> \t]*"
# A trailing line such as "On Monday, Kim wrote:", treated as an attribution if a quote follows.
ATTRIBUTION = r"(?d)(^|\n).*\bwrote:\s*\z"
CODE_FENCE = r"\r?\n(?=```)"
SENTENCE_END = r"(?<=[.!?]) "

# ChatML template for one message, formatted with its role and content.
CHATML = "<|im_start|>%s\n%s<|im_end|>\n"
# Matches control tokens such as those above.
MARKER = r"<\|(\w+)\|>"


def format_chats(
    messages: DataFrame, template: str = CHATML, max_turns: int = 512
) -> DataFrame:
    """Return one row per ``link_replies`` conversation, with its ``messages`` and ``text``.

    A conversation that branches off another starts with its parent message, at position -1 and
    flagged ``is_context``. Conversations longer than ``max_turns`` are split into rows numbered by
    ``part``. In the rendered text, control tokens inside a role or message have each pipe escaped
    with a backslash, so that a message cannot inject a fake turn.
    """

    def render_message(message: Column) -> Column:
        escaped = (
            F.regexp_replace(message[f], MARKER, r"<\\|$1\\|>")
            for f in ("role", "content")
        )
        return F.format_string(template, *escaped)

    numbered, positions = _index_messages(messages)
    branches = positions.filter("position = 0 and parent is not null")
    contexts = branches.selectExpr("parent as number", "head", "-1L as position")
    contexts = contexts.join(positions.drop("head", "position"), "number")
    linked = _with_unquoted_content(numbered, positions.unionByName(contexts))
    fields = ("position", "turn", "reply_to_turn", "is_quote_linked", "role", "content")
    message = F.struct(*fields, F.expr("position < 0 as is_context"))
    part = F.expr(f"greatest(position, 0) div {max_turns} as part")
    grouped = linked.groupBy("conv_id", "branch", part)
    chats = grouped.agg(F.sort_array(F.collect_list(message)).alias("messages"))
    text = F.array_join(F.transform("messages", render_message), "")
    return chats.withColumns({"n_turns": F.size("messages"), "text": text})


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message's ``content`` without quotes, its parent turn and its conversation.

    A message's parent is the earlier message that its least nested matching quote comes from.
    Failing that, the parent may be inferred from another message's nested quotes; is_quote_linked
    is true in both cases. Otherwise the parent defaults to the previously posted message.

    The first reply to a message continues its conversation, and each later reply starts a new one.
    ``branch`` is the index of a conversation's first message within the thread, and ``position``
    is a message's index within the conversation. Both are zero-based.
    """
    return _with_unquoted_content(*_index_messages(messages))


def split_quote_blocks(text: Column) -> Column:
    """Split text into blocks of consecutive lines of equal quote depth (``level`` and ``text``).

    Inside fenced code blocks, ``>`` is not treated as a quote marker.
    """

    def parse_section(section: Column, i: Column) -> Column:
        def parse_line(line: Column) -> Column:
            prefix = F.when(
                i % 2 == 0, F.regexp_extract(line, QUOTE_MARKS, 0)
            ).otherwise("")
            return F.struct(
                F.regexp_count(prefix, F.lit(">")).alias("level"), line.alias("text")
            )

        return F.transform(F.split(section, r"\r?\n"), parse_line)

    def group_lines(lines: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.get(lines, i)["level"].eqNullSafe(F.get(lines, i - 1)["level"])

        def build_block(start: Column, stop: Column) -> Column:
            joined = F.array_join(F.slice(lines, start + 1, stop - start)["text"], "\n")
            return F.struct(lines[start]["level"].alias("level"), joined.alias("text"))

        def split_at(boundaries: Column) -> Column:
            starts = F.slice(boundaries, 1, F.size(boundaries) - 1)
            return F.transform(
                starts, lambda start, i: build_block(start, boundaries[i + 1])
            )

        return let(F.filter(F.sequence(F.lit(0), F.size(lines)), is_boundary), split_at)

    sections = F.split(F.concat_ws("", F.lit("\n"), text), CODE_FENCE)
    return let(F.flatten(F.transform(sections, parse_section)), group_lines)


def _index_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the messages keyed by ``number``, and their positions and ``quotes`` block indices."""
    deduped = messages.select("conv_id", "turn", "role", "text").distinct()
    numbered = with_row_numbers(deduped, *deduped.columns).withColumn(
        "thread", F.struct("conv_id")
    )
    numbered = numbered.withColumn("blocks", split_quote_blocks(F.col("text")))
    with workspace() as stage_output:
        matches = stage(_match_quotes(numbered))
        tree = stage(_build_reply_tree(numbered, _resolve_quote_links(matches)))
        quotes = matches.groupBy("number").agg(F.collect_set("block").alias("quotes"))
        parent_turns = numbered.selectExpr("number as parent", "turn as reply_to_turn")
        positions = tree.join(_assign_conversations(tree), "number").join(
            quotes, "number", "left"
        )
        return numbered, stage_output(positions.join(parent_turns, "parent", "left"))


def _with_unquoted_content(numbered: DataFrame, positions: DataFrame) -> DataFrame:
    """Join messages to their positions and strip quotes, attributions and empty quote blocks."""

    def is_quote(i: Column) -> Column:
        return F.array_contains("quotes", i)

    def clean_block(block: Column, i: Column) -> Column:
        is_empty_quote = (block["level"] > 0) & ~block["text"].rlike(r"[^>\s]")
        cleaned = F.when(is_quote(i) | is_empty_quote, None)
        body = F.regexp_replace(block["text"], ATTRIBUTION, "")
        return cleaned.when(is_quote(i + 1), F.nullif(body, F.lit(""))).otherwise(
            block["text"]
        )

    content = F.array_join(F.transform("blocks", clean_block), "\n")
    return numbered.join(positions, "number").select(
        "conv_id",
        (F.col("head") - F.col("first")).alias("branch"),
        "position",
        "turn",
        "reply_to_turn",
        "is_quote_linked",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.btrim(content, F.lit("\r\n")).alias("content"),
    )


def _hash_passages(numbered: DataFrame) -> DataFrame:
    """Return the hash and length of each passage in each block, excluding attributions.

    Passages are both lines, which still match after a quote is trimmed, and sentences, which still
    match after it is rewrapped.
    """

    def normalise_block(block: Column, i: Column) -> Column:
        precedes_quote = F.get("blocks", i + 1)["level"] > block["level"]
        text = F.when(precedes_quote, F.regexp_replace(block["text"], ATTRIBUTION, ""))
        stripped = F.lower(
            F.regexp_replace(text.otherwise(block["text"]), QUOTE_MARKS, "")
        )
        lines = F.split(
            F.trim(F.regexp_replace(stripped, r"[\s&&[^\n]]+", " ")), r" ?\n ?"
        )
        return F.struct(
            block["level"].alias("level"), F.array_remove(lines, "").alias("lines")
        )

    exploded = F.posexplode_outer(F.transform("blocks", normalise_block)).alias(
        "block", "parsed"
    )
    blocks = numbered.select("thread", "number", exploded).select("*", "parsed.*")
    sentences = F.split(F.array_join("lines", " "), SENTENCE_END)
    passages = blocks.withColumn(
        "passage", F.explode(F.array_union("lines", sentences))
    )
    return passages.filter("passage != ''").selectExpr(
        "thread",
        "number",
        "block",
        "level",
        "xxhash64(passage) hash",
        "length(passage) length",
    )


def _match_quotes(numbered: DataFrame) -> DataFrame:
    """Return the matched ``length`` per quoted block and earlier source message (``original``)."""
    passages = stage(_hash_passages(numbered))
    key = ["thread", "hash"]
    originals = (
        passages.filter("level = 0")
        .groupBy(*key)
        .agg(F.min("number").alias("original"))
    )
    matches = join_aggregates(passages.filter("level > 0"), originals, key).filter(
        "original < number"
    )
    by_block = matches.groupBy("number", "block", "level", "original")
    return by_block.agg(F.sum("length").alias("length"))


def _resolve_quote_links(matches: DataFrame) -> DataFrame:
    """Return the parent (``original``) of each message for which quotes identify one."""
    scores = matches.groupBy("number", "level", "original").agg(
        F.sum("length").alias("length")
    )
    sources = scores.groupBy("number", "level").agg(
        F.max_by("original", F.struct("length", "original")).alias("original")
    )
    # The message quoted at one level is a reply to the message quoted at the next deeper level.
    outer_source = F.lag("original").over(Window.partitionBy("number").orderBy("level"))
    links = sources.withColumn("reply", F.coalesce(outer_source, "number")).filter(
        "original < reply"
    )
    # Taking the earliest link prefers a message's own quotes over those in later messages.
    earliest = F.min_by("original", F.struct("number", "level")).alias("original")
    return links.groupBy("reply").agg(earliest).withColumnRenamed("reply", "number")


def _build_reply_tree(numbered: DataFrame, links: DataFrame) -> DataFrame:
    """Return each message's parent, which is null for the ``first`` message of a thread."""
    roots = numbered.groupBy("thread").agg(F.min("number").alias("first"))
    with_roots = join_aggregates(numbered.select("thread", "number"), roots, ["thread"])
    return with_roots.join(links, "number", "left").selectExpr(
        "number",
        "first",
        "if(number > first, coalesce(original, number - 1), null) as parent",
        "original is not null as is_quote_linked",
    )


def _assign_conversations(tree: DataFrame) -> DataFrame:
    """Find each message's conversation ``head`` and its distance from it by pointer jumping."""
    first_replies = tree.filter("parent is not null").groupBy("parent")
    first_replies = first_replies.agg(F.min("number").alias("number"))
    pointers = (
        tree.select("number")
        .join(first_replies, "number", "left")
        .selectExpr(
            "number",
            "coalesce(parent, number) as head",
            "if(parent is null, 0L, 1L) as position",
            "parent is null as has_arrived",
        )
    )
    while not (pointers := stage(pointers)).filter("not has_arrived").isEmpty():
        next_hops = pointers.toDF("head", "next_head", "further", "arrives")
        advanced = pointers.filter("not has_arrived").join(next_hops, "head")
        advanced = advanced.selectExpr(
            "number", "next_head", "position + further", "arrives"
        )
        pointers = pointers.filter("has_arrived").union(advanced)
    return pointers.drop("has_arrived")
