"""Reconstruct the reply order of message threads from their quotes, and strip the quoted text.

A line's *depth* is its number of leading ``>`` markers, and a *passage* is a run of lines at the
same depth. Passages and their lines are hashed ignoring case, whitespace and punctuation, so a
quote still matches after it is rewrapped or trimmed to a few lines. Joining on the hashes finds
each quote's source message. The replies then form a tree, which is ordered depth-first.

Short conversations are ordered within a single row, using only their reply links. Longer ones are
ordered with joins, so no step collects an unbounded number of messages in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_sort,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    get,
    inline,
    lit,
    lower,
    max_by,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from blotter.plans.frames import union_all
from blotter.plans.ordered import running_totals
from blotter.plans.workspace import Store, stored, working_tables

MESSAGES_PER_PART = 256
MAX_COLLECTED_MESSAGES = 256

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"
_ATTRIBUTION_PATTERN = (
    r"(?imd)^.*\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:[ \t]*\n+(?=[ \t]*>)"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


def thread_messages(
    messages: DataFrame, max_collected: int = MAX_COLLECTED_MESSAGES
) -> DataFrame:
    """Deduplicate ``conv_id, turn, role, text`` rows and add their ``position`` in reply order.

    Quoted lines and their "... wrote:" attributions are stripped from ``text``; null becomes empty.
    ``reply_to`` is the parent message's position, and ``linked_by`` records how it was inferred:

    - ``quote``: the earlier message quoted at the lowest depth, with ties broken by the longest
      quoted length and then by the latest message;
    - ``nested_quote``: a later reply contains a quote that this message no longer includes;
    - ``order``: the previous message, as a fallback when no quote matches.

    Both are null for the first message. Replies to the same message are ordered by turn, with nulls
    first and ties broken by hash. All rows with a null ``conv_id`` form one conversation.
    Conversations of up to ``max_collected`` messages are collected into a single row; this
    threshold does not affect the result.
    """
    digest = xxhash64("role", col("role").isNull(), "text").alias("digest")
    message_lines = messages.select(
        struct("conv_id").alias("conversation"),
        struct("turn", digest).alias("message"),
        "role",
        _split_lines(col("text")).alias("lines"),
    )
    key_cols = ["conversation", "message"]
    link_cols = ["reply_to", "linked_by", "quote_depth"]
    with working_tables(messages.sparkSession, "quotations") as store:
        hashed = (
            message_lines.withColumn("lines", transform("lines", _parse_line))
            .select(*key_cols, _hash_passages(col("lines")).alias("passages"))
            .dropDuplicates(key_cols)
        )
        numbered = store(
            _with_row_number(hashed, ["conversation"], "message", "number")
        )
        replies = store(_resolve_parents(numbered, store))
        is_short = col("messages") <= max_collected
        ordered = _order_replies_with_arrays(replies.filter(is_short))
        if not replies.filter(~is_short).isEmpty():
            ordered = ordered.unionByName(
                _order_replies_with_joins(replies.filter(~is_short), store)
            )
        threaded = stored(ordered.select(*key_cols, "position", *link_cols))
    unquoted_text = array_join(
        F.filter("lines", lambda line: ~line.rlike(_QUOTE_PREFIX_PATTERN)), "\n"
    )
    text = btrim(regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), lit("\n"))
    return (
        message_lines.select(*key_cols, "role", text.alias("text"))
        .dropDuplicates(key_cols)
        .join(threaded, key_cols)
        .select(
            "conversation.conv_id",
            "position",
            "message.turn",
            "role",
            "text",
            *link_cols,
        )
    )


def build_transcripts(
    threaded: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate :func:`thread_messages` output into arrays of ``role`` and ``content`` structs.

    Long conversations are split across multiple rows, numbered by ``part``.
    """
    message = struct("role", col("text").alias("content")).alias("message")
    part = floor(col("position") / messages_per_part).alias("part")
    sorted_messages = array_sort(collect_list(struct("position", message)))["message"]
    return threaded.groupBy("conv_id", part).agg(sorted_messages.alias("messages"))


def _split_lines(text: Column) -> Column:
    text = replace(coalesce(text, lit("")), lit("\r\n"), lit("\n"))
    without_attributions = when(
        text.contains(">"), regexp_replace(text, _ATTRIBUTION_PATTERN, "\n")
    )
    return split(without_attributions.otherwise(text), "\n")


def _parse_line(line: Column) -> Column:
    depth = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
    normalized = lower(regexp_replace(line, _NON_ALPHANUMERIC_PATTERN, ""))
    return struct(depth.alias("depth"), normalized.alias("letters"))


def _hash_passages(lines: Column) -> Column:
    """Return the ``depth``, ``hash`` and ``length`` of each non-empty normalized line and passage."""

    def depth_at(index: Column) -> Column:
        line = get(lines, index)
        return when(line.letters != "", line.depth).otherwise(-1)

    def find_boundaries(offset: int) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        return F.filter(
            indices,
            lambda i: (depth_at(i) >= 0) & (depth_at(i) != depth_at(i + offset)),
        )

    def build_passage(first: Column, last: Column) -> Column:
        normalized = array_join(F.slice(lines, first + 1, last - first + 1).letters, "")
        return struct(depth_at(first).alias("depth"), normalized.alias("letters"))

    def hash_segment(segment: Column) -> Column:
        digest = xxhash64(segment.letters)
        length = octet_length(segment.letters)
        return struct(
            segment.depth.alias("depth"), digest.alias("hash"), length.alias("length")
        )

    segments = transform(
        concat(lines, zip_with(find_boundaries(-1), find_boundaries(1), build_passage)),
        hash_segment,
    )
    return F.filter(segments, lambda segment: segment["length"] > 0)


def _with_row_number(
    df: DataFrame, partition_by: list[str], order_by: Column | str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, and the group's row count as ``total_rows``."""
    counted = running_totals(
        df.withColumn("rows", lit(1)), partition_by, [order_by], sums=["rows"]
    )
    return counted.withColumnRenamed("running_rows", output_col).drop("rows")


def _resolve_parents(numbered: DataFrame, store: Store) -> DataFrame:
    """Resolve each message's ``parent`` message number, which is 0 for the first message."""
    message_key = ["conversation", "number"]
    passage_key = ["conversation", "hash"]
    passages = numbered.select(*message_key, inline("passages"))
    passage_sources = (
        passages.filter("depth = 0")
        .groupBy(passage_key)
        .agg(F.min("number").alias("source"))
    )
    # For each message, find the most-quoted source at each depth, outermost first.
    quoted_sources = store(
        passages.filter("depth > 0")
        .distinct()
        .join(store(passage_sources), passage_key)
        .filter("source < number")
        .groupBy(*message_key, "depth", "source")
        .agg(F.sum("length").alias("length"))
        .groupBy(*message_key, "depth")
        .agg(max_by("source", struct("length", "source")).alias("source"))
        .groupBy(message_key)
        .agg(
            array_sort(collect_list(struct("depth", "source")))["source"].alias(
                "sources"
            )
        )
    )
    # A message replies to its outermost source, which replies to the next source, and so on.
    reply_chain = arrays_zip(
        array_prepend("sources", col("number")).alias("child"), "sources"
    )
    links = (
        quoted_sources.select(
            "conversation", posexplode(reply_chain).alias("step", "link")
        )
        .filter("link.sources < link.child")
        .groupBy("conversation", col("link.child").alias("number"))
        .agg(
            F.max(struct((col("step") == 0).alias("is_own"), "link.sources")).alias(
                "link"
            )
        )
    )
    linked_by = when(col("link.is_own"), "quote").when(
        ~col("link.is_own"), "nested_quote"
    )
    return numbered.join(links, message_key, "left").select(
        *message_key,
        "message",
        col("total_rows").alias("messages"),
        coalesce("link.sources", col("number") - 1).alias("parent"),
        linked_by.when(col("number") > 1, "order").alias("linked_by"),
        zeroifnull(array_max("passages.depth")).alias("quote_depth"),
    )


def _order_replies_with_arrays(replies: DataFrame) -> DataFrame:
    """Add ``position`` and ``reply_to`` for short conversations, using a single shuffle.

    Builds an Euler tour of the reply tree, where m marks entering message m and -m marks exiting
    it. Each message is inserted in order, just before its parent's exit marker.
    """

    def insert_reply(tour: Column, reply: Column) -> Column:
        parent_exit = array_position(tour, -reply.parent).cast("int")
        before = F.slice(tour, 1, parent_exit - 1)
        after = F.slice(tour, parent_exit, size(tour))
        return concat(before, array(reply.number, -reply.number), after)

    def get_position(number: Column) -> Column:
        return when(number > 0, array_position("order", number) - 1)

    def with_positions(reply: Column) -> Column:
        position = get_position(reply.number)
        parent_position = get_position(reply.parent)
        return reply.withField("position", position).withField(
            "reply_to", parent_position
        )

    other_cols = (
        name for name in replies.columns if name not in ("conversation", "number")
    )
    tour = aggregate("replies", array(lit(0).cast("long")), insert_reply)
    return (
        replies.groupBy("conversation")
        .agg(sort_array(collect_list(struct("number", *other_cols))).alias("replies"))
        .withColumn("order", F.filter(tour, lambda marker: marker > 0))
        .select("conversation", inline(transform("replies", with_positions)))
    )


def _order_replies_with_joins(replies: DataFrame, store: Store) -> DataFrame:
    """Add ``position`` and ``reply_to`` for conversations of any length."""
    positions = store(_depth_first_positions(replies, store))
    parent_positions = positions.toDF("conversation", "parent", "reply_to")
    ordered = replies.join(positions, ["conversation", "number"])
    return ordered.join(parent_positions, ["conversation", "parent"], "left")


def _depth_first_positions(replies: DataFrame, store: Store) -> DataFrame:
    """Compute each message's ``position`` in a pre-order traversal of the reply tree.

    The reversed Euler tour of the tree is a linked list. Node (m, r) is the visit to message m
    before its r-th reply from the end, or the message itself once all replies have been visited.
    The list is ranked by pointer jumping: in each iteration, every node doubles its pointer's
    distance and sums the messages it skips, until it reaches the first message.
    """

    def make_tour_node(message_col: str, reply_rank: Column) -> Column:
        return struct(
            col(message_col).alias("message"), reply_rank.cast("long").alias("reply")
        )

    tree = replies.select("conversation", "messages", "number", "parent")
    ranked = store(
        _with_row_number(tree, ["conversation", "parent"], desc("number"), "rank")
    )
    reply_counts = ranked.filter("rank = 1").selectExpr(
        "conversation", "parent number", "total_rows n"
    )
    rank = col("rank")
    has_parent = col("parent") > 0
    down_edges = ranked.filter(has_parent).withColumns(
        {
            "at": make_tour_node("parent", rank),
            "reach": make_tour_node("number", lit(1)),
            "number": lit(None),
        }
    )
    up_edges = ranked.join(
        reply_counts, ["conversation", "number"], "left"
    ).withColumns(
        {
            "at": make_tour_node("number", zeroifnull("n") + 1),
            "reach": when(has_parent, make_tour_node("parent", rank + 1)),
        }
    )
    edge_weight = (
        (has_parent & col("number").isNotNull()).cast("long").alias("position")
    )
    node_cols = ["conversation", "messages", "number", "at"]
    tour = store(
        union_all([up_edges, down_edges]).select(*node_cols, "reach", edge_weight)
    )

    finished = []
    max_messages = tour.agg(F.max("messages")).first()[0] or 1
    for step in range((max_messages - 1).bit_length() + 1):
        successors = tour.selectExpr(
            "conversation", "at reach", "reach further", "position more"
        )
        position = (col("position") + zeroifnull("more")).alias("position")
        joined = tour.join(successors, ["conversation", "reach"], "left")
        tour = store(joined.select(*node_cols, col("further").alias("reach"), position))
        is_done = col("messages") <= 2**step
        finished.append(tour.filter(is_done & col("number").isNotNull()))
        tour = tour.filter(~is_done)
    return union_all(finished).select("conversation", "number", "position")
