"""Convert reply trees into formatted conversations, using only DataFrame functions.

Each root-to-leaf path of a tree is one possible conversation. Path lengths and scores are computed
by pointer jumping, which takes log d self-joins for a tree of depth d.
The best paths are then expanded using the same jump tables, and texts are joined only for those paths.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.binding import let
from skilltide.llm.steps import stored
from skilltide.operators.ranking import top_k_per_group

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into linear reply chains for :func:`select_best_paths`.

    Every row is a turn, including duplicates. Ties on ``turn`` are broken by role and text, with nulls last.
    Messages are materialized because their links and texts are read separately and their ids must not be recomputed.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(window).alias("message_id"),
        "role",
        "text",
    )
    parent_id = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return stored(numbered).withColumns({"parent_id": parent_id, "score": F.lit(0.0)})


def select_best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the top ``per_tree`` root-to-leaf paths of each tree as ``(tree_id, rank, score, turns)``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are ignored.
    A path's score is its mean message score, with null and NaN treated as 0. Ties go to the longer path,
    then to the smaller leaf id. ``turns`` lists ``(role, text)`` from the root, with nulls as empty strings.

    A message whose parent is null or missing is a root, and rows with a null tree id form one tree.
    Duplicate message ids within a tree are resolved by keeping the highest score. Messages whose ancestors
    form a cycle have no root and are dropped. Empty input produces an empty result.
    """

    def node_key(id_col: str) -> Column:
        return F.struct(F.col("tree_id").alias("tree"), F.col(id_col).alias("id"))

    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    join_keys = [
        node_key("message_id").alias("node"),
        F.xxhash64(role, text).alias("digest"),
    ]
    parent = F.when(F.col("parent_id").isNotNull(), node_key("parent_id")).alias("jump")
    score = F.coalesce(
        F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("total")
    links = top_k_per_group(
        messages.select(*join_keys, parent, score),
        ["node"],
        [F.desc("total"), "digest", "jump"],
        1,
    )
    links = stored(links.select("node", "digest", "jump", "total"))
    jump_tables = _build_jump_tables(
        links.drop("digest").withColumn("depth", F.lit(1).cast("long"))
    )

    rooted = jump_tables[-1].filter(F.col("jump").isNull())
    leaves = rooted.join(
        links.select(F.col("jump").alias("node")).distinct(), "node", "left_anti"
    )
    leaves = leaves.select(
        F.col("node.tree").alias("tree_id"),
        "node",
        "depth",
        F.expr("total / depth AS score"),
    )
    best_leaves = stored(
        top_k_per_group(
            leaves, ["tree_id"], [F.desc("score"), F.desc("depth"), "node"], per_tree
        )
    )
    path_nodes = _expand_path_nodes(best_leaves, jump_tables).join(
        links.select("node", "digest"), "node"
    )

    path_messages = path_nodes.join(
        messages.select(*join_keys, role, text), ["node", "digest"]
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("depth", "role", "text")))
    turns = F.transform(sorted_turns, lambda turn: turn.dropFields("depth"))
    return path_messages.groupBy("tree_id", "rank", "score").agg(turns.alias("turns"))


def _build_jump_tables(links: DataFrame) -> list[DataFrame]:
    """Build jump tables: table k holds each message's 2^k-th ancestor and that segment's ``depth`` and ``total`` score.

    ``jump`` is null once the segment includes the root. If an iteration resolves no messages, the rest lead to cycles.
    """
    is_pending = F.col("jump").isNotNull()
    jump_tables = [links]
    n_pending = links.filter(is_pending).count()
    prev_n_pending = None
    while n_pending and n_pending != prev_n_pending:
        previous = jump_tables[-1]
        ancestors = previous.select(
            F.col("node").alias("jump"),
            F.struct("jump", "total", "depth").alias("above"),
        )
        extended = previous.filter(is_pending).join(ancestors, "jump", "left")
        sums = {
            name: F.col(name) + F.coalesce(f"above.{name}", F.lit(0))
            for name in ("total", "depth")
        }
        extended = extended.withColumns({"jump": F.col("above.jump"), **sums}).drop(
            "above"
        )
        jump_tables.append(stored(previous.filter(~is_pending).unionByName(extended)))
        n_pending, prev_n_pending = (
            jump_tables[-1].filter(is_pending).count(),
            n_pending,
        )
    return jump_tables


def _expand_path_nodes(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path, with that message's ``node`` and ``depth``.

    Jumps are applied longest first, halving the gaps at each step. A path is added at the longest jump that
    fits within it, so the total row count across all steps is about twice the number of messages on the paths.
    """
    path_nodes = leaves.limit(0)
    path_cols = ["tree_id", "rank", "score"]
    for k in reversed(range(len(jump_tables) - 1)):
        path_nodes = path_nodes.unionByName(
            leaves.filter(F.col("depth").between(2**k + 1, 2 ** (k + 1)))
        )
        jumps = jump_tables[k].filter(F.col("jump").isNotNull()).select("node", "jump")
        ancestor = F.struct(
            F.col("jump").alias("node"), (F.col("depth") - 2**k).alias("depth")
        )
        valid_nodes = F.filter(
            F.array(F.struct("node", "depth"), ancestor),
            lambda message: message.depth > 0,
        )
        path_nodes = path_nodes.join(jumps, "node", "left").select(
            *path_cols, F.inline(valid_nodes)
        )
    return path_nodes.unionByName(leaves.filter(F.col("depth") == 1))


def escape(text: Column) -> Column:
    """Escape control tokens in ``text`` by inserting one more backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def render_conversation(turns: Column | str) -> Column:
    """Render ``(role, text)`` turns as a struct of ``text`` and ``loss_spans`` (code point ranges).

    The spans cover only the assistant's texts. Roles are percent-encoded and texts are escaped,
    so neither can inject a turn and :func:`parse_conversation` can recover both.
    """

    def format_turn(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n"))
        return F.struct(
            header.alias("head"),
            escape(turn.text).alias("body"),
            (turn.role == LOSS_ROLE).alias("counts"),
        )

    def build_conversation(formatted: Column) -> Column:
        def build_loss_spans(ends: Column) -> Column:
            def build_span(turn: Column, end: Column) -> Column:
                end = end - len(TURN_END)
                return F.when(
                    turn.counts,
                    F.struct(
                        (end - F.length(turn.body)).alias("start"), end.alias("end")
                    ),
                )

            return F.array_compact(F.zip_with(formatted, ends, build_span))

        def concat_turns(texts: Column) -> Column:
            ends = _prefix_sums(F.transform(texts, lambda text: F.length(text)))
            return F.struct(
                F.array_join(texts, "").alias("text"),
                build_loss_spans(ends).alias("loss_spans"),
            )

        return let(
            F.transform(
                formatted,
                lambda turn: F.concat(turn["head"], turn.body, F.lit(TURN_END)),
            ),
            concat_turns,
        )

    return let(F.transform(turns, format_turn), build_conversation)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in log n steps, doubling the stride at each step (Hillis-Steele scan)."""

    def scan(initial: Column) -> Column:
        def add_shifted(sums: Column, stride: Column) -> Column:
            return F.transform(
                sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
            )

        n_steps = F.length(F.bin(F.size(initial)))
        strides = F.transform(
            F.sequence(F.lit(0), n_steps - 1), lambda power: F.pow(2, power).cast("int")
        )
        return F.aggregate(strides, initial.cast("array<int>"), add_shifted)

    return let(values, scan)


def parse_conversation(text: Column | str) -> Column:
    """Parse text produced by :func:`render_conversation` back into ``(role, text)`` turns."""

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        body = F.substring(
            segment,
            F.length(role) + 2,
            F.length(segment) - F.length(role) - 1 - len(TURN_END),
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.filter(F.split(text, rf"\Q{TURN_START}\E"), lambda segment: segment != ""),
        parse_turn,
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""

    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf32_bytes, 4 * span.start + 1, 4 * (span["end"] - span.start)
            )
            return unescape(
                F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # Use fixed-width UTF-32; with UTF-8, every span would need a scan from the start of the text.
    return let(F.encode(text, "UTF-32"), concat_spans)


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Render each path from :func:`select_best_paths` as a ``(tree_id, rank, score, text, loss_spans)`` row."""
    paths = select_best_paths(messages, per_tree)
    return paths.select(
        "tree_id", "rank", "score", F.inline(F.array(render_conversation("turns")))
    )
