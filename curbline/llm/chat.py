"""Format conversations as training examples, one per assistant turn.

Each example contains all earlier turns as context, followed by the reply, which is the only
trainable part. A conversation is formatted once and each example is a prefix of the result. Only
Spark built-in functions are used, and positions are zero-based code point offsets.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm.documents import text_or_empty

# Output size is quadratic in conversation length. Conversations with more examples than this are
# split into blocks that separate tasks expand.
_EXAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``begin``, role, ``separator``, text, ``end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker, so the only markers in the output are those added by the template.
    """

    begin: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = self._markers
        first_chars = {m[:1] for m in markers}
        other_chars = "".join(m[1:] for m in markers)
        is_malformed = any(len(marker) < 2 or "\\" in marker for marker in markers)
        has_prefix_conflict = sum(
            a.startswith(b) for a in markers for b in markers
        ) > len(markers)
        if is_malformed or has_prefix_conflict or first_chars & {*other_chars, "\n"}:
            raise ValueError(
                "Markers need two or more characters and no backslash, must not start one another, "
                "and must start with a character that occurs in no other place of the template"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn."""
        begin, separator, end = map(F.lit, self._markers)
        return F.concat(
            begin, self.escape(role), separator, self.escape(text), end, F.lit("\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with the original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.separator, 1)
            role = F.substring_index(header, self.begin, -1)
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.end + "\n")), "")
        return F.transform(turns, parse_turn)

    def escape(self, text: Column) -> Column:
        marker_patterns = (
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self._markers
        )
        return F.regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.begin, self.separator, self.end


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each example has ``conv_id``, ``n_turns``, the ``formatted`` text, and a loss mask
    (``loss_start``, ``loss_length``) covering exactly the escaped reply. ``complete`` is true for
    the example that contains the whole conversation. With ``keep_unanswered``, a conversation that
    does not end in a reply also gets a complete example, with an empty loss mask.

    Null roles and texts are treated as empty strings. Turns are ordered by ``turn`` (nulls last),
    role and text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. A conversation must fit in one row, since its last example is a row.
    """
    conversations = _format_conversations(turns, template, reply_role, keep_unanswered)
    is_long = F.size("targets") > _EXAMPLES_PER_BLOCK
    # An explicit partition count stops AQE from coalescing the blocks, which are small until expanded.
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _split_into_blocks(conversations.filter(is_long)).repartition(
        num_partitions, "conv_id", "targets"
    )
    unexpanded = conversations.filter(~is_long).unionByName(blocks)
    examples = unexpanded.select("conv_id", F.inline("targets"), "formatted")
    return examples.withColumn("formatted", F.left("formatted", F.col("chars"))).drop(
        "chars"
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    escaped_reply = F.substring(
        "formatted", F.col("loss_start") + 1, F.col("loss_length")
    )
    return template.unescape(escaped_reply)


def digest_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse examples into per-conversation counts and checksums to reconcile with the source.

    ``turns_sha256`` hashes the newline-terminated role and text of the ``n_turns`` turns in the
    complete example. Both columns are null if there is no complete example. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of all trainable text in order, and ``formatted_chars``
    is the total length of all examples.
    """
    turns = F.when(F.col("complete"), template.parse(F.col("formatted")))
    parsed = examples.withColumn("turns", turns)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    replies = F.collect_list(
        F.struct("n_turns", trainable_text(template).alias("text"))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(replies)["text"], "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _format_conversations(
    turns: DataFrame, template: ChatTemplate, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Return each conversation's ``formatted`` text and ``targets`` marking where examples end."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    rendered = template.render(F.col("role"), F.col("text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = turns.withColumns(
        {
            "n_turns": F.row_number().over(turn_window),
            "chars": F.sum(F.length(rendered)).over(cumulative_window).cast("int"),
            "complete": F.lead("role").over(turn_window).isNull(),
        }
    )

    is_reply = F.col("role") == reply_role
    loss_length = F.when(is_reply, F.length(template.escape(F.col("text")))).otherwise(
        0
    )
    loss_start = F.col("chars") - len(template.end + "\n") - loss_length
    target = F.struct(
        "n_turns",
        "complete",
        loss_start.alias("loss_start"),
        loss_length.alias("loss_length"),
        "chars",
    )
    ends_example = is_reply | (F.col("complete") & F.lit(keep_unanswered))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("n_turns", rendered.alias("rendered")))
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(ends_example, target))).alias("targets"),
    )


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Split each conversation's targets into blocks, keeping only the text prefix each needs."""
    block_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_BLOCK))
    targets = F.slice("targets", F.col("first"), _EXAMPLES_PER_BLOCK)
    prefix = F.left("formatted", F.array_max(targets["chars"]))
    blocks = conversations.withColumn("first", F.explode(block_starts))
    return blocks.select("conv_id", prefix.alias("formatted"), targets.alias("targets"))
