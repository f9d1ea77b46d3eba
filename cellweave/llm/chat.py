r"""Expand conversations into one training example per assistant turn, with a loss mask covering only that reply.

A turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. In roles and text, backslashes are doubled and ``<|``
is escaped as ``<\|``, so content cannot inject a turn delimiter. Unescaping restores the original.

Each example repeats all turns before its reply, so output size is quadratic in conversation length.
To bound row and task sizes, a very long conversation is split into parts at turn boundaries, and its later examples
span multiple rows, which ``merge_example_parts`` concatenates. A long conversation's turns are also numbered in
chunks (the ``stretch`` column), each in its own task, using offsets computed before any text is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from cellweave.functions.counts import broadcast_if_small
from cellweave.functions.storage import ensure_checkpoint_dir

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Maximum number of examples that share one shuffled copy of an earlier part.
EXAMPLES_PER_TASK = 256
STRETCH_TURNS = 4_096


def _escape(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _join_into_parts(
    formatted_turns: DataFrame, key: str, keep_unanswered: bool, part_chars: int
) -> DataFrame:
    """Number the turns within each ``key`` (a conversation or a chunk of one) and concatenate them into parts.

    Each part has its formatted ``text`` and ``targets``, the turns in that part that end an example.
    """
    turn_window = Window.partitionBy(key).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_turns = formatted_turns.withColumns(
        {
            "n_turns": col("turns_before") + row_number().over(turn_window),
            "end": col("chars_before") + F.sum("size").over(cumulative_window),
            "is_whole": col("is_last_stretch")
            & lead("size").over(turn_window).isNull(),
        }
    )
    start = col("end") - col("size")
    is_reply = col("role") == "assistant"
    reply_chars = when(is_reply, length("text")).otherwise(0)
    target = struct("n_turns", "is_whole", "end", reply_chars.alias("reply_chars"))
    serialized_turn = struct(
        "n_turns", concat("head", "text", lit(TURN_END)).alias("text")
    )
    return (
        numbered_turns.groupBy(
            col(key).alias("key"), "conv_id", floor(start / part_chars).alias("part")
        )
        .agg(
            F.min(start).alias("part_start"),
            F.max("is_whole").alias("is_last_part"),
            array_join(sort_array(collect_list(serialized_turn))["text"], "").alias(
                "text"
            ),
            collect_list(
                when(is_reply | (col("is_whole") & lit(keep_unanswered)), target)
            ).alias("targets"),
        )
        .drop("key", "part")
    )


def expand_prefix_targets(
    turns: DataFrame, keep_unanswered: bool = False, part_chars: int = 1 << 18
) -> DataFrame:
    """Build one example per assistant turn in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An example is keyed by ``conv_id`` and ``n_turns``, the number of turns up to and including its reply. Its
    ``text`` is the concatenation of its rows ordered by ``part_start``, each row's character offset; a new
    part begins about every ``part_chars`` characters. The last row has ``loss_start`` and ``loss_end``, the
    reply's offsets in that row's text (zero-based code points, end exclusive). They are null in earlier rows.
    ``is_whole`` flags the example that contains the entire conversation. ``is_long`` flags all rows of a conversation
    longer than ``part_chars`` characters; when it is false, the row is a complete example.

    Turns after the last reply do not contribute to the loss and are dropped, unless ``keep_unanswered`` adds a final
    example with an empty loss mask for them.

    A null text or role is treated as empty. Rows are ordered by ``turn`` (nulls last), then by role and text;
    duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. A long turn is never
    split or truncated. Other columns are ignored, and empty input produces no examples.
    """
    escaped_role = replace(_escape(col("role")), lit("\n"), lit("\\\n"))
    formatted_turns = (
        turns.select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
        .withColumn("text", _escape(col("text")))
        .withColumn("head", concat(lit(TURN_START), escaped_role, lit("\n")))
        .withColumn("size", length("head") + length("text") + len(TURN_END))
        .withColumn(
            "stretch",
            struct("conv_id", floor(col("turn") / STRETCH_TURNS).alias("number")),
        )
    )

    ensure_checkpoint_dir(turns.sparkSession)
    conversation_window = Window.partitionBy("stretch.conv_id")
    chunk_window = conversation_window.orderBy(asc_nulls_last("stretch.number"))
    chunk_offsets = broadcast_if_small(
        formatted_turns.groupBy("stretch")
        .agg(count("*").alias("turns"), F.sum("size").alias("chars"))
        .select(
            "stretch",
            (F.sum("turns").over(chunk_window) - col("turns")).alias("turns_before"),
            (F.sum("chars").over(chunk_window) - col("chars")).alias("chars_before"),
            lead("turns").over(chunk_window).isNull().alias("is_last_stretch"),
            F.sum("chars").over(conversation_window).alias("all_chars"),
        )
        .filter(col("all_chars") > part_chars)
        .checkpoint()
    )
    long_conv_turns = formatted_turns.join(chunk_offsets, "stretch")
    short_conv_turns = formatted_turns.join(
        chunk_offsets, "stretch", "left_anti"
    ).withColumns(
        {"turns_before": lit(0), "chars_before": lit(0), "is_last_stretch": lit(True)}
    )
    long_conv_parts = _join_into_parts(
        long_conv_turns, "stretch", keep_unanswered, part_chars
    )
    short_conv_parts = _join_into_parts(
        short_conv_turns, "conv_id", keep_unanswered, part_chars
    )
    targets = (
        short_conv_parts.withColumn("is_long", lit(False))
        .unionByName(long_conv_parts.withColumn("is_long", lit(True)))
        .select("conv_id", "is_long", "part_start", "text", inline("targets"))
    )

    prefix_length = (col("end") - col("part_start")).cast("int")
    target_rows = targets.select(
        "conv_id",
        "n_turns",
        "is_whole",
        "is_long",
        "part_start",
        left("text", prefix_length).alias("text"),
        (prefix_length - len(TURN_END) - col("reply_chars")).alias("loss_start"),
        (prefix_length - len(TURN_END)).alias("loss_end"),
    )

    # Only multi-part conversations need context rows. Their examples are distributed across tasks in batches.
    multipart_targets = targets.filter(col("is_long") & (col("part_start") > 0)).select(
        "conv_id",
        "n_turns",
        "is_whole",
        struct("conv_id").alias("conversation"),
        floor(col("n_turns") / EXAMPLES_PER_TASK).alias("batch"),
        col("part_start").alias("context_chars"),
    )
    batches = multipart_targets.groupBy("conversation", "batch").agg(
        F.max("context_chars").alias("needed_chars")
    )
    context_rows = (
        long_conv_parts.filter(~col("is_last_part"))
        .select(struct("conv_id").alias("conversation"), "part_start", "text")
        .join(batches, "conversation")
        .filter(col("part_start") < col("needed_chars"))
        .join(multipart_targets.hint("shuffle_hash"), ["conversation", "batch"])
        .filter(col("part_start") < col("context_chars"))
        .select(
            "conv_id",
            "n_turns",
            "is_whole",
            lit(True).alias("is_long"),
            "part_start",
            "text",
        )
    )
    return target_rows.unionByName(context_rows, allowMissingColumns=True)


def merge_example_parts(examples: DataFrame) -> DataFrame:
    """Return one row per example, with loss offsets relative to its full text. Each example must fit in one row."""
    is_long = col("is_long")
    part_start = col("part_start")
    merged_examples = (
        examples.filter(is_long)
        .groupBy("conv_id", "n_turns", "is_whole")
        .agg(
            array_join(
                sort_array(collect_list(struct(part_start, "text")))["text"], ""
            ).alias("text"),
            *(
                F.max(part_start + col(name)).alias(name)
                for name in ("loss_start", "loss_end")
            ),
        )
    )
    return (
        examples.filter(~is_long).drop(is_long, part_start).unionByName(merged_examples)
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = regexp_extract(turn, r"(?s)^(?:[^\\\n]|\\.)*+", 0)
        body = substring(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    segments = split(text, TURN_START.replace("|", r"\|"))
    return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def extract_trainable_text(
    text: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Return the unescaped text covered by a row's loss mask, or null if the row has no mask."""
    return _unescape(substring(text, loss_start + 1, loss_end - loss_start))
