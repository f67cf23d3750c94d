"""Format conversations into training windows under a token budget.

Long conversations are cut between turns. Every window starts with the system
turn and a little history from the window before, so that each answer keeps
its context; only text that no earlier window trained on is under the loss
mask. Everything is DataFrame functions on one shuffle by conversation.

The template writes a turn as ``<turn>role``, a newline, the text and
``</turn>`` with a newline. A backslash inside a text is doubled and one is put
into strings that look like the marks, so any text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256
MARK_TOKENS = 4  # what the marks and the role of a turn add
OPEN, CLOSE = "<turn>", "</turn>\n"


def token_estimate(text: Column) -> Column:
    """Words, numbers and punctuation marks in ``text``."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]"))


def escaped(text: Column) -> Column:
    """``text`` without anything that could be taken for a mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<turn>"), F.lit("<\\turn>")), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_windows(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Formatted windows of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (rising, with gaps), text, repeated (how many
    leading turns an earlier window already held) and loss, an array of (start,
    length) code-point ranges of ``text`` that hold assistant texts seen for
    the first time.

    Running sums of turn tokens decide where to cut: a window takes the turns
    that begin in its stride, half of what the budget leaves beside system turn
    and history. It stays within the budget unless a single turn is longer than
    the stride; such a turn is kept whole. Null roles and texts count as empty,
    turns with equal numbers are ordered by role and text, and repeated rows
    are turns of their own.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head = F.replace(escaped(role), F.lit("\n"), F.lit("\\\n"))
    marked = (turns.select("conv_id", "turn", "role", "text")
              .withColumn("_at", F.row_number().over(by_turn))
              .withColumn("_opening", F.concat(F.lit(OPEN), head, F.lit("\n")))
              .withColumn("_body", escaped(text))
              .withColumn("_tokens", token_estimate(text) + MARK_TOKENS)
              .withColumn("_is_system", (F.col("_at") == 1) & (role == "system"))
              .withColumn("_piece", F.concat("_opening", "_body", F.lit(CLOSE))))
    spans = (marked
             .withColumn("_system", F.first(F.when(F.col("_is_system"), F.col("_piece"))).over(so_far))
             .withColumn("_system_tokens", F.first(F.when(F.col("_is_system"), F.col("_tokens")).otherwise(0)).over(so_far))
             .withColumn("_start", F.sum("_tokens").over(so_far) - F.col("_tokens") - F.col("_system_tokens"))
             .withColumn("_stride", F.greatest(F.lit(1), F.expr(f"({budget - history} - _system_tokens) div 2")))
             .withColumn("_own", F.when(F.col("_is_system"), F.lit(0)).otherwise(F.expr("_start div _stride"))))
    # A window's first turn tells the turns up to `history` tokens before it that they are repeated there.
    opens = F.when(~F.col("_is_system") & (F.col("_own") > F.coalesce(F.lag("_own").over(by_turn), F.lit(0))), F.col("_own"))
    ahead = Window.partitionBy("conv_id").orderBy("_start").rangeBetween(1, history)
    placed = (spans.withColumn("_opens", opens)
              .withColumn("_again", F.when(F.col("_is_system"), F.array().cast("array<bigint>"))
                          .otherwise(F.collect_list("_opens").over(ahead)))
              .withColumn("window", F.explode(F.concat(F.array("_own"), "_again")))
              .withColumn("_new", F.col("window") == F.col("_own"))
              .withColumn("_system", F.when(F.col("window") > 0, F.coalesce("_system", F.lit(""))).otherwise("")))
    earlier = (Window.partitionBy("conv_id", "window").orderBy("_at")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    begin = (F.length("_system") + F.sum(F.length("_piece")).over(earlier) - F.length("_piece") + F.length("_opening") + 1)
    target = F.col("_new") & (role == "assistant") & (F.length("_body") > 0)
    return (placed.withColumn("_loss", F.when(target, F.struct(begin.alias("start"), F.length("_body").alias("length"))))
            .groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list(F.struct("_at", "_piece"))).alias("_pieces"),
                 F.min("_system").alias("_system"),
                 (F.sum(F.when(F.col("_new"), 0).otherwise(1)) + F.max(F.when(F.col("_system") != "", 1).otherwise(0))).alias("repeated"),
                 F.sort_array(F.collect_list("_loss")).alias("loss"))
            .select("conv_id", "window", F.concat("_system", F.array_join("_pieces._piece", "")).alias("text"), "repeated", "loss"))


def window_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``: role and text of the turns each one holds for the first time."""
    found = F.regexp_extract_all("text", F.lit(r"(?s)<turn>(.*?)</turn>\n"), F.lit(1))
    fresh = F.slice(found, F.col("repeated").cast("int") + 1, F.greatest(F.size(found), F.lit(1)))
    role = r"(?s)^((?:[^\\\n]++|\\.)*+)\n.*$"
    return windows.withColumn("turns", F.transform(fresh, lambda turn: F.struct(
        unescaped(F.regexp_extract(turn, role, 1)).alias("role"),
        unescaped(F.substr(turn, F.length(F.regexp_extract(turn, role, 1)) + 2)).alias("text"))))


def loss_text(windows: DataFrame) -> Column:
    """All text under the loss mask of a window, as it was before formatting."""
    return F.array_join(F.transform("loss", lambda span: unescaped(F.substr(F.col("text"), span.start, span.length))), "")
