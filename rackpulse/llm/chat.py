"""Format chat logs as training text, dropping logs that are a prefix of a longer conversation.

Services often log the whole conversation again after every turn. Each turn therefore gets a rolling
hash of the conversation up to that point. A log whose final hash occurs before the end of another
log is an earlier snapshot of it, and is removed with an anti-join before rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.llm.hashing import hash_columns
from rackpulse.llm.tables import read_table
from rackpulse.llm.text import null_to_empty
from rackpulse.operators.running_totals import with_exclusive_prefix_sums
from rackpulse.sources.scratch import materialize

_TURN_KEY = ("log", "place")
_HASH_SEGMENT_BYTES = 7


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: opening, role, separator, text, closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), role, F.lit(self.separator))

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), text, F.lit(self.closing))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    row_chars: int = 1_000_000,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``part``, ``n_turns``, the rendered ``text``, ``trained_spans``
    (half-open character ranges of the trained role's messages, including closing tokens) and
    ``copies``, the number of identical logs. Among identical logs, the smallest id is kept. Each
    conversation is a single row (part 0) unless it exceeds ``row_chars``, in which case it is split
    into parts at turn boundaries.

    Turn numbers are used only for ordering: nulls sort last and ties are broken by content hash.
    Duplicate rows count once. Null text is treated as empty, a null role defaults to the template's
    ``missing_role``, and all turns with a null id form one conversation. Empty input returns an
    empty DataFrame.
    """
    normalized_df = _normalize_turns(turns_df, template)
    prefixes_df = materialize(_with_prefix_hashes(normalized_df), "turn-prefixes")
    overflow_df = prefixes_df.filter(F.col("chars_before") >= row_chars).select(
        *_TURN_KEY, F.expr(f"chars_before DIV {row_chars}").alias("part")
    )
    parts_df = (
        normalized_df.join(
            materialize(overflow_df, "overflowing-turns"), list(_TURN_KEY), "left"
        )
        .withColumn("part", F.zeroifnull("part"))
        .groupBy("log", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )
    deduplicated_parts_df = (
        prefixes_df.select("log", F.expr(f"chars_before DIV {row_chars}").alias("part"))
        .distinct()
        .join(_deduplicate_by_prefix(prefixes_df), "log")
    )
    rendered_turns = F.transform(
        "turns", lambda turn: template.render(turn["role"], turn["text"])
    )
    return parts_df.join(deduplicated_parts_df, ["log", "part"]).select(
        F.col("log.conv_id").alias("conv_id"),
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        _loss_mask_spans(F.col("turns"), template).alias("trained_spans"),
        "copies",
    )


def _normalize_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Fill null roles and text, and wrap ids and turn numbers in structs for null-safe joins."""
    role = F.coalesce("role", F.lit(template.missing_role))
    text = null_to_empty("text")
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.base64(hash_columns(role, text)).alias("content"),
    )
    return turns_df.select(
        F.struct("conv_id").alias("log"),
        sort_key.alias("place"),
        role.alias("role"),
        text.alias("text"),
        F.length(template.render(role, text)).alias("chars"),
    )


def _with_prefix_hashes(normalized_df: DataFrame) -> DataFrame:
    """Compute each turn's ``position``, ``chars_before`` offset and inclusive ``prefix`` hash.

    The rolling hash sums a digest of each turn's position and content in two 56-bit segments.
    Sums can be computed per partition, so a very long log does not have to fit in a single task.
    """
    distinct_df = normalized_df.select(*_TURN_KEY, "chars").distinct()
    increments = {"position": F.lit(1), "chars_before": F.col("chars")}
    indexed_df = with_exclusive_prefix_sums(
        distinct_df, ["place"], increments, within=["log"]
    )
    indexed_df = indexed_df.withColumn(
        "step", hash_columns("position", "place.content")
    )

    def get_hash_segment(index: int) -> Column:
        digits = F.hex(
            F.substring("step", 1 + index * _HASH_SEGMENT_BYTES, _HASH_SEGMENT_BYTES)
        )
        return F.conv(digits, 16, 10).cast("decimal(20,0)")

    segments = {"low": get_hash_segment(0), "high": get_hash_segment(1)}
    cumulative_df = with_exclusive_prefix_sums(
        indexed_df, ["position"], segments, within=["log"]
    )
    prefix_hash = hash_columns(
        "position", *(F.col(name) + seg for name, seg in segments.items())
    )
    return cumulative_df.select(
        *_TURN_KEY, "position", "chars_before", prefix_hash.alias("prefix")
    )


def _deduplicate_by_prefix(df: DataFrame) -> DataFrame:
    final_df = df.groupBy("log").agg(F.max_by("prefix", "position").alias("prefix"))
    non_final_df = (
        df.join(final_df, ["log", "prefix"], "left_anti").select("prefix").distinct()
    )
    distinct_df = final_df.groupBy("prefix").agg(
        F.min("log").alias("log"), F.count("*").alias("copies")
    )
    # Materialize so the optimizer does not push the anti-join below the deduplicating aggregation.
    distinct_df = materialize(distinct_df, "distinct-logs")
    return distinct_df.join(non_final_df, "prefix", "left_anti").select("log", "copies")


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(template.header(turn["role"]))
        end = start + F.length(turn["text"]) + len(template.closing)
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, with_span).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prefix-deduplicated conversations in ChatML, with their loss mask spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
