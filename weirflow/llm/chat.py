"""Format conversations as training text with a loss mask, using only native Spark expressions.

A conversation is a sequence of messages, and each message groups consecutive turns with the same role::

    <turn>user<body>Hello<sep>Anyone there?</turn>
    <turn>assistant<body>Yes.</turn>

If a role or text contains one of these four markers, it is escaped by inserting a backslash after the ``<``, even if
it is already escaped. This prevents marker injection, leaves all other content unchanged, and round-trips losslessly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.llm.frames import column, text_or_empty

OPEN = "<turn>"
BODY = "<body>"
SEPARATOR = "<sep>"
CLOSE = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:/?turn|body|sep)>)"

# Processing in chunks of these sizes keeps the runtime linear for very long conversations.
_BLOCK_TURNS = 256
_PAGE_CHARS = 2048


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<$1")


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int | None = None,
) -> DataFrame:
    """Return one row per conversation with its id, ``part``, formatted ``text``, ``n_messages`` and ``loss_spans``.

    Spans use zero-based code point offsets and cover the texts of ``loss_roles``, excluding markers. For conversations
    too long for one row, set ``part_turns`` to emit one row per range of that many turn numbers, indexed by ``part``.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are preserved. A null role
    or text is treated as empty, and rows with a null id form one conversation. Other columns are dropped. If the id
    column's name collides with an output column, it is suffixed with an underscore.
    """
    turn_number = column(turn_col)
    turn = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    part = F.floor(turn_number / part_turns) if part_turns else F.lit(0).cast("long")
    collected = (
        turns.select(column(id_col).alias("id"), part.alias("part"), turn.alias("turn"))
        .groupBy("id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    escaped = collected.select(
        "id",
        "part",
        F.transform("turns.role", escape).alias("roles"),
        F.transform("turns.text", escape).alias("texts"),
    )
    merged = escaped.select(
        "id",
        "part",
        _merge_consecutive_turns(F.col("roles"), F.col("texts")).alias("messages"),
    )
    return merged.select(
        F.col("id").alias(
            f"{id_col}_"
            if id_col.lower() in ("part", "text", "n_messages", "loss_spans")
            else id_col
        ),
        "part",
        F.array_join(F.transform("messages", _format_message), "").alias("text"),
        F.size("messages").alias("n_messages"),
        _loss_spans(F.col("messages"), loss_roles).alias("loss_spans"),
    )


def _merge_consecutive_turns(roles: Column, texts: Column) -> Column:
    """Merge consecutive turns with the same role into structs of ``role`` and ``texts``."""
    positions = F.sequence(F.lit(0), F.size(texts))
    boundaries = F.filter(
        positions, lambda i: ~F.get(roles, i - 1).eqNullSafe(F.get(roles, i))
    )
    return F.zip_with(
        F.array_remove(boundaries, F.size(texts)),
        F.array_remove(boundaries, 0),
        lambda start, stop: F.struct(
            F.get(roles, start).alias("role"),
            F.slice(texts, start + 1, stop - start).alias("texts"),
        ),
    )


def _format_message(message: Column) -> Column:
    return F.concat(
        F.lit(OPEN),
        message["role"],
        F.lit(BODY),
        F.array_join(message["texts"], SEPARATOR),
        F.lit(CLOSE),
    )


def _loss_spans(messages: Column, loss_roles: Sequence[str]) -> Column:
    def get_segments(message: Column) -> Column:
        """Return each text's gap from the previous text, its length, and whether it contributes to the loss."""
        prefix_length = len(CLOSE + OPEN + BODY) + F.length(message["role"])
        is_loss_role = unescape(message["role"]).isin(*loss_roles)
        return F.transform(
            message["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, prefix_length)
                .otherwise(len(SEPARATOR))
                .alias("gap"),
                F.length(text).alias("length"),
                is_loss_role.alias("learned"),
            ),
        )

    def build_spans(segments: Column) -> Column:
        # Start at a negative offset because no closing marker precedes the first message.
        ends = _running_totals(
            F.transform(segments, lambda segment: segment["gap"] + segment["length"]),
            -len(CLOSE),
        )
        return F.array_compact(F.zip_with(segments, ends, to_span))

    def to_span(segment: Column, end: Column) -> Column:
        length = segment["length"]
        return F.when(
            segment["learned"],
            F.struct((end - length).alias("start"), length.alias("length")),
        )

    return _evaluate_once(F.flatten(F.transform(messages, get_segments)), build_spans)


def _running_totals(values: Column, initial: int) -> Column:
    """Compute an array's cumulative sum. Each append copies the array, so sums are built in blocks and flattened."""

    def append_total(totals: Column, value: Column) -> Column:
        return F.array_append(totals, F.element_at(totals, -1) + value)

    def accumulate_in_blocks(values: Column) -> Column:
        def append_block(blocks: Column, block_start: Column) -> Column:
            previous_total = F.slice(F.element_at(blocks, -1), -1, 1)
            totals = F.aggregate(
                F.slice(values, block_start, _BLOCK_TURNS), previous_total, append_total
            )
            return F.array_append(blocks, F.slice(totals, 2, _BLOCK_TURNS))

        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_TURNS))
        blocks = F.aggregate(
            block_starts, F.array(F.array(F.lit(initial))), append_block
        )
        return F.slice(F.flatten(blocks), 2, F.size(values))

    return _evaluate_once(values, accumulate_in_blocks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` in each higher-order function that references it."""
    return F.transform(F.array(value), func)[0]


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its turns, as structs of ``role`` and ``text``."""

    def parse_message(message_parts: Column) -> Column:
        role = unescape(F.substr(message_parts[0], F.lit(len(OPEN) + 1)))
        texts = F.split(message_parts[1], SEPARATOR)
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, CLOSE), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, BODY)), parse_message
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by the loss mask.

    Seeking to a character offset scans from the start of the string, so the text is first split into short pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = F.floor(span["start"] / _PAGE_CHARS)
        offset = span["start"] % _PAGE_CHARS
        enclosing_text = F.array_join(
            F.slice(
                pages, first_page + 1, F.ceil((offset + span["length"]) / _PAGE_CHARS)
            ),
            "",
        )
        return unescape(F.substr(enclosing_text, offset + 1, span["length"]))

    text_pages = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return _evaluate_once(
        text_pages,
        lambda pages: F.transform(loss_spans, lambda span: extract_span(pages, span)),
    )
