"""Column-level helpers: text patterns, tag values, outcome labels, formats."""

from gambit.functions.format import format_decimal, format_percent, round_half_up, pack_fields, unpack_fields
from gambit.functions.outcomes import (
    FINISHED_RESULTS,
    JOB_RESULTS,
    encode_outcome,
    is_unlettered_result,
    label_outcome,
    player_key,
    side_outcome,
)
from gambit.functions.text import (
    WORD_PATTERN,
    DELIMITED_PIECE_PATTERN,
    digits_to_int,
    java_trim,
    tag_value,
    word_array,
    delimited_pieces,
)

__all__ = [
    "format_decimal", "format_percent", "round_half_up", "pack_fields", "unpack_fields",
    "FINISHED_RESULTS", "JOB_RESULTS", "encode_outcome", "is_unlettered_result", "label_outcome",
    "player_key", "side_outcome", "WORD_PATTERN", "DELIMITED_PIECE_PATTERN", "digits_to_int",
    "java_trim", "tag_value", "word_array", "delimited_pieces",
]
