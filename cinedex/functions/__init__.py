"""Column expressions: rating and duration parsing, label maps, tokens, time zones."""

from cinedex.functions.labels import (GENRE_FLAGS, GENRE_RENAMES, multi_hot, regex_replace,
                                      remap_values, split_list)
from cinedex.functions.numbers import (blend_ratings, parse_decimal, rescale_rating,
                                       sentinel_to_null, strip_spaces)
from cinedex.functions.text import english_stop_words, title_key, tokenize
from cinedex.functions.timestamps import timestamps_to_utc

__all__ = [
    "GENRE_FLAGS", "GENRE_RENAMES", "blend_ratings", "english_stop_words",
    "multi_hot", "parse_decimal", "regex_replace", "remap_values",
    "rescale_rating", "sentinel_to_null", "split_list", "strip_spaces",
    "timestamps_to_utc", "title_key", "tokenize",
]
