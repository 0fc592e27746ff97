"""Summary text to tokens, and titles to comparable keys, as column expressions.

Tokens are maximal runs of two or more Unicode letters, numbers or underscores of the
lower-cased text; accents stay inside a token while a combining mark (a decomposed
accent) splits it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinedex.functions.numbers import _col

WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
SEARCH_WORD_PATTERN = r"[\p{L}\p{N}]+"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """The default English stop-word list (318 words)."""
    text = resources.files("cinedex.functions").joinpath("english_stop_words.txt").read_text("utf-8")
    return tuple(w.strip() for w in text.splitlines() if w.strip() and not w.startswith("#"))


def tokenize(c: Column | str, stop_words: Iterable[str] | None = None,
             pattern: str = WORD_PATTERN) -> Column:
    """Lower-cased word tokens in text order, stop words removed, duplicates kept.

    ``stop_words=None`` uses :func:`english_stop_words`; pass ``()`` to keep every
    token.  A null text gives an empty array.
    """
    words = list(english_stop_words() if stop_words is None else stop_words)
    tokens = F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0),
                        F.array().cast("array<string>"))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Canonically composed Unicode form (NFC): a letter and its combining accent become one character."""
    texts = texts.dictionary_encode()  # each distinct text is composed once a batch
    return pa.array([unicodedata.normalize("NFC", t) for t in texts.dictionary.to_pylist()], pa.string()).take(texts.indices)


def title_key(c: Column | str) -> Column:
    """What all spellings of a title have in common: lower case, composed, single spaces, none at the ends.

    White space is what Unicode counts as such.  Accents and punctuation stay.
    """
    return F.regexp_replace(F.regexp_replace(composed(F.lower(_col(c))), r"(?U)\s+", " "), "^ | $", "")
