"""Genre labels: dictionary remapping, list splitting and multi-hot flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinedex.functions.numbers import _col

# Review-site genre labels (French) mapped to the streaming service's labels.
# Both spellings of science fiction and police drama are mapped.
GENRE_RENAMES: dict[str, str] = {
    "Science fiction": "Sci-Fi",
    "Science Fiction": "Sci-Fi",
    "Comédie": "Comedy",
    "Drame": "Drama",
    "Comédie dramatique": "Drama",
    "Police": "Crime",
    "Policier": "Crime",
    "Epouvante-horreur": "Horror",
    "Historique": "Documentary",
}

# The genre flags of the feature table, one 0/1 column each.
GENRE_FLAGS: tuple[str, ...] = (
    "Action", "Adventure", "Animation", "Biopic", "Comedy", "Crime", "Documentary",
    "Drama", "Horror", "Famille", "Guerre", "Musical", "Romance", "Sci-Fi", "Thriller",
    "Western",
)

LIST_SEPARATOR = ", "


def remap_values(c: Column | str, mapping: Mapping[str, str] = GENRE_RENAMES) -> Column:
    """Whole-value lookup: a value equal to a key becomes its mapped value.

    Lookups do not chain and a key inside a longer value does not match.  Nulls and
    unmapped values are unchanged.
    """
    c = _col(c)
    if not mapping:
        return c
    out = None
    for key, value in mapping.items():
        out = (F.when(c == F.lit(key), F.lit(value)) if out is None
               else out.when(c == F.lit(key), F.lit(value)))
    return out.otherwise(c)


def split_list(c: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Split at every exact occurrence of ``separator``, keeping empty pieces."""
    import re
    return F.split(_col(c), re.escape(separator), -1)


def regex_replace(c: Column | str, pattern: str = r",\s*", replacement: str = ", ") -> Column:
    """Replace every non-overlapping match of ``pattern``; null stays null."""
    return F.regexp_replace(_col(c), pattern, replacement)


def multi_hot(labels_array: Column | str, labels: Sequence[str] = GENRE_FLAGS) -> list[Column]:
    """One int 0/1 column per label: 1 when the array holds the label exactly."""
    arr = _col(labels_array)
    return [F.coalesce(F.array_contains(arr, F.lit(lab)), F.lit(False)).cast("int").alias(lab)
            for lab in labels]
