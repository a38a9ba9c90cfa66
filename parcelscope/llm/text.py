"""Column expressions on texts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(word: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does that where a word has no other capitals to
    change; ``translate``, which is slower, handles the rest."""
    lowered = F.lower(word)
    return (
        F.when(F.octet_length(word) == F.length(word), lowered)
        .when(lowered == word, word)
        .otherwise(F.translate(word, UPPER, LOWER))
    )


def count_matches(text: Column, pattern: str) -> Column:
    """How often ``pattern`` matches in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")
