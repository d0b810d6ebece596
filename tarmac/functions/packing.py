"""Several columns as one text, so that wide rows of short texts take little memory as keys.

Spark keeps 16 bytes or more for every text of a key; a packed line keeps its
letters and one more byte per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Between columns; and before a letter that stands for either character, or alone for null.
BREAK, _ESCAPE = "\x1f", "\x1e"
_LETTERS = ((_ESCAPE, _ESCAPE + "e"), (BREAK, _ESCAPE + "b"))


def packed_text(cols: Sequence[str]) -> Column:
    """One text for the columns: equal for two rows exactly if all columns are, null equal to null."""
    def escaped(col: str) -> Column:
        text = F.col(col).cast("string")
        for plain, written in _LETTERS:
            text = F.replace(text, F.lit(plain), F.lit(written))
        return F.coalesce(text, F.lit(_ESCAPE))

    return F.concat_ws(BREAK, *map(escaped, cols))


def unpacked_text(packed: str, place: int) -> Column:
    """The column at ``place`` (from 0) of a ``packed_text``."""
    text = F.substring_index(F.substring_index(packed, BREAK, place + 1), BREAK, -1)
    plain_text = text
    for plain, written in reversed(_LETTERS):
        plain_text = F.replace(plain_text, F.lit(written), F.lit(plain))
    return F.when(text != _ESCAPE, plain_text)
