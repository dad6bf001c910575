"""Join a categorical label onto large rows without shuffling them.

Row numbers come in contiguous runs, so the labels of 64 rows can be bit-packed into one or two
64-bit words. These bitmaps can be broadcast for tens of millions of rows. Larger inputs fall back
to a regular join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from roofmatch.storage.scratch import stage_keys

ROW_NO = "row_no"

_WORD_INDEX_SQL = f"shiftright({ROW_NO}, 6) AS word_no"
_BIT_INDEX_SQL = f"int({ROW_NO} & 63)"


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add ``ROW_NO``, which is stable across reads provided the rows are staged or written out."""
    return rows.withColumn(ROW_NO, monotonically_increasing_id())


def join_by_row_number(
    rows: DataFrame, answers: DataFrame, column: str, choices: Sequence[str]
) -> DataFrame:
    """Join ``column`` from ``answers`` on ``ROW_NO``, then drop ``ROW_NO``.

    Each value must be one of ``choices``. Unmatched rows default to the first choice.
    """
    choices_sql = ", ".join(f"'{choice}'" for choice in choices)
    choice_index = f"array_position(array({choices_sql}), {column}) - 1"
    n_bits = (len(choices) - 1).bit_length()
    bits = (
        f"shiftleft(bigint(getbit({choice_index}, {n})), {_BIT_INDEX_SQL})"
        for n in range(n_bits)
    )
    bitmaps = answers.groupBy(expr(_WORD_INDEX_SQL)).agg(
        *(expr(f"bit_or({bit}) AS digit_{n}") for n, bit in enumerate(bits))
    )
    unpacked_index = " + ".join(
        f"getbit(digit_{n}, {_BIT_INDEX_SQL}) * {1 << n}" for n in range(n_bits)
    )
    joined = rows.selectExpr("*", _WORD_INDEX_SQL).join(
        stage_keys(bitmaps), "word_no", "left"
    )
    label = expr(f"elt(1 + coalesce({unpacked_index}, 0), {choices_sql})")
    return joined.withColumn(column, label).drop(ROW_NO, *bitmaps.columns)
