"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.sources.warehouse import written

#: ASCII white space besides the space itself.
OTHER_GAPS = "\t\n\x0b\x0c\r"


def spaced(text: Column) -> Column:
    """A text with a space for every white space character; NULL gives an empty text."""
    text = F.coalesce(text, F.lit(""))
    for gap in OTHER_GAPS:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """The words of a text between white space, in order; none for NULL."""
    return F.array_remove(F.split(spaced(text), " "), "")


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of `folds` parts, dealt by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_name(rows: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `rows` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a text that names each row by its place in the stored files, the same whenever it is read.

    Rows that aren't read straight from Parquet files are stored first.
    """
    place = F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_path")), F.format_string("%012d", "_metadata.row_index"))
    try:
        return rows.select("*", place.alias(name))
    except AnalysisException:
        return written(rows, "numbered-rows").select("*", place.alias(name))
