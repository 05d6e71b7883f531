"""Running a Python function over the texts of a table, one text at a time, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 1000  # results held before they are passed on
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# A-Z become lower case; ASCII characters other than letters and digits become spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[bytes], tuple]],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row per input row: some of its columns and what a function gives for its text's bytes.

    ``make`` is called once per task and returns that function, so tables are built on the
    executors. Texts arrive in UTF-8, nulls as empty bytes; ``text`` may also name a binary column.
    Only the text and the columns in ``keep`` leave the scan, so others, whatever their names,
    play no part. ``fields`` is the schema of the values as DDL.
    """
    kept = [T.StructField(k, docs.schema[k].dataType) for k in keep]
    schema = T.StructType([*kept, *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            values = zip(*(one(t.as_py()) for t in batch.column(len(keep))), strict=True)
            columns = [batch.column(k).cast(arrow[k].type) for k in range(len(keep))]
            columns += [pa.array(v, type=f.type) for v, f in zip(values, list(arrow)[len(keep) :], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    rows = docs.select(*keep, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))
    return rows.mapInArrow(run, schema)
