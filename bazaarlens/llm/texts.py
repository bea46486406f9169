"""Running array code over the text column of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bazaarlens.llm.hashing import chunks
from bazaarlens.session import ship_package


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns of these names, upper and lower case alike."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, text: str, results: str,
                compute: Callable[[list[bytes | None], pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Add columns computed from runs of a few megabytes of texts, without a shuffle.

    ``compute`` gets the texts as UTF-8 bytes and the rows they come from, and
    returns a value per row for each column of ``results``.  A column of
    ``df`` that has the name of a result is replaced.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(results)
    names = [c for c in df.columns if c.lower() not in {f.name.lower() for f in added}]
    fields = StructType([df.schema[c] for c in names] + added.fields)
    schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = (b.set_column(b.schema.get_field_index(text), text, b.column(text).cast(pa.binary())) for b in batches)
        for rows, texts in chunks(plain, text):
            found = compute(texts, rows)
            columns = [rows.column(c).cast(schema.field(c).type) for c in names]
            columns += [pa.array(found[f.name], schema.field(f.name).type) for f in added]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return df.mapInArrow(run, fields)
