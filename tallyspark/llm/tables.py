"""Reading the corpus tables and shaping partition functions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet, compared as Spark compares names."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes``, so very long texts cost little memory."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, text_col: str, make: Callable[[], Callable[[list], list]],
              fields: str) -> DataFrame:
    """Add columns computed in Python from one text column.

    ``make`` runs once per task and gives a function from a list of texts to a list of
    Arrow arrays, one for each field of ``fields`` (a DDL string).  A null text arrives
    as an empty one.  Other columns pass through unchanged, but for those that have the name
    of an added one, which takes their place.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    added = StructType.fromDDL(fields)
    replaced = {f.name.lower() for f in added}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in replaced]
    out = StructType([df.schema.fields[i] for i in kept] + added.fields)
    arrow_added = to_arrow_schema(added)
    position = df.columns.index(text_col)
    names = [f.name for f in out.fields]

    def run(batches):
        compute = make()
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(position).to_pylist()]
            new = [a if isinstance(a, pa.Array) else pa.array(a, type=f.type)
                   for a, f in zip(compute(texts), arrow_added)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *new], names=names)

    return df.mapInArrow(run, out)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
