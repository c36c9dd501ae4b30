"""Reading the corpus tables and running a Python function over whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The white space that separates words in every operator here; Python's ``bytes.split()`` splits at the same bytes.
SPACE = r"[\x20\x09-\x0D]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def n_words(text: Column) -> Column:
    """How many words a text has; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")).cast("bigint")


def fold_of(key: Column, folds: int) -> Column:
    """The fold 0 to ``folds`` - 1 of a row: the CRC-32 of its key as text, modulo ``folds``; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def map_texts(
    docs: DataFrame, make: Callable[[], Callable[[Sequence[str | None]], Iterable[tuple]]], schema: str, text: str = "text"
) -> DataFrame:
    """Replace the column ``text`` by the columns of ``schema``, computed from whole texts.

    ``make`` runs once per task and returns a function from a list of texts (nulls included) to one tuple per text.
    Select the columns that the result shall carry beforehand; rows keep their order.
    """
    kept = [field.name for field in docs.schema if field.name != text]
    added = StructType.fromDDL(schema)
    returned = StructType([field for field in docs.schema if field.name != text] + added.fields)
    step = 256

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [field.type for field in to_arrow_schema(added)]
        compute = make()
        for batch in batches:
            for at in range(0, batch.num_rows, step):  # a few hundred texts at a time, so that long ones fit
                part = batch.slice(at, step)
                columns = zip(*compute(part.column(text).to_pylist()), strict=True)
                new = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *new], returned.fieldNames())

    return docs.mapInArrow(run, returned)


def keep_texts(docs: DataFrame, make: Callable[[], Callable[[Sequence[str | None]], Iterable[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose text passes: ``make`` returns a function from a list of texts to one decision each.

    All columns stay as they are, whatever their names.
    """
    keep = "_keep"
    while keep in docs.columns:
        keep += "_"

    def with_texts():
        decide = make()
        return lambda texts: zip(texts, decide(texts), strict=True)

    return map_texts(docs, with_texts, f"`text` string, `{keep}` boolean").where(keep).select(docs.columns)
