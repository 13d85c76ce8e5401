"""Apply vectorised functions to a DataFrame's text column in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitedelta.llm.arrays import lengths_to_offsets, is_run_start

CHUNK_BYTES = 1 << 20
ID = ("doc_id",)
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_ROWS_PER_BATCH = 256

TextFunction = Callable[[pa.Array], Sequence]


def _sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = texts.cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.view(pa.binary()).tolist()]
        )
    return texts


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield chunks of whole rows with about ``chunk_bytes`` of text, and their sanitized texts."""
    for batch in batches:
        texts = _sanitize_texts(batch["text"])
        byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(is_run_start(byte_offsets // chunk_bytes)),
            len(texts),
        ]
        for start, end in pairwise(boundaries):
            yield batch[start:end], texts[start:end]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with batches of a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With text, each task would hold several 64 MB off-heap
    buffers. The setting persists on the session but does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame,
    make_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``make_rows`` to each partition and emit the rows in small Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = make_rows(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def map_texts(
    docs: DataFrame,
    make_transform: Callable[[], TextFunction],
    columns_ddl: str,
    keep: Sequence[str] = ID,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, followed by the ``columns_ddl`` columns computed from the text.

    ``make_transform`` runs once per task and returns a function that maps a chunk of texts to the
    new columns. A new column replaces a ``keep`` column of the same name. No shuffle is required.
    """
    new_schema = StructType.fromDDL(columns_ddl)
    types = to_arrow_schema(new_schema).types
    passthrough = [name for name in keep if name.lower() not in new_schema.names]
    names = [*passthrough, *new_schema.names]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for chunk, texts in iter_text_chunks(batches, chunk_bytes):
            transform = transform or make_transform()
            new_columns = [
                pa.array(values, dtype)
                for values, dtype in zip(transform(texts), types)
            ]
            yield pa.record_batch(
                [*chunk.select(passthrough).columns, *new_columns], names=names
            )

    schema = StructType([*docs.select(*passthrough).schema, *new_schema])
    return map_batches(
        docs.select(*dict.fromkeys([*passthrough, "text"])), process_partition, schema
    )
