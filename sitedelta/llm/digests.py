"""SHA-256 digests of arbitrarily long id lists, used to compare results."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitedelta.llm.batches import map_rows

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_ID_RANGE_BITS = 12


def id_list_digests(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Compute the ``sha256`` of each key's comma-separated integer ids, in ascending order.

    The string is built in parallel, in chunks of at most 4,096 distinct ids. Hashing is sequential,
    so a single task streams all chunks for a key, holding one batch in memory at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key, key_chunks in groupby(chunks, lambda chunk: chunk[:-1]):
            digest = hashlib.sha256()
            for index, chunk in enumerate(key_chunks):
                digest.update(f"{',' if index else ''}{chunk[-1]}".encode())
            yield *key, digest.hexdigest()

    joined_ids = F.array_join(
        F.sort_array(F.collect_list(id_column)).cast("array<string>"), ","
    )
    chunks_df = (
        df.groupBy(*keys, F.shiftright(id_column, _ID_RANGE_BITS).alias("stretch"))
        .agg(joined_ids.alias("listed"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "stretch")
    )
    schema = StructType([*df.select(*keys).schema]).add("sha256", "string")
    return map_rows(chunks_df.select(*keys, "listed"), compute_digests, schema)
