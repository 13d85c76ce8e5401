"""Join keys and hashing helpers for joining results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def hash128(*columns: str) -> Column:
    """Return two 64-bit hashes of the columns, making collisions negligible at corpus scale."""
    return F.struct(*(F.xxhash64(F.lit(salt), *columns).alias(salt) for salt in "ab"))


def checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum of the rows, including duplicates."""
    hashes = F.xxhash64(*df.columns).cast("decimal(28,0)")
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(hashes)).first())


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid column name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))
