"""Shop configuration and table loading helpers for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.operators.calls import CallLimits
from sitedelta.operators.navigation import Funnel
from sitedelta.settings import Site
from sitedelta.sources.tables import read_table

SHOP = Site(host="shop.example.com")
HOME_PAGE = "https://shop.example.com/"
SEARCH_PAGE = "https://shop.example.com/search"
CHECKOUT = Funnel(
    "https://shop.example.com/product/",
    "https://shop.example.com/checkout/cart",
    "https://shop.example.com/checkout/done",
)
# The flaky offline provider responds immediately or never, so keep the timeout and backoff short.
OFFLINE_LIMITS = CallLimits(
    open_calls=64, calls_per_second=2000, timeout_sec=0.5, backoff_sec=0.02
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the data directory."""
    return read_table(spark, table_path(data_dir, name))


def log_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the visits and hits tables."""
    return table_path(data_dir, "visits"), table_path(data_dir, "hits")


def load_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the visits and hits tables."""
    return load(spark, data_dir, "visits"), load(spark, data_dir, "hits")
