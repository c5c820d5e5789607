"""Input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starhouse.model import CUSTOMERS, DIM_CUSTOMER, PRODUCTS, SALES, STORES, to_ddl

_CUSTOMER_TYPES = dict.fromkeys(CUSTOMERS.columns, "string")
_PRODUCT_TYPES = dict.fromkeys(PRODUCTS.columns, "string")
_SALE_TYPES = {"sale_id": "bigint", **dict.fromkeys(SALES.attributes, "string")}

INPUT_TYPES = {
    "raw_customers": {"row_no": "bigint", **_CUSTOMER_TYPES},
    "raw_products": {"row_no": "bigint", **_PRODUCT_TYPES},
    "raw_stores": {"row_no": "bigint", **STORES.types},
    "raw_sales": {**_SALE_TYPES, "received_at": "timestamp_ntz"},
    "sales_updates": {"update_id": "bigint", **_SALE_TYPES, "is_void": "boolean"},
    "product_updates": {"update_id": "bigint", **_PRODUCT_TYPES, "changed_on": "date"},
    "customer_moves": {
        "move_id": "bigint",
        "customer_id": "string",
        "city": "string",
        "state": "string",
        "moved_on": "date",
    },
    "customer_extract": _CUSTOMER_TYPES,
    "customer_versions": DIM_CUSTOMER.types,
    "landing_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, each stored as a file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(to_ddl(INPUT_TYPES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its Parquet files."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            file_stream(self.spark, files_per_batch)
            .schema(to_ddl(INPUT_TYPES[name]))
            .parquet(glob_pattern)
        )


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a file stream reader. Raise ``maxFileAge``, whose default skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
