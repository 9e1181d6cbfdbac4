"""Generate synthetic receipts for demos and load tests.

Values are derived from a hash of the seed and the receipt index, so the output for a given seed
is deterministic regardless of partitioning or task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.operators.drafts import FIRST_RECEIPT_ID


@dataclass(frozen=True)
class DemoChainConfig:
    """Configuration for a synthetic retail chain. Ids start at 1, and ranges are inclusive."""

    stores: int = 20
    customers: int = 100_000
    catalogue: int = 100
    lines: tuple[int, int] = (1, 10)
    quantity: tuple[int, int] = (1, 10)
    unit_price: tuple[float, float] = (1.0, 100.0)
    first_receipt_id: int = FIRST_RECEIPT_ID
    seed: int = 0

    def receipts(self, spark: SparkSession, count: int) -> DataFrame:
        return self.receipts_for(spark.range(count), F.col("id"))

    def stream(self, spark: SparkSession, rows_per_second: int = 10) -> DataFrame:
        rate_stream = (
            spark.readStream.format("rate")
            .option("rowsPerSecond", rows_per_second)
            .load()
        )
        return self.receipts_for(rate_stream, F.col("value"))

    def receipts_for(self, df: DataFrame, receipt_index: Column) -> DataFrame:
        """Generate one receipt per input row, identified by its zero-based ``receipt_index``."""

        def random_int(salt: str, low: int, high: int, *extra_keys: Column) -> Column:
            hash_value = F.xxhash64(
                F.lit(self.seed), F.lit(salt), receipt_index, *extra_keys
            )
            return low + F.pmod(hash_value, high - low + 1)

        def build_line_item(_: Column, line_index: Column) -> Column:
            min_price, max_price = self.unit_price
            unit_price = min_price + random_int(
                "price", 0, 2**52, line_index
            ) / 2**52 * (max_price - min_price)
            quantity = random_int("quantity", *self.quantity, line_index).cast("int")
            return F.struct(
                random_int("item", 1, self.catalogue, line_index).alias("item_id"),
                quantity.alias("quantity"),
                (unit_price * quantity).alias("total_price_paid"),
            )

        line_placeholders = F.array_repeat(
            F.lit(0), random_int("lines", *self.lines).cast("int")
        )
        return df.select(
            random_int("store", 1, self.stores).alias("store_id"),
            random_int("customer", 1, self.customers).alias("customer_id"),
            (receipt_index + self.first_receipt_id).alias("receipt_id"),
            F.transform(line_placeholders, build_line_item).alias("items"),
        )
