"""Status lookup tables: small, manually maintained reference data, usually in CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import read_with_schema
from tallyhouse.storage import files

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Lookup:
    name: str
    schema: str

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read ``<name>.csv`` under ``location``, falling back to ``<name>.parquet`` if missing.

        CSV strings are read verbatim, so an empty field is an empty string rather than null.
        The read fails if the header doesn't match the schema or a boolean value is malformed.
        """
        csv_path = f"{location}/{self.name}.csv"
        if not files.exists(spark, csv_path):
            return read_with_schema(
                spark, f"{location}/{self.name}.parquet", self.schema
            )
        reader = spark.read.schema(self.schema).options(**CSV_OPTIONS)
        return reader.csv(
            csv_path, multiLine=True, enforceSchema=False, mode="FAILFAST"
        ).fillna("")


ORDER_STATUS = Lookup(
    "ref_order_status",
    "order_status string, order_status_label string, is_terminal boolean, is_revenue boolean",
)
PAYMENT_STATUS = Lookup(
    "ref_payment_status",
    "payment_status string, payment_status_label string, "
    "is_successful boolean, is_terminal boolean",
)
LOOKUPS = (ORDER_STATUS, PAYMENT_STATUS)
