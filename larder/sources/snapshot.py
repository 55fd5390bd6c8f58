"""Snapshots of the input tables, stored in one folder as Parquet files or folders named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import DELIVERED_LINES, DOCUMENTS, DUMP_LINES, FACTS
from larder.sources.files import file_stream
from larder.storage import Folder

# Tables that support streaming reads. A file stream needs an explicit schema before the first file arrives.
STREAM_LAYOUTS = {
    "product_dump_lines": DUMP_LINES,
    "store_dump_lines": DUMP_LINES,
    "transaction_lines": DELIVERED_LINES,
    "fact_history": FACTS,
    "report_documents": DOCUMENTS,
}


@dataclass(frozen=True)
class Snapshot:
    """Reader for the input tables in ``folder``. With ``streaming``, each is a stream that reads every file once."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    def table(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if not self.streaming:
            return self.spark.read.parquet(path)
        if Folder(self.spark, path).is_file():
            # A file stream requires a directory or a glob, so use a glob that matches only this file.
            path = f"{self.folder}/{{{name}.parquet}}"
        return file_stream(self.spark).schema(STREAM_LAYOUTS[name].schema).parquet(path)

    @cached_property
    def products(self) -> DataFrame:
        """The product table from the source database."""
        return self.table("source_products")

    @cached_property
    def stores(self) -> DataFrame:
        """The store table from the source database."""
        return self.table("source_stores")

    @cached_property
    def product_dumps(self) -> DataFrame:
        """The raw lines of historical product dumps."""
        return self.table("product_dump_lines")

    @cached_property
    def store_dumps(self) -> DataFrame:
        """The raw lines of historical store dumps."""
        return self.table("store_dump_lines")

    @cached_property
    def deliveries(self) -> DataFrame:
        """The raw lines of the delivered sales files."""
        return self.table("transaction_lines")

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table populated by previous loads."""
        return self.table("fact_history")

    @cached_property
    def documents(self) -> DataFrame:
        """The responses fetched from the report service."""
        return self.table("report_documents")

    @cached_property
    def requests(self) -> DataFrame:
        """The requested job runs."""
        return self.table("run_requests")
