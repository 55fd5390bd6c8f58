"""Storage paths and table names used by the jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from larder.sinks.tables import create_database
from larder.storage import Folder, scratch_folder


@dataclass(frozen=True)
class Zones:
    """Directories for raw data, cleaned data ready to load, and quarantined data."""

    landing: str
    cleaned: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> Zones:
        return cls(f"{root}/landing", f"{root}/cleaned", f"{root}/quarantine")


@dataclass(frozen=True)
class Warehouse:
    """The standard zones and table names under one root directory and one catalog database."""

    root: str
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str = "larder"
    ) -> Warehouse:
        """Open the warehouse at ``root``, creating its database if it does not exist."""
        # The catalog would resolve a relative path against its own directory, not the working directory.
        root = Folder(spark, root).uri
        create_database(spark, database, f"{root}/tables")
        return cls(root, database)

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, to run a job without touching real tables."""
        return cls.open(
            spark,
            scratch_folder(spark, "sandbox"),
            f"larder_sandbox_{uuid.uuid4().hex}",
        )

    @property
    def zones(self) -> Zones:
        return Zones.under(self.root)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def progress(self, stream_name: str) -> str:
        """Return the directory that holds a stream's checkpoint and progress metadata."""
        return f"{self.root}/progress/{stream_name}"

    @property
    def products(self) -> str:
        return self.table("dim_product_lookup")

    @property
    def stores(self) -> str:
        return self.table("dim_store_lookup")

    @property
    def facts(self) -> str:
        return self.table("fact_transactions")

    @property
    def code_repairs(self) -> str:
        return self.table("product_code_repairs")

    @property
    def mart(self) -> str:
        return self.table("product_transactions")

    @property
    def reports(self) -> str:
        return self.table("daily_reports")
