"""Schemas for the source feeds and warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

AMOUNT = DecimalType(38, 2)
SHELF_PRICE = DecimalType(10, 2)

# Partition column of the fact table and the mart: the Wednesday that ends a sales week.
WEEK = "execution_date"

# A listing is a store-product pair. The intended grain of the fact table is one row per listing and week.
STORE_PRODUCT_KEY = ("store_num", "upc")
FACT_KEY = (WEEK, *STORE_PRODUCT_KEY)


@dataclass(frozen=True)
class TableLayout:
    """A table's ordered column definitions, with the partition columns last.

    ``VarcharType(n)`` columns are truncated to ``n`` code points on load. They are stored as plain strings,
    because Spark would reject longer values rather than truncate them.
    """

    types: Mapping[str, DataType]
    partition_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return list(self.types)

    @property
    def data_types(self) -> dict[str, DataType]:
        """Types of the non-partition columns, which are stored in the data files rather than in directory names."""
        return {
            name: data_type
            for name, data_type in self.types.items()
            if name not in self.partition_by
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    name,
                    StringType() if isinstance(data_type, VarcharType) else data_type,
                )
                for name, data_type in self.types.items()
            ]
        )


def text_schema(names: Iterable[str]) -> StructType:
    """Build an all-string schema so that no data is lost before validation."""
    return StructType([StructField(name, StringType()) for name in names])


DUMP_LINES = TableLayout(
    {"line_id": LongType(), "dumped_at": TimestampNTZType(), "line": StringType()}
)

DELIVERED_LINES = TableLayout(
    {
        "file_id": LongType(),
        "line_no": LongType(),
        "arrived_at": TimestampNTZType(),
        "line": StringType(),
    }
)

DOCUMENTS = TableLayout(
    {"fetch_id": LongType(), "fetched_at": TimestampNTZType(), "body": StringType()}
)

PRODUCTS = TableLayout(
    {
        "upc": VarcharType(100),
        "description": VarcharType(300),
        "manufacturer": VarcharType(100),
        "category": VarcharType(100),
        "sub_category": VarcharType(100),
        "product_size": AMOUNT,
    }
)

STORES = TableLayout(
    {
        "store_id": LongType(),
        "store_name": VarcharType(100),
        "address_city_name": VarcharType(300),
        "address_state_prov_code": VarcharType(2),
        "msa_code": VarcharType(100),
        "seg_value_name": VarcharType(100),
        "parking_space_qty": AMOUNT,
        "sales_area_size_num": IntegerType(),
        "avg_weekly_baskets": AMOUNT,
    }
)

FACTS = TableLayout(
    {
        "week_end_date": VarcharType(40),
        "store_num": LongType(),
        "upc": VarcharType(100),
        "units": IntegerType(),
        "visits": IntegerType(),
        "hhs": IntegerType(),
        "spend": AMOUNT,
        "price": AMOUNT,
        "base_price": AMOUNT,
        "feature": IntegerType(),
        "display": IntegerType(),
        "tpr_only": IntegerType(),
        WEEK: DateType(),
    },
    partition_by=(WEEK,),
)

MART = TableLayout(
    {
        "product_description": StringType(),
        "price": SHELF_PRICE,
        "units": IntegerType(),
        "visits": IntegerType(),
        WEEK: DateType(),
    },
    partition_by=(WEEK,),
)
