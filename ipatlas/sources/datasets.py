"""Definitions and schemas of the two datasets that the service loads from a release."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ipatlas.errors import MissingInput
from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.functions.csv_fields import strict_cast

# Lineage columns that identify the source archive and line of a served record.
SOURCE_COLUMNS = ("archive_id", "line_no")


@dataclass(frozen=True)
class Dataset:
    """A source dataset: its raw folder name, archive member pattern, served table and schema."""

    name: str
    member: str
    table: str
    order_column: str
    columns: dict[str, str] = field(hash=False)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def key_among(self, columns: Collection[str]) -> tuple[str, ...]:
        """Return a served table's unique sort key: the order column if present, otherwise the lineage columns."""
        return (self.order_column,) if self.order_column in columns else SOURCE_COLUMNS

    def require_columns(self, available_columns: Collection[str]) -> None:
        missing = [name for name in self.columns if name not in available_columns]
        if missing:
            raise MissingInput(
                f"a file of dataset {self.name!r} lacks the columns {missing}"
            )

    def clean(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select ``keep`` and cast the dataset's columns to its schema, without trimming, filtering or deduplicating.

        Unparseable numbers become null, as do NaN and infinity, which databases cannot store.
        """
        self.require_columns(df.columns)
        typed_df = df.select(
            *keep, *(self._typed(df, name).alias(name) for name in self.columns)
        )
        double_columns = [
            name for name, sql_type in self.columns.items() if sql_type == "double"
        ]
        return typed_df.withColumns(
            {
                name: F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")
                for name in double_columns
            }
        )

    def _typed(self, df: DataFrame, name: str) -> Column:
        if isinstance(df.schema[name].dataType, StringType):
            return strict_cast(name, self.columns[name])
        return F.expr(f"try_cast({name} AS {self.columns[name]})")


# Downstream consumers depend on these folder names, member patterns, table names and columns.
BLOCKS = Dataset(
    name="ipv4",
    member="*Blocks-IPv4.csv",
    table="ipv4_table",
    order_column="block_ord",
    columns={
        "network": "string",
        "geoname_id": "bigint",
        "latitude": "double",
        "longitude": "double",
    },
)
PLACES = Dataset(
    name="data",
    member="*Locations-de.csv",
    table="data_table",
    order_column="loc_ord",
    columns={"geoname_id": "bigint", **dict.fromkeys(NAME_COLUMNS, "string")},
)
DATASETS = (BLOCKS, PLACES)
IPV6_BLOCKS_PATTERN = "*Blocks-IPv6.csv"
ENGLISH_PLACES_PATTERN = "*Locations-en.csv"
