"""Append-only tables with declared types and required columns."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.loads import LOAD_ID, Load, commit_load
from windrow.operators.conform import conform_to_schema
from windrow.schemas import STRING, optional
from windrow.storage import Location


class Table:
    """A Parquet directory, partitioned by load ID, that any Spark job can read.

    Supports concurrent appends from multiple jobs.
    """

    def __init__(self, spark: SparkSession, address: str, schema: StructType):
        self.spark = spark
        self.address = address
        self.schema = schema
        self._stored_schema = StructType(
            schema.fields + optional(**{LOAD_ID: STRING})
        ).toNullable()
        self.location, actual_schema = self._create_if_absent()
        if actual_schema.simpleString() != self._stored_schema.simpleString():
            raise ValueError(
                f"{address} holds {actual_schema.simpleString()}, not {self._stored_schema.simpleString()}"
            )

    def append(self, df: DataFrame, load: Load) -> None:
        """Append rows atomically. Idempotent per load."""
        if commit_load(conform_to_schema(df, self.schema), self.location, load):
            self._announce(load)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.read_with_loads().drop(LOAD_ID)

    def read_with_loads(self) -> DataFrame:
        """Read the table, including the `load_id` partition column."""
        return self.spark.read.schema(self._stored_schema).parquet(str(self.location))

    def load_ids(self) -> list[str]:
        """List the IDs of the loads that have added rows."""
        return [
            load_dir.name.partition("=")[2]
            for load_dir in self.location.glob(f"{LOAD_ID}=*")
        ]

    def _create_if_absent(self) -> tuple[Location, StructType]:
        location = Location(self.spark, self.address).with_atomic_renames()
        schema_file = location / "_schema.json"
        if not schema_file.exists():
            if location.glob("[^_.]*"):
                raise ValueError(f"{self.address} holds files but is no table")
            schema_file.write_text(self._stored_schema.json())
        return location, StructType.fromJson(json.loads(schema_file.read_text()))

    def _announce(self, load: Load) -> None:
        """No-op: path-based readers find new loads through partition discovery."""


class CatalogTable(Table):
    """A `Table` registered in the session catalog under a name like `database.table`."""

    def read_with_loads(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.address)
        return self.spark.table(self.address)

    def _create_if_absent(self) -> tuple[Location, StructType]:
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({self._stored_schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({LOAD_ID})"
        )
        metadata_json = self._sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON"
        ).first()[0]
        location = Location(
            self.spark, json.loads(metadata_json)["location"]
        ).with_atomic_renames()
        return location, self.spark.table(self.address).schema

    def _announce(self, load: Load) -> None:
        self._sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS PARTITION ({LOAD_ID} = '{load.id}')"
        )

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"table": self.address})


def open_table(spark: SparkSession, address: str, schema: StructType) -> Table:
    """Open or create a table at a path, or in the catalog if `address` has no slash."""
    return (Table if "/" in address else CatalogTable)(spark, address, schema)
