"""Input tables in a data folder. Each is a Parquet file, Parquet folder or stored table named ``<table>.parquet``."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tractile.functions.geometry import POINT_TYPE, SHAPE_TYPE
from tractile.sources.layer_store import STORE_COLUMNS
from tractile.sources.table import Table, is_table

SCHEMAS = {
    "state_areas": f"gid bigint, statefp string, stusps string, name string, geom {SHAPE_TYPE}",
    "zip_areas": f"gid bigint, zcta5ce20 string, geom {SHAPE_TYPE}",
    "tracts": "gid bigint, statefp string, countyfp string, tractce string, name string",
    "block_groups": (
        "gid bigint, geoid string, statefp string, countyfp string, tractce string, blkgrpce string, "
        f"namelsad string, geom {SHAPE_TYPE}"
    ),
    "council_districts": f"gid bigint, city string, district_no int, geom {SHAPE_TYPE}",
    "housing_census": (
        "statefp string, countyfp string, tract string, block_group int, owner_count bigint, "
        "renter_count bigint, vacant_count bigint, median_rent int, area_label string"
    ),
    "eviction_cases": (
        f"case_id bigint, defendant_address string, defendant_address_point {POINT_TYPE}, filing_date date, "
        "court_county string, plaintiff string, received_at timestamp"
    ),
    "boundary_edits": f"edit_id bigint, geoid string, edit_kind string, geom {SHAPE_TYPE}, edited_at timestamp",
    "boundary_files": "path string, content binary, received_at timestamp",
    "key_files": "path string, layer string, content string",
    "area_panels": f"gid bigint, filing_year int, panel string, block_group_name string, geom {SHAPE_TYPE}",
}

BOUNDARY_LAYERS = ("state_areas", "zip_areas", "block_groups", "council_districts")


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a stored table, or plain Parquet files, without enforcing a declared schema."""
    if is_table(spark, path):
        return Table(spark, path).read()
    return spark.read.option("mergeSchema", True).parquet(path)


@dataclass(frozen=True)
class InputTables:
    """The tables in a data folder, accessed by name: ``InputTables(spark, folder)["block_groups"]``.

    ``elsewhere`` holds per-table path overrides.
    """

    spark: SparkSession
    folder: str
    elsewhere: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return self.elsewhere.get(table) or f"{self.folder.rstrip('/')}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema, filling missing columns with null.

        The explicit schema avoids reading Parquet footers for schema inference.
        """
        if not is_table(self.spark, self.path(table)):
            return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        df = Table(self.spark, self.path(table)).read()
        if {"x", "y"} <= set(df.columns):
            df = df.withColumn(
                "defendant_address_point",
                expr("IF(coalesce(x, y) IS NULL, NULL, struct(x, y))"),
            )
        schema = StructType.fromDDL(SCHEMAS[table])
        df = df.withColumns(
            {name: lit(None) for name in schema.names if name not in df.columns}
        )
        return df.select(
            *(
                df[schema_field.name].cast(schema_field.dataType)
                for schema_field in schema
            )
        )

    def with_all_columns(self, table: str) -> DataFrame:
        """Read a table with all of its source columns, for exports that pass every column through."""
        df = read_table_or_parquet(self.spark, self.path(table))
        return df.drop(*STORE_COLUMNS) if set(STORE_COLUMNS) <= set(df.columns) else df
