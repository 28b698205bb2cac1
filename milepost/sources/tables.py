"""Loading the metadata tables with their declared schemas.

Tables live one Parquet file (or folder) per table under a base directory,
``<base>/<name>.parquet``.  Reading with an explicit schema keeps column
pruning and filter pushdown working and makes a file with the wrong types
fail instead of silently producing other types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the file's own schema with the declared one (footer read only)."""
    declared = SCHEMAS[name]
    stored = spark.read.parquet(path).schema
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema; ``verify`` checks the footer first."""
    path = table_path(base_dir, name)
    if verify:
        check_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class MetadataTables:
    """The seven relational tables that feed every history and roster job."""

    vds_id_all: DataFrame
    vds_versioned: DataFrame
    vds_points_4326: DataFrame
    vds_vdstype: DataFrame
    vds_district: DataFrame
    vds_freeway: DataFrame
    geom_points_4326: DataFrame

    def replace(self, **changes: DataFrame) -> "MetadataTables":
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(changes)
        return MetadataTables(**values)


def load_tables(spark: SparkSession, base_dir: str, verify: bool = False) -> MetadataTables:
    """Read the seven metadata tables from ``base_dir``."""
    return MetadataTables(**{
        name: read_table(spark, base_dir, name, verify=verify)
        for name in MetadataTables.__dataclass_fields__
    })


def read_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the exported document store as ``(doc_id, body)`` text, no schema inferred."""
    return read_table(spark, base_dir, "tracking_docs")
