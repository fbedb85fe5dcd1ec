"""Routing of staged objects to containers, datasets, tables and locations.

A staged object lives at ``<container>/.../<dataset>/<file_name>``. The first
folder segment is the container and the last is the dataset; the table is the
file name without its last extension, inner dots becoming underscores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segments(prefix: Column) -> Column:
    return F.split(prefix, "/", -1)


def container_of(prefix: Column) -> Column:
    return F.element_at(segments(prefix), 1)


def dataset_of(prefix: Column) -> Column:
    """Last '/'-segment of the prefix; empty when the prefix ends with '/'."""
    return F.element_at(segments(prefix), -1)


def table_of(file_name: Column) -> Column:
    """File name without its last '.'-part, inner dots joined by '_'."""
    parts = F.split(file_name, r"\.", -1)
    return F.array_join(F.slice(parts, 1, F.size(parts) - 1), "_")


def read_path(container: Column, dataset: Column, file_name: Column) -> Column:
    return F.concat_ws("/", container, F.lit("staging"), dataset, file_name)


def lake_location(container: Column, dataset: Column, table: Column) -> Column:
    return F.concat(F.lit("/"), container, F.lit("/output/delta/"), dataset, F.lit("/"), table)


def normalised_location(location: Column) -> Column:
    """Location compared ignoring case and one trailing '/'."""
    return F.lower(F.regexp_replace(location, "/$", ""))


def route_columns(prefix: Column, file_name: Column) -> list[Column]:
    """container, dataset, table_name, read_path, location and valid as written
    (case kept)."""
    container = container_of(prefix)
    dataset = dataset_of(prefix)
    table = table_of(file_name)
    return [
        container.alias("container"),
        dataset.alias("dataset"),
        table.alias("table_name"),
        read_path(container, dataset, file_name).alias("read_path"),
        lake_location(container, dataset, table).alias("location"),
        ((dataset != "") & (table != "")).alias("valid"),
    ]
