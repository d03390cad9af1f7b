"""Raw tables delivered as lines of CSV files, with malformed lines set apart.

A table of lines holds many files of several tables: ``line_id``, ``table_name``, ``file_name``,
``arrived_at`` and the text ``line``.  A line that equals its table's header is no data.  Every other
line is one record; it is good if it has the declared number of cells and each cell fits the declared
type, so a malformed number never turns into a null that a later step would fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.schemas import HOLIDAY_EVENTS, RAW_SCHEMAS, ROW_ORDER

_QUOTED = r'"[^"]*(?:""[^"]*)*"'
# A comma and the cell behind it: quoted as a whole, or anything up to the next comma.
_CELL = rf",({_QUOTED}(?=,|\z)|[^,]*)"
# What the text of a cell looks like, by declared type; any text is fit for a string.
_FIT = {
    T.LongType(): r"\A-?[0-9]+\z",
    T.DoubleType(): r"\A-?[0-9]+(\.[0-9]+)?\z",
    T.BooleanType(): r"\A(True|False)\z",
}


def split_cells(line: Column) -> Column:
    """The cells of a CSV line as texts, without their quotes; an empty cell is null."""
    def text(cell: Column) -> Column:
        inner = F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(cell.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(cell), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL)), text)


def _fits(cells: Column, schema: T.StructType) -> Column:
    """Whether the cells are as many as the columns and each is null or fit for its column's type."""
    fit = F.size(cells) == len(schema)
    for i, field in enumerate(schema):
        if field.dataType in _FIT:
            cell = F.get(cells, F.lit(i))
            readable = cell.rlike(_FIT[field.dataType]) & cell.try_cast(field.dataType).isNotNull()
            fit = fit & (cell.isNull() | readable)
    return fit


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` without headers, with their ``cells`` and whether they are ``good`` records of their table.

    Lines of a table that is not declared are never good.
    """
    header, good = F.lit(False), F.lit(False)
    for name, schema in RAW_SCHEMAS.items():
        own = F.col("table_name") == name
        header = header | (own & (F.col("line") == ",".join(schema.names)))
        good = F.when(own, _fits(F.col("cells"), schema)).otherwise(good)
    return lines.withColumn("is_header", header).withColumn("cells", split_cells(F.col("line"))).withColumn("good", good)


def export_table(lines: DataFrame, name: str, also: list[str] = ()) -> DataFrame:
    """The good records of one table with its declared columns; dates stay text.

    Where the order of rows carries meaning, the number of the line gives it.  ``also`` names columns of
    ``lines`` to keep, such as the time of arrival.
    """
    schema = RAW_SCHEMAS[name]
    found = parsed_lines(lines.where(F.col("table_name") == name)).where("good AND NOT is_header")
    columns = [F.get("cells", F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
    if name == HOLIDAY_EVENTS:  # read in the order of their lines
        columns.append(F.struct("line_id").alias(ROW_ORDER))
    return found.select(*columns, *also)


def export_catalog(lines: DataFrame) -> dict[str, DataFrame]:
    """The five raw tables under their names, made of the good records of all their files."""
    return {name: export_table(lines, name) for name in RAW_SCHEMAS}


def bad_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines with their numbers and files, as delivered."""
    bad = parsed_lines(lines).where("NOT good AND NOT is_header")
    return bad.select("table_name", "file_name", "line_id", "line")


def export_sizes(lines: DataFrame) -> DataFrame:
    """Per table: files, declared columns, good rows (repeats included) and malformed rows."""
    data = ~F.col("is_header")
    files = parsed_lines(lines).groupBy("table_name", "file_name").agg(
        F.count_if(data & F.col("good")).alias("good"), F.count_if(data & ~F.col("good")).alias("bad")
    )
    columns = F.create_map(*[F.lit(v) for name, s in RAW_SCHEMAS.items() for v in (name, len(s))])
    return files.groupBy("table_name").agg(
        F.count("file_name").alias("n_files"), F.sum("good").alias("n_rows"), F.sum("bad").alias("n_bad_rows")
    ).select("table_name", "n_files", F.try_element_at(columns, "table_name").cast("long").alias("n_columns"), "n_rows", "n_bad_rows")
