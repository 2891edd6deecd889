"""Reading tables from plain-text PostgreSQL dumps.

In such a dump every table is a block: a line ``COPY table (columns) FROM stdin;``,
one line per row with tab-separated values, and a closing line ``\\.``. The dump is read
as ordinary lines in parallel. Its blocks are found by a subquery of the same plan, and
every line looks up whether it lies in a block of the wanted table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aqualedger.sources.schemas import SCHEMAS

HEADER = r"^COPY (.+?) \((.*)\) FROM stdin;$"
IDENTIFIER = r'"(?:[^"]|"")*"|[^",. ]+'
END = "\\."
FILE = "_metadata.file_path"

ESCAPES = {"\\b": "\b", "\\f": "\f", "\\n": "\n", "\\r": "\r", "\\t": "\t", "\\v": "\v"}
"""What the dump writes for control characters inside values."""


def dump_lines(spark: SparkSession, path: str, in_parts: bool = False, files: Column | None = None) -> DataFrame:
    """The lines of a dump, or of a folder of dumps, with their ``dump`` and an ascending ``place`` in it.

    Lines keep their order inside a split of a file, and splits have their start.
    With ``in_parts`` all files are parts of one dump, in the order of their paths.
    A condition on ``FILE`` keeps other files from being read.
    """
    file, text = F.col(FILE), spark.read.option("lineSep", "\n").text(path)
    return (text if files is None else text.filter(files)).select(
        "value", (F.lit("") if in_parts else file).alias("dump"),
        F.struct(file.alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line")).alias("place"))


def identifiers(text: Column) -> Column:
    """The names in a list or path of SQL identifiers, without their quotes."""
    return F.transform(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)), lambda name: F.when(
        name.startswith('"'), F.replace(F.regexp_replace(name, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(name))


def dump_blocks(lines: DataFrame) -> DataFrame:
    """Every table's block: dump, first and last place, names of schema and table, and columns in the dump's order.

    Rows of text can look like a block's first line, but never like its end. So a
    block starts at the first such line of the dump or after the end of another block.
    """
    ends = F.col("value") == END
    in_dump = Window.partitionBy("dump").orderBy("place")
    marks = lines.filter(ends | F.col("value").rlike(HEADER)).withColumns({
        "_starts": ~ends & F.coalesce(F.lag(ends).over(in_dump), F.lit(True)),
        "end": F.min(F.when(ends, F.col("place"))).over(in_dump.rowsBetween(1, Window.unboundedFollowing))})
    return marks.filter("_starts").select(
        "dump", F.col("place").alias("start"), "end", identifiers(F.regexp_extract("value", HEADER, 1)).alias("name"),
        identifiers(F.regexp_extract("value", HEADER, 2)).alias("columns"))


def unescaped(value: Column) -> Column:
    """A dumped value as it was stored; ``\\N`` is NULL.

    Splitting at double backslashes first leaves only backslashes that start an escape.
    """
    def plain(part: Column) -> Column:
        for escape, character in ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(character))
        return F.replace(part, F.lit("\\"), F.lit(""))

    parts = F.transform(F.split(value, r"\\\\", -1), plain)
    return F.when(value == "\\N", None).when(value.contains("\\"), F.array_join(parts, "\\")).otherwise(value)


def part_index(spark: SparkSession, path: str) -> list[Row]:
    """Which files hold which table of a dump in parts: a row for each block with its ``name``, ``first`` and ``last`` file.

    It takes one pass over the dump and has as many rows as the dump has tables.
    """
    return dump_blocks(dump_lines(spark, path, in_parts=True)).select(
        "name", F.col("start.file").alias("first"), F.col("end.file").alias("last")).collect()


def lines_for(spark: SparkSession, path: str, name: str, index: list[Row]) -> tuple[DataFrame, DataFrame]:
    """Of a dump in parts, the lines that tell where every table starts and ends, and those with all lines of ``name``.

    Only files in which a table starts or ends need a search for its first and last
    line. They come first in both results, so that their lines have the same places.
    """
    file = F.col(FILE)
    edge = file.isin(sorted({end for block in index for end in (block.first, block.last) if end}))
    inside = [(file > block.first) & (file < block.last if block.last else F.lit(True)) for block in index if block.name[-1] == name]
    edges = dump_lines(spark, path, True, edge)
    return edges, edges.union(dump_lines(spark, path, True, ~edge & reduce(Column.__or__, inside, F.lit(False))))


def read_dump(spark: SparkSession, path: str, name: str, namespace: str = "public", in_parts: bool = False,
              index: list[Row] | None = None) -> DataFrame:
    """The table ``name`` of a dump under its declared schema, whatever the order of the dump's columns.

    Columns that the dump lacks are NULL, and others are left out. A dump without
    the table gives no rows. Values that don't fit their type, and dumps that end inside the table, stop the job.

    A large dump may come in parts, cut between lines (as by ``split -C``). With ``in_parts``
    the files under ``path`` are read as one dump, in the order of their paths. To read several
    tables of a dump in many parts, hand in its :func:`part_index`: files that hold only other tables are then left out.
    """
    edges, lines = [dump_lines(spark, path, in_parts)] * 2 if index is None else lines_for(spark, path, name, index)
    wanted = dump_blocks(edges).filter((F.element_at("name", -1) == name) & ((F.size("name") == 1) | (F.col("name")[0] == namespace)))
    # Where a block has each column of the schema is found once for the block, and not for every value.
    fields = SCHEMAS[name].fields
    at = F.array(*[F.nullif(F.array_position("columns", F.lit(field.name)), F.lit(0)).cast("int") for field in fields])
    blocks = wanted.agg(F.collect_list(F.struct("dump", "start", "end", at.alias("at")))).scalar()
    cut_off = F.raise_error(F.lit(f"The dump ends inside the table {name}")).cast("boolean")
    inside = F.filter(F.col("_blocks"), lambda b: (b["dump"] == F.col("dump")) & (b["start"] < F.col("place")) & F.when(
        b["end"].isNull(), cut_off).otherwise(F.col("place") < b["end"]))
    rows = lines.withColumn("_blocks", blocks).select("value", F.explode(inside).alias("_block")).select(
        F.col("_block.at").alias("_at"), F.split("value", "\t", -1).alias("_values"))
    values = rows.select(*[F.element_at("_values", F.col("_at")[number]).alias(field.name) for number, field in enumerate(fields)])
    return values.select(*[unescaped(F.col(field.name)).cast(field.dataType).alias(field.name) for field in fields])
