"""SQL row dumps: one ``INSERT INTO t (cols) VALUES (...);`` statement per line.

Dump files are read as text rows ``(line_id, dump_file, line_no, line)``.
Each line is checked and split with regular expressions on the executors,
values are mapped to columns by name and cast to the declared types, and
lines that are not one well-formed single-row INSERT are quarantined with a
reason instead of stopping the load. Nothing is collected on the driver.

Value rules: a quoted string uses ``''`` for a quote and may hold commas;
``NULL`` is NULL; numbers are taken as written. A timestamp's trailing ``Z``
is ignored, keeping the wall-clock value. A text column given an unquoted
number (an EAN, say) keeps its digits without leading zeros, as a number
stored into text does.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.schemas import TableSchema
from martwright.workspace import fresh_location, stored

log = logging.getLogger(__name__)

# One value token. Quoted strings use an unrolled loop with possessive
# quantifiers so that long texts never backtrack.
VALUE_TOKEN = r"'[^']*+(?:''[^']*+)*+'|NULL|-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"

# Statement head: table name (1), column list (2) and the text between
# "VALUES (" and the final ");" (3). Quoted text may hold line breaks.
STATEMENT_HEAD = r"(?s)^INSERT INTO (\w+)\s*\(\s*([^()]*?)\s*\)\s*VALUES\s*\((.*)\);$"
COLUMN_LIST = r"^\w+(?:\s*,\s*\w+)*$"
# Exactly one value tuple: values separated by commas, nothing else.
VALUE_TUPLE = rf"^\s*(?:{VALUE_TOKEN})(?:\s*,\s*(?:{VALUE_TOKEN}))*\s*$"


def split_statements(lines: DataFrame) -> DataFrame:
    """Split every line into table name, column names and raw value tokens.

    Adds ``table_name``, ``columns`` (array), ``tokens`` (array) and
    ``well_formed``: true for one INSERT with a column list and exactly one
    value tuple whose size matches the column list, quotes closed, ending in
    ``);``.
    """
    line = F.col("line")
    head = lines.withColumns(
        {
            "__table": F.regexp_extract(line, STATEMENT_HEAD, 1),
            "__cols": F.regexp_extract(line, STATEMENT_HEAD, 2),
            "__body": F.regexp_extract(line, STATEMENT_HEAD, 3),
        }
    )
    matches = (F.col("__table") != "") & F.col("__cols").rlike(COLUMN_LIST) & F.col("__body").rlike(VALUE_TUPLE)
    checked = head.withColumn("__ok", matches)
    columns = F.transform(F.split(F.col("__cols"), ","), lambda c: F.lower(F.trim(c)))
    tokens = F.regexp_extract_all(F.col("__body"), F.lit(VALUE_TOKEN), 0)
    split = checked.withColumns(
        {
            "table_name": F.when(F.col("__ok"), F.col("__table")),
            "columns": F.when(F.col("__ok"), columns),
            "tokens": F.when(F.col("__ok"), tokens),
        }
    )
    return split.withColumn(
        "well_formed", F.coalesce(F.col("__ok") & (F.size("columns") == F.size("tokens")), F.lit(False))
    ).drop("__table", "__cols", "__body", "__ok")


def bad_dump_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one well-formed single-row INSERT into products or reviews.

    Comment and blank lines are included; repeated good statements are good.
    Output ``(line_id, dump_file, line_no)``.
    """
    split = split_statements(lines)
    good = F.col("well_formed") & F.col("table_name").isin("products", "reviews")
    return split.filter(~good).select("line_id", "dump_file", "line_no")


def _raw_value(name: str) -> Column:
    index = F.array_position(F.col("columns"), name)
    return F.when(F.col("well_formed") & (index > 0), F.try_element_at(F.col("tokens"), index.cast("int")))


def _decode(raw: Column, dtype: T.DataType) -> Column:
    """Typed value of one raw token; NULL for the NULL token or an omitted column."""
    quoted = raw.startswith("'")
    text = F.when(quoted, F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit("''"), F.lit("'")))
    text = text.when(raw != "NULL", raw)
    if isinstance(dtype, T.StringType):
        return F.when(quoted, text).when(raw != "NULL", F.regexp_replace(raw, r"^(-?)0+(?=\d)", "$1"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.regexp_replace(text, r"Z$", "").try_cast("timestamp_ntz")
    return text.try_cast(dtype)


@dataclass
class DumpLoad:
    """Result of loading one table's dump.

    ``rows``: typed rows, one per distinct id, from the earliest good line.
    ``quarantine``: ``(line_id, dump_file, line_no, reason)`` of lines that
    were not loaded because they are malformed, hold a bad value or have no id.
    ``rejected_ids``: ``(line_id, line_no, id, kept_line_no)`` of good lines
    whose id was already loaded from an earlier line.
    """

    rows: DataFrame
    quarantine: DataFrame
    rejected_ids: DataFrame


def typed_statements(lines: DataFrame, table: TableSchema, dump_file: str | None = None) -> DataFrame:
    """Typed rows of one table's statements with a per-line ``reason``.

    ``reason`` is NULL for a loadable line, otherwise one of ``malformed``,
    ``other table``, ``unknown column``, ``repeated column``, ``bad value``.
    Omitted columns take the table's default or NULL.
    """
    if dump_file is None:
        dump_file = f"{table.name}.sql"
    split = split_statements(lines.filter(F.col("dump_file") == dump_file))
    known = F.array(*[F.lit(c) for c in table.columns])
    raws = split.select(
        "line_id", "dump_file", "line_no", "well_formed", "table_name", "columns",
        *[_raw_value(f.name).alias(f"__raw_{f.name}") for f in table.struct.fields],
    )
    typed = raws.select(
        "*",
        *[_decode(F.col(f"__raw_{f.name}"), f.dataType).alias(f"__val_{f.name}") for f in table.struct.fields],
    )
    bad_value = F.lit(False)
    values = []
    for field in table.struct.fields:
        raw, value = F.col(f"__raw_{field.name}"), F.col(f"__val_{field.name}")
        bad_value = bad_value | (raw.isNotNull() & (raw != "NULL") & value.isNull())
        if field.name in table.defaults:
            default = F.lit(table.defaults[field.name]).cast(field.dataType)
            value = F.when(raw.isNull(), default).otherwise(value)
        values.append(value.alias(field.name))
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("table_name") != table.name, F.lit("other table"))
        .when(F.size(F.array_except(F.col("columns"), known)) > 0, F.lit("unknown column"))
        .when(F.size(F.array_distinct(F.col("columns"))) != F.size(F.col("columns")), F.lit("repeated column"))
        .when(bad_value, F.lit("bad value"))
    )
    return typed.select("line_id", "dump_file", "line_no", reason.alias("reason"), *values)


def stage_statements(
    lines: DataFrame, table: TableSchema, path: str | None = None, dump_file: str | None = None
) -> DataFrame:
    """Parse one table's statements once and store them as Parquet; return the stored rows.

    Every later step (loaded rows, quarantine, rejected ids, key checks)
    reads the stored statements, so each line's regular expressions run once
    and the lineage back to the raw text is cut. ``path`` defaults to a
    fresh folder below the shared scratch folder.
    """
    spark = lines.sparkSession
    path = path or fresh_location(spark, f"{table.name}-statements")
    typed_statements(lines, table, dump_file).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_dump(
    lines: DataFrame, table: TableSchema, dump_file: str | None = None, staging_path: str | None = None
) -> DumpLoad:
    """Parse one table's dump lines into typed rows by column name.

    A repeated id keeps the row of its smallest ``line_no``; NULL ids are
    quarantined. The winner per id is a grouped
    ``min_by``, partially aggregated before the shuffle, so an id repeated
    millions of times costs one small record per task. Parsed statements
    are staged first (see :func:`stage_statements`), and so is the line kept
    per id: statements meet a plain table then, which lets Spark split the
    statements of a hot id over several tasks.
    """
    statements = stage_statements(lines, table, staging_path, dump_file)
    good = statements.filter(F.col("reason").isNull() & F.col(table.key).isNotNull())
    payload = F.struct("line_id", "line_no", *table.columns)
    winners = stored(
        good.groupBy(table.key).agg(F.min_by(payload, F.col("line_no")).alias("row")), f"{table.name}-kept-lines"
    )
    rows = winners.select(*[F.col("row")[c].alias(c) for c in table.columns])
    kept = winners.select(F.col(table.key).alias("kept_id"), F.col("row.line_no").alias("kept_line_no"))
    rejected = (
        good.join(kept, good[table.key] == kept["kept_id"])
        .filter(F.col("line_no") != F.col("kept_line_no"))
        .select("line_id", "line_no", F.col(table.key).alias("id"), "kept_line_no")
    )
    reason = F.coalesce("reason", F.when(F.col(table.key).isNull(), "no id")).alias("reason")
    quarantine = statements.select("line_id", "dump_file", "line_no", reason).filter(F.col("reason").isNotNull())
    return DumpLoad(rows=rows, quarantine=quarantine, rejected_ids=rejected)


def store_dump(lines: DataFrame, table: TableSchema, path: str, dump_file: str | None = None) -> DumpLoad:
    """Load one table's dump and store all three results below ``path``; returns them as stored.

    ``path/rows``, ``path/quarantine`` and ``path/rejected_ids`` hold the parts
    of :class:`DumpLoad`. Lines that were not loaded are also reported as a
    warning with their number.
    """
    load = load_dump(lines, table, dump_file)
    parts = {}
    for name in ("rows", "quarantine", "rejected_ids"):
        part = getattr(load, name)
        part.write.mode("errorifexists").parquet(f"{path}/{name}")
        parts[name] = lines.sparkSession.read.schema(part.schema).parquet(f"{path}/{name}")
    quarantined, rejected = parts["quarantine"].count(), parts["rejected_ids"].count()
    if quarantined or rejected:
        log.warning("%s: %d lines quarantined, %d repeated ids rejected; see %s", table.name, quarantined, rejected, path)
    return DumpLoad(**parts)


def check_dump_keys(lines: DataFrame, tables: list[TableSchema]) -> DataFrame:
    """Primary-key violations among the loadable statements of each table.

    Output ``(table_name, id, occurrences)`` for every id given in two or
    more statements, and per table one row with NULL id when any statement
    gives NULL. Identical repeated statements count separately.
    """
    from martwright.operators.keys import key_violations

    parts = None
    for table in tables:
        statements = stage_statements(lines, table).filter(F.col("reason").isNull())
        part = statements.select(F.lit(table.name).alias("table_name"), F.col(table.key).alias("id"))
        parts = part if parts is None else parts.unionByName(part)
    return key_violations(parts, ["table_name"], "id")
