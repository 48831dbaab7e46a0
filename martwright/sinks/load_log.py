"""Which batches of a trip table count, and which source files they hold.

A trip table that takes several loads keeps each in partitions of its own,
named in the column ``load_batch``. A log beside them decides which rows
readers see. A batch is hidden before its first row is written; one entry
later it takes effect, together with whatever it replaces. So a load or a
rewrite that stops midway changes nothing, and readers never see half of it.
Folders of replaced rows stay on disk, for running queries and until they are
cleaned up. Micro-batches of a stream count without an entry: their folders are
written again as a whole after a stop. Once merged, they are hidden by number.

Tables without a log show all their rows. One job at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from martwright.workspace import path_exists

#: Partition column that names the load or micro-batch of a row; NULL for plain appends.
BATCH_COLUMN = "load_batch"
#: Data column that names the source file of a row, where it is known.
SOURCE_COLUMN = "source_file"
LOG_FOLDER = "_loads"
_ENTRY = "batch string, source_file string, size bigint, modified bigint, counts boolean, table_name string, new_columns boolean, merged_up_to string"


@dataclass(frozen=True)
class SourceFile:
    """A file as it was when it was loaded; ``modified`` in milliseconds since 1970."""

    path: str
    size: int
    modified: int


@dataclass
class TableState:
    """What the log of a table says: loaded files with their batch, hidden rows, names in the catalog.

    ``wider`` is set once a load has brought columns that earlier files lack.
    """

    version: int = 0
    files: dict[str, tuple[SourceFile, str]] = field(default_factory=dict)
    hidden: set[tuple[str, str | None]] = field(default_factory=set)
    merged: dict[str, str] = field(default_factory=dict)
    names: set[str] = field(default_factory=set)
    wider: bool = False

    def visible_rows(self) -> str:
        """The SQL condition that holds for the rows that count."""
        whole = sorted(batch for batch, file in self.hidden if file is None)
        rules = [f"{BATCH_COLUMN} NOT IN ({', '.join(map(sql_text, whole))})"] if whole else []
        for first, last in sorted(self.merged.items()):
            rules.append(f"{BATCH_COLUMN} NOT BETWEEN {sql_text(first)} AND {sql_text(last)}")
        rules = [f"({BATCH_COLUMN} IS NULL OR ({' AND '.join(rules)}))"] if rules else []
        for batch in sorted({batch for batch, file in self.hidden if file is not None} - set(whole)):
            files = ", ".join(sql_text(file) for b, file in sorted(self.hidden, key=str) if b == batch)
            rules.append(f"NOT ({BATCH_COLUMN} <=> {sql_text(batch)} AND coalesce({SOURCE_COLUMN} IN ({files}), false))")
        return " AND ".join(rules) or "true"


def micro_batch(stream: str, number: int) -> str:
    """The name of a stream's micro-batch; names sort like numbers."""
    return f"{stream}-{number:012d}"


def sql_text(value: str) -> str:
    """A string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _folder(path: str) -> str:
    return f"{path.rstrip('/')}/{LOG_FOLDER}"


def read_state(spark: SparkSession, path: str) -> TableState:
    """The present state of the table at ``path``; a table without a log has an empty one."""
    state = TableState()
    if path_exists(spark, _folder(path)) is False:
        return state
    entries = spark.read.schema(f"{_ENTRY}, version int").json(_folder(path)).collect()
    for entry in sorted(entries, key=lambda e: e.version):
        state.version = entry.version
        if entry.table_name is not None:
            state.names.add(entry.table_name)
        state.wider |= bool(entry.new_columns)
        if entry.merged_up_to is not None:
            state.merged[micro_batch(entry.merged_up_to.rpartition("-")[0], 0)] = entry.merged_up_to
        if entry.batch is None:
            continue
        key = (entry.batch, entry.source_file)
        (state.hidden.discard if entry.counts else state.hidden.add)(key)
        if entry.source_file is not None:
            if entry.counts:
                state.files[entry.source_file] = (SourceFile(entry.source_file, entry.size, entry.modified), entry.batch)
            elif state.files.get(entry.source_file, (None, None))[1] == entry.batch:
                del state.files[entry.source_file]
    return state


def add_entries(spark: SparkSession, path: str, version: int, entries: Iterable[tuple]) -> None:
    """Append one version to the log; its entries take effect together, as one file."""
    rows = spark.createDataFrame(list(entries), _ENTRY).coalesce(1)
    rows.write.mode("errorifexists").json(f"{_folder(path)}/version={version}")


def hide(batch: str, file: str | None = None) -> tuple:
    """Hide a batch, or the rows of one file in it."""
    return (batch, file, None, None, False, None, None, None)


def hide_up_to(batch: str) -> tuple:
    """Hide a stream's micro-batches up to this one."""
    return (None, None, None, None, None, None, None, batch)


def show(batch: str, file: SourceFile | None = None) -> tuple:
    """Let a batch count, or record a file that it holds."""
    return (batch, file and file.path, file and file.size, file and file.modified, True, None, None, None)


def note(name: str | None = None, new_columns: bool = False) -> tuple:
    """A name that the table got in the catalog, or that it got columns which its earlier files lack."""
    return (None, None, None, None, None, name, new_columns, None)
