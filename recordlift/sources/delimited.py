"""Read delimited files with a per-file dialect, charset and header.

The input is a DataFrame with one row per file: ``file_bytes`` and the options ``charset``, ``sep``, ``quote_char``,
``has_header`` and ``skip_rows``. Null or empty options default to utf-8, a comma, a double quote, true and 0. All other
columns are passed through as metadata.

Spark's CSV reader applies one set of options to all files, so tasks decode and tokenise the files themselves and pass
the cells to Spark in chunks through Arrow. Cells are never trimmed or cast, and an empty cell is null. Quoted cells
may contain separators, line breaks and doubled quotes. Empty lines are ignored. ``source_line`` counts records, not
physical lines: it starts at 2 with a header or 1 without, and excludes skipped records. A record is malformed if its
cell count differs from that of the file's very first record.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlift.operators.records import EMPTY_INPUT, EXTRACT, REJECTED_INPUT, Records

CELLS_PER_CHUNK = 8192
CHUNKS_PER_BATCH = 256

# SQL over a record's ``raw`` cells and its file's ``expected_cells``, distinct field ``names`` and their ``positions``.
FIELDS_FROM_CELLS_SQL = """IF(size(raw) = expected_cells,
                        map_from_arrays(names, transform(positions, at -> IF(raw[at] = '', NULL, raw[at]))), NULL)"""
MALFORMED_ERROR_SQL = """IF(size(raw) != expected_cells,
                  format_string('Malformed record: expected %d cells, found %d', expected_cells, size(raw)), NULL)"""

_READ_OPTIONS = {
    "file_bytes": "file_bytes",
    "charset": "coalesce(nullif(charset, ''), 'utf-8')",
    "sep": "coalesce(nullif(left(sep, 1), ''), ',')",
    "quote_char": """coalesce(nullif(left(quote_char, 1), ''), '"')""",
    "has_header": "coalesce(has_header, true)",
    "skip_rows": "greatest(skip_rows, 0)",
}


class _DecodedFile:
    """A decoded file. If it is unreadable, ``error`` holds the reason and it has no records."""

    def __init__(
        self,
        content: bytes | None,
        charset: str,
        sep: str,
        quote: str,
        has_header: bool,
        skip_rows: int,
    ):
        self.sep = sep
        self.quote = quote
        self.has_header = has_header
        self.skip_rows = skip_rows
        self.first_line = 2 if has_header else 1
        self.utf8, self.error = b"", None
        if content is None:
            self.error = "File has no content"
        elif sep == quote or {sep, quote} & {"\r", "\n"}:
            self.error = (
                "Separator and quote must differ, and neither may be a line break"
            )
        else:
            try:
                codecs.lookup(charset)
                self.utf8 = (
                    content.decode(charset).removeprefix("\N{BYTE ORDER MARK}").encode()
                )
            except UnicodeError:
                self.error = f"File is not valid {charset}"
            except (LookupError, ValueError):
                self.error = f"Unknown charset {charset}"
        first_record = next(self._all_records(), [])
        self.header = (
            first_record
            if has_header
            else [f"col_{position}" for position in range(len(first_record))]
        )

    def data_records(self) -> Iterator[list[str]]:
        return islice(self._all_records(), self.has_header + self.skip_rows, None)

    def check(self) -> tuple[int, int | None]:
        """Return the number of data records before the first malformed record, and its line number (or None)."""
        count = 0
        for cells in self.data_records():
            if len(cells) != len(self.header):
                return count, self.first_line + count
            count += 1
        return count, None

    def estimate(self) -> int:
        line_count = self.utf8.count(b"\n") + (self.utf8[-1:] not in (b"", b"\n"))
        return max(0, line_count - self.has_header)

    def _all_records(self) -> Iterator[list[str]]:
        if self.error:
            return iter(())
        lines = io.TextIOWrapper(io.BytesIO(self.utf8), "utf-8", newline="")
        return filter(None, csv.reader(lines, delimiter=self.sep, quotechar=self.quote))


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Summarise each file without parsing all its records: ``error`` if it is unreadable, ``header`` (field names,
    including duplicates) and ``estimated_records``, a line count that does not account for quotes or skipped rows.
    """
    result_ddl = "error string, header array<string>, estimated_records bigint"
    return _map_files(
        files_df, lambda file: [(file.error, file.header, file.estimate())], result_ddl
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``error`` (if unreadable), ``first_bad_line`` and count of ``good_records`` before it."""
    result_ddl = "error string, good_records bigint, first_bad_line bigint"
    return _map_files(files_df, lambda file: [(file.error, *file.check())], result_ddl)


def read_files(
    files_df: DataFrame, strict: bool = False, keep_cells: bool = False
) -> Records:
    """Parse files into records with a ``source_line`` and a map of fields. Duplicate field names use the last value.

    A malformed record fails individually or, if ``strict``, rejects its whole file. A rejected or empty file produces
    a single status row. ``keep_cells`` adds the ``expected_cells`` and ``cells`` metadata needed to repair records.
    """

    def iter_chunks(file: _DecodedFile) -> Iterator[tuple]:
        bad_line = file.check()[1] if strict else None
        error = f"Malformed record at line {bad_line}" if bad_line else file.error
        positions = {name: position for position, name in enumerate(file.header)}
        layout = list(positions), list(positions.values()), len(file.header)
        records = iter(()) if error else file.data_records()
        line_number = file.first_line
        while chunk := list(
            islice(records, CELLS_PER_CHUNK // (len(file.header) + 1) + 1)
        ):
            yield None, line_number, *layout, chunk
            line_number += len(chunk)
        if line_number == file.first_line:
            yield error, bad_line, *layout, []

    metadata_cols = _metadata(files_df)
    result_ddl = """error string, first_line bigint, names array<string>, positions array<int>, expected_cells int,
                 records array<array<string>>"""
    exploded_df = _map_files(files_df, iter_chunks, result_ddl).selectExpr(
        "*", "posexplode_outer(records) AS (place, raw)"
    )
    return Records(
        exploded_df.selectExpr(
            *metadata_cols,
            "first_line + coalesce(place, 0) AS source_line",
            *(
                ["expected_cells", "transform(raw, cell -> nullif(cell, '')) AS cells"]
                if keep_cells
                else []
            ),
            f"{FIELDS_FROM_CELLS_SQL} AS fields",
            f"""CASE WHEN error IS NOT NULL THEN '{REJECTED_INPUT}' WHEN raw IS NULL THEN '{EMPTY_INPUT}'
                     WHEN size(raw) != expected_cells THEN '{EXTRACT}' END AS stage""",
            f"IF(raw IS NULL, coalesce(error, 'No records'), {MALFORMED_ERROR_SQL}) AS error",
        )
    )


def _metadata(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name not in _READ_OPTIONS]


def _map_files(
    files_df: DataFrame,
    process_file: Callable[[_DecodedFile], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``process_file`` to each file and prepend the file's metadata columns to every resulting row."""
    metadata_cols = _metadata(files_df)
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    schema = StructType(
        [*(files_df.schema[name] for name in metadata_cols), *result_schema]
    )
    column_names = schema.names
    metadata_count = len(metadata_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            file_args = zip(
                *(column.to_pylist() for column in batch.columns[metadata_count:])
            )
            rows = (
                (index, *row)
                for index, args in enumerate(file_args)
                for row in process_file(_DecodedFile(*args))
            )
            while batch_rows := list(islice(rows, CHUNKS_PER_BATCH)):
                indexes, *values = zip(*batch_rows)
                metadata_arrays = [
                    column.take(list(indexes))
                    for column in batch.columns[:metadata_count]
                ]
                yield pa.record_batch(
                    [*metadata_arrays, *map(pa.array, values, result_types)],
                    column_names,
                )

    return files_df.select(
        *metadata_cols, *map(F.expr, _READ_OPTIONS.values())
    ).mapInArrow(process_batches, schema)
