"""Read delimited data from a file, folder or glob. The parsing rules in ``delimited`` apply regardless of file size.

Large files are read in parallel splits. Numbering their records requires no shuffle: a record's index is the number
of records in the preceding splits plus its index within its own split.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.errors import SpecError, require
from recordlift.operators.keyed import join_lookup
from recordlift.operators.ordinals import add_running_totals
from recordlift.operators.records import EMPTY_INPUT, EXTRACT, REJECTED_INPUT, Records
from recordlift.sources.csv_splits import (
    ORDERED_FILE_WINDOW,
    SPLIT_KEY,
    FILE_WINDOW,
    Dialect,
    tokenise,
)
from recordlift.sources.delimited import (
    FIELDS_FROM_CELLS_SQL,
    MALFORMED_ERROR_SQL,
    read_files,
)
from recordlift.storage import materialize

# Python codec names of the charsets in which a line feed can be identified from a single byte.
_SPLITTABLE_CHARSET_PATTERN = re.compile(r"utf-8|ascii|iso8859-\d+|cp125\d")
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"

# Up to this size, the overhead of splitting outweighs the benefit. The records are the same either way.
MAX_UNSPLIT_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class CsvOptions:
    """CSV read options. Only the first character of ``delimiter`` and ``quote_char`` is used."""

    delimiter: str = ","
    quote_char: str = '"'
    has_header: bool = True
    skip_rows: int = 0
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        require(
            self.delimiter and self.quote_char,
            "delimiter and quote_char cannot be empty",
        )
        special_chars = {self.delimiter[0], self.quote_char[0]} - {"\r", "\n"}
        require(
            len(special_chars) == 2,
            "delimiter and quote_char must differ, and neither may be a line break",
        )
        require(self.skip_rows >= 0, "skip_rows cannot be negative")
        try:
            codecs.lookup(self.encoding)
        except LookupError:
            raise SpecError(f"Unknown charset {self.encoding}") from None

    @property
    def is_splittable(self) -> bool:
        return (
            _SPLITTABLE_CHARSET_PATTERN.fullmatch(codecs.lookup(self.encoding).name)
            is not None
        )


def read_csv(
    spark: SparkSession,
    path: str,
    options: CsvOptions = CsvOptions(),
    strict: bool = False,
) -> Records:
    """Read each file's records, with ``source_file`` and ``source_line``. The header and ``skip_rows`` apply per file.

    A malformed record is rejected individually or, if ``strict``, with its whole file. A rejected file, or one without
    records, produces a single status row; Spark does not list zero-byte files. With a non-splittable charset such as
    UTF-16, each file is read by a single task and is limited to 2 GB.
    """
    binary_files = spark.read.load(path, "binaryFile")
    if not _should_split_files(binary_files, options):
        return read_files(_with_options(binary_files, options), strict)
    rows, files = _read_numbered_rows(spark, path, options)
    files = files.withColumns({"skipped": F.lit(options.skip_rows), "start": F.lit(0)})
    return _records(rows, files, options, strict).drop("source_index")


def read_csv_folder(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> Records:
    """Read files as a single source, ordered by file name and then by position in the file.

    Each record also gets ``source_index``, its zero-based position in that source. ``skip_rows`` drops the first
    records of the source, and all numbering starts after them.
    """
    require(
        options.is_splittable,
        f"Files in {options.encoding} cannot be read as one source",
    )
    rows, files = _read_numbered_rows(spark, path, options)
    files = add_running_totals(
        files.withColumn("only", F.lit(0)),
        [],
        ["source_file", "only"],
        before="data_records",
    )
    skipped = F.expr(f"greatest({options.skip_rows} - before, 0)")
    start = F.col("before") - options.skip_rows
    files = materialize(
        files.withColumns({"skipped": skipped, "start": start}), "csv-order"
    )
    return _records(rows, files, options, strict=False)


def estimate_records(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Return ``estimated_records`` for each ``source_file`` at ``path``: its line count, excluding the header."""
    files = spark.read.text(path, lineSep="\n").groupBy(
        F.col("_metadata.file_path").alias("source_file")
    )
    return files.agg(
        (F.count("*") - int(options.has_header)).alias("estimated_records")
    )


def _should_split_files(files: DataFrame, options: CsvOptions) -> bool:
    """Return whether to read the files in splits. Spark's line reader also decompresses files and strips a UTF-8 byte
    order mark in any charset, so it is used regardless of file size wherever that could affect the result.
    """
    if codecs.lookup(options.encoding).name != "utf-8":
        return options.is_splittable
    return not files.where(
        (F.col("length") > MAX_UNSPLIT_FILE_BYTES)
        | F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
    ).isEmpty()


def _with_options(files: DataFrame, options: CsvOptions) -> DataFrame:
    return files.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("content").alias("file_bytes"),
        F.lit(options.encoding).alias("charset"),
        F.lit(options.delimiter).alias("sep"),
        F.lit(options.quote_char).alias("quote_char"),
        F.lit(options.has_header).alias("has_header"),
        F.lit(options.skip_rows).alias("skip_rows"),
    )


def _read_numbered_rows(
    spark: SparkSession, path: str, options: CsvOptions
) -> tuple[DataFrame, DataFrame]:
    """Return rows of ``raw`` cells with a zero-based ``number`` per file, and each file's record count and layout."""
    splits, cells = tokenise(
        spark,
        path,
        Dialect(options.encoding, options.delimiter[0], options.quote_char[0]),
    )
    split_counts = splits.join(
        cells.groupBy(*SPLIT_KEY).agg(F.expr("max(place) + 1 AS begun")),
        SPLIT_KEY,
        "left",
    ).fillna(0)
    data_records_sql = f"IF(is_valid, greatest(sum(begun) {FILE_WINDOW} - {int(options.has_header)}, 0), 0) AS data_records"
    splits = materialize(
        split_counts.selectExpr(
            "*", f"sum(begun) {ORDERED_FILE_WINDOW} - begun AS first", data_records_sql
        ),
        "csv-starts",
    )

    numbered = cells.join(splits, SPLIT_KEY).withColumn(
        "number", F.expr("first + place")
    )
    complete_rows = numbered.where("NOT (continues OR is_open)").select(
        "source_file", "number", "raw"
    )
    rows = complete_rows.union(_merge_fragments(numbered.where("continues OR is_open")))

    header_sql = (
        "raw"
        if options.has_header
        else "transform(raw, (cell, at) -> concat('col_', string(at)))"
    )
    files = spark.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS source_file"
    )
    files = files.join(splits.where("split = 0"), "source_file", "left")
    layouts = files.join(rows.where("number = 0"), "source_file", "left").selectExpr(
        "source_file",
        "coalesce(is_valid, true) AS is_valid",
        "coalesce(data_records, 0) AS data_records",
        "array_size(raw) AS expected_cells",
        f"array_distinct({header_sql}) AS names",
        f"transform(names, name -> int(expected_cells - array_position(reverse({header_sql}), name))) AS positions",
    )
    return rows, materialize(layouts, "csv-files")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each record's fragments, concatenating the last cell of one with the first cell of the next."""
    sorted_parts_sql = (
        "sort_array(collect_list(struct(split, block, raw, is_open))) AS parts"
    )
    records = fragments.groupBy("source_file", "number", "ends_in_line_feed").agg(
        F.expr(sorted_parts_sql)
    )
    boundary_cell_sql = "array(concat(element_at(front, -1), next[0]))"
    merge_sql = f"concat(slice(front, 1, size(front) - 1), {boundary_cell_sql}, slice(next, 2, size(next)))"
    merged = records.withColumn(
        "raw", F.expr(f"aggregate(parts.raw, array(''), (front, next) -> {merge_sql})")
    )
    # An unterminated quoted cell runs to the end of the file and must not gain a trailing line feed.
    has_extra_line_feed = (
        "element_at(parts, -1).is_open AND NOT ends_in_line_feed AND at = size(raw) - 1"
    )
    trim_sql = f"transform(raw, (cell, at) -> left(cell, length(cell) - int({has_extra_line_feed}))) AS raw"
    return merged.selectExpr("source_file", "number", trim_sql)


def _records(
    rows: DataFrame, files: DataFrame, options: CsvOptions, strict: bool
) -> Records:
    """Build ``Records``, indexing each file's data records from ``start`` and dropping the first ``skipped``."""
    joined = join_lookup(rows, files.where("is_valid"), ["source_file"], "inner")
    records = joined.where(f"number >= skipped + {int(options.has_header)}").selectExpr(
        "source_file",
        "number - skipped + 1 AS source_line",
        f"start + number - {int(options.has_header)} AS source_index",
        f"{FIELDS_FROM_CELLS_SQL} AS fields",
        f"IF(size(raw) = expected_cells, NULL, '{EXTRACT}') AS stage",
        f"{MALFORMED_ERROR_SQL} AS error",
    )
    malformed = records.where(f"{strict} AND stage IS NOT NULL").groupBy("source_file")
    rejected = malformed.agg(F.min("source_line").alias("source_line"))
    rejected = materialize(rejected, "csv-rejected") if strict else rejected
    file_error = F.when(
        ~F.col("is_valid"), f"File is not valid {options.encoding}"
    ).otherwise(F.expr("concat('Malformed record at line ', string(source_line))"))
    file_statuses = files.join(rejected, "source_file", "left").withColumn(
        "fault", file_error
    )
    status_rows = file_statuses.where(
        "fault IS NOT NULL OR data_records <= skipped"
    ).selectExpr(
        "source_file",
        "source_line",
        f"IF(fault IS NULL, '{EMPTY_INPUT}', '{REJECTED_INPUT}') AS stage",
        "coalesce(fault, 'No records') AS error",
    )
    return Records(
        join_lookup(records, rejected, ["source_file"], "anti").unionByName(
            status_rows, allowMissingColumns=True
        )
    )
