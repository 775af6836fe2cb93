"""Read and write UTF-8 CSV files with headers. Columns are read as strings and resolved by name."""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import LoadRejectedError, SchemaMismatchError
from wattmart.functions.cells import MISSING_TOKENS
from wattmart.functions.sql import identifier
from wattmart.operators.conform import SOURCE_ROW_COL, missing_to_null, rename_columns
from wattmart.operators.integrity import Rule, flag_violations
from wattmart.operators.rows import union_all
from wattmart.schema.inputs import build_string_schema
from wattmart.session import create_local_dataframe
from wattmart.sources.files import Location

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Violation flag for rows with more fields than the header, e.g. because of an unquoted comma.
EXTRA_CELLS_FLAG = "row:surplus_cells"

_CORRUPT_RECORD_COLUMN = "_ragged_line"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CELL_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
_COMPLETE_ROW_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"


class _CsvFormat(NamedTuple):
    """Format properties that files must share to be read in a single scan."""

    header: tuple[str, ...]
    line_end: str
    multiline: bool


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    optional: Sequence[str] = (),
    allow_extra: bool = True,
    flag_slipped: bool = False,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read ``columns`` (all by default) from files or directories, converting missing-value tokens to null.

    Spark resolves CSV columns by position, which would silently swap values in a file with a different
    column order. Files are therefore grouped by header, and each group is read with its own schema.
    Column names are case-insensitive. Large files are split across tasks unless they contain
    multiline values.

    Raises ``SchemaMismatchError`` if a file is missing a column (unless it is ``optional`` and missing
    from every file), or has an unexpected column and ``allow_extra`` is false. Raises ``LoadRejectedError``
    on an unclosed quote. Rows with too few fields are padded with nulls. Rows with too many fail the read,
    unless ``flag_slipped`` is set, which flags them as violations and adds ``broken_rules`` and ``source_row``.
    """
    files_by_format = _group_files_by_format(
        spark, [path] if isinstance(path, str) else path
    )
    header_cols = dict.fromkeys(
        name for csv_format in files_by_format for name in csv_format.header
    )
    selected_cols = [
        name
        for name in columns or header_cols
        if name not in optional or name.lower() in header_cols or not files_by_format
    ]
    dfs = []
    for csv_format, files in files_by_format.items():
        _validate_header(
            csv_format.header,
            [name.lower() for name in selected_cols],
            allow_extra,
            files[0],
        )
        df = _read_csv_files(spark, files, csv_format, flag_slipped)
        df = df.select(
            *(F.col(identifier(name.lower())).alias(name) for name in selected_cols),
            _CORRUPT_RECORD_COLUMN,
        )
        # Multiline files are not splittable, so having only a few would limit downstream parallelism.
        needs_rebalance = (
            csv_format.multiline
            and len(files) < spark.sparkContext.defaultParallelism // 2
        )
        dfs.append(df.hint("rebalance") if needs_rebalance else df)
    df = (
        union_all(dfs)
        if dfs
        else create_local_dataframe(
            spark, [], build_string_schema([*selected_cols, _CORRUPT_RECORD_COLUMN])
        )
    )
    df = missing_to_null(df, missing_tokens)
    if flag_slipped:
        df = flag_violations(
            df,
            [
                Rule(
                    *EXTRA_CELLS_FLAG.split(":"),
                    F.col(_CORRUPT_RECORD_COLUMN).isNotNull(),
                )
            ],
        )
        df = df.withColumn(
            SOURCE_ROW_COL,
            F.struct(*selected_cols, F.col(_CORRUPT_RECORD_COLUMN).alias("whole_line")),
        )
    return df.drop(_CORRUPT_RECORD_COLUMN)


def write_csv(
    df: DataFrame,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
    append: bool = False,
) -> None:
    """Write CSV files to a new directory, or ``append`` to an existing one. ``column_mapping`` renames columns."""
    writer = rename_columns(df, column_mapping or {}).write.mode(
        "append" if append else "error"
    )
    writer.options(**CSV_OPTIONS, quoteAll=True).csv(path)


def _read_csv_files(
    spark: SparkSession,
    files: Sequence[Location],
    csv_format: _CsvFormat,
    allow_extra_fields: bool,
) -> DataFrame:
    """Read files that share a format. ``_ragged_line`` holds the raw row if it has too many fields, else null."""
    names = [
        name if name and csv_format.header.count(name) == 1 else f"_{i}"
        for i, name in enumerate(csv_format.header)
    ]
    reader = spark.read.options(
        **CSV_OPTIONS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        columnPruning=False,
    )
    if csv_format.multiline:
        # Without an explicit lineSep, Spark normalizes line breaks inside values.
        reader = reader.options(multiLine=True, lineSep=csv_format.line_end)
    df = reader.schema(build_string_schema([*names, _CORRUPT_RECORD_COLUMN])).csv(
        [file.pattern for file in files]
    )

    extended_schema = build_string_schema(f"_{i}" for i in range(len(names) + 1))
    extra_field = F.from_csv(
        _CORRUPT_RECORD_COLUMN,
        extended_schema.simpleString(),
        {"escape": CSV_OPTIONS["escape"]},
    )[extended_schema.names[-1]]
    if not allow_extra_fields:
        error_template = (
            "%s has a row with more cells than its header, starting with %s"
        )
        error_message = F.format_string(
            error_template, "_metadata.file_path", identifier(names[0])
        )
        df = df.filter(F.assert_true(extra_field.isNull(), error_message).isNull())
    return df.withColumn(
        _CORRUPT_RECORD_COLUMN,
        F.when(extra_field.isNotNull(), F.col(_CORRUPT_RECORD_COLUMN)),
    )


def _group_files_by_format(
    spark: SparkSession, paths: Sequence[str]
) -> dict[_CsvFormat, list[Location]]:
    """Group files by format using a distributed scan. The driver opens only one file per distinct header.

    Blank files have no header or rows and are skipped.
    """
    line = F.col("value")
    lines = spark.read.text(
        [Location(spark, path).pattern for path in paths], lineSep="\n"
    ).select(
        line,
        F.col("_metadata.file_path"),
        F.when(
            F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
        ).alias("position"),
    )
    file_stats = (
        lines.filter(line.rlike(r"\S"))
        .groupBy("file_path")
        .agg(
            F.min_by(F.xxhash64(line), "position"),
            F.bool_or(~line.rlike(_COMPLETE_ROW_PATTERN)),
            F.sum(F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))),
        )
    )
    files_by_format = defaultdict(list)
    headers_by_hash = {}
    for uri, header_hash, multiline, quote_count in sorted(file_stats.collect()):
        file = Location.from_uri(spark, uri)
        if multiline and quote_count % 2:
            raise LoadRejectedError(
                f"{file} has a quote that is never closed, so its rows cannot be told apart"
            )
        if header_hash not in headers_by_hash:
            header_line, line_end = file.first_line()
            headers_by_hash[header_hash] = (
                tuple(
                    *csv.reader([header_line.removeprefix(_BYTE_ORDER_MARK).lower()])
                ),
                line_end,
            )
        files_by_format[_CsvFormat(*headers_by_hash[header_hash], multiline)].append(
            file
        )
    return files_by_format


def _validate_header(
    header: Sequence[str],
    expected_cols: Sequence[str],
    allow_extra: bool,
    file: Location,
) -> None:
    violations = {
        "lacks": [name for name in expected_cols if name not in header],
        "repeats": [name for name in expected_cols if header.count(name) > 1],
        "has the unknown": (
            []
            if allow_extra
            else [name for name in header if name not in expected_cols]
        ),
    }
    for violation, names in violations.items():
        if names:
            raise SchemaMismatchError(f"{file} {violation} column {', '.join(names)}")
