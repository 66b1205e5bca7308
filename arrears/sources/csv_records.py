"""Parallel reader for CSV files with multiline quoted fields.

A line break ends a record if and only if an even number of quotes precedes it in the file. Each
task counts the lines and quotes in its own block. Prefix sums over the per-block totals then
determine whether each line starts inside a quoted field and which record it belongs to. Only the
lines of multiline records are shuffled; single-line records stay in their partition.
"""

import csv
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, from_csv, struct, xxhash64
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from arrears.errors import InputError
from arrears.functions.sql import (
    array_of,
    case_when,
    literal,
    alias_expressions,
    over,
    quote,
)
from arrears.operators.columns import aggregate, project, with_columns
from arrears.operators.joins import lookup_join
from arrears.sources.quote_parity import (
    RUNNING_COUNT_FIELDS,
    RUNNING_COUNT_TYPE,
    running_counts,
)
from arrears.sources.scratch import stage

# Longer records are assumed to result from a missing quote and are rejected before assembly.
MAX_RECORD_BYTES = 64 << 20

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_CORRUPT_RECORD_COLUMN = "_unreadable_record"
_BLOCK_SETTING = "spark.sql.files.maxPartitionBytes"
_block_setting_lock = Lock()


def read_records(
    spark: SparkSession,
    path: str,
    dialect: Mapping[str, str | bool],
    schema: StructType | str | None = None,
    line_ending: str | None = None,
    block_bytes: int | None = None,
    allow_short: bool = False,
    record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read records as ``file``, ``record_no``, ``first_line``, ``n_lines`` and a ``fields`` struct.

    Records and lines are numbered from 1 within each file. The header and blank lines count as
    lines but not as records. Without a ``schema``, all fields are strings. The result does not
    depend on ``block_bytes``, which defaults to Spark's split size.

    Raises an error with the line number for an unclosed quote, a quote inside an unquoted field,
    or a record with the wrong number of fields. With ``allow_short``, missing fields are padded
    with nulls instead. A value that does not match its type fails the job that reads it, also
    reporting the line number.
    """
    separator = (line_ending or "\n")[-1]
    with _override_block_size(spark, block_bytes) if block_bytes else nullcontext():
        scanned = stage(_scan_lines(spark, path, separator))
    lines = _assign_lines_to_records(scanned)
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = _resolve_header(lines, path, separator, expected_schema, record_bytes)
    _require_well_formed(lines, len(names), allow_short, record_bytes)
    fields = expected_schema or [StructField(name, StringType()) for name in names]
    return _parse_records(
        _assemble_records(lines.filter("record_no > 0"), separator), fields, dialect
    )


@contextmanager
def _override_block_size(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily override the split size, which Spark reads only from the session config."""
    with _block_setting_lock:
        previous_size = spark.conf.get(_BLOCK_SETTING)
        spark.conf.set(_BLOCK_SETTING, size)
        try:
            yield
        finally:
            spark.conf.set(_BLOCK_SETTING, previous_size)


def _count_occurrences_expr(text_expr: str, char: str) -> str:
    return f"(octet_length({text_expr}) - octet_length(replace({text_expr}, '{char}')))"


def _scan_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each line with its block and per-block running counts.

    Only flags and a block hash are sent to the Python UDF, not the line text.
    """
    lines = spark.read.text(path, lineSep=separator).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value",
        f"""{_count_occurrences_expr("value", '"')} % 2 = 1 AS flipping""",
        "value IN ('', char(13)) AS blank",
    )
    count_udf = arrow_udf(running_counts, RUNNING_COUNT_TYPE).asNondeterministic()
    counts = lines.withColumn(
        "so_far", count_udf(xxhash64("file", "block"), "flipping", "blank")
    )
    return counts.select(*lines.columns, "so_far.*")


def _assign_lines_to_records(scanned: DataFrame) -> DataFrame:
    """Return (file, record_no, line_no, starts, ends, text, closed, commas) for each record line.

    ``closed`` is the text with a balancing quote added wherever a line break splits a field.
    """

    def exclusive_sum(expr: str) -> str:
        return f"sum({expr}) {over(['file'], 'block')} - {expr}"

    totals = aggregate(
        scanned,
        ["file", "block"],
        {name: f"max({name})" for name in RUNNING_COUNT_FIELDS},
    )
    block_states = with_columns(
        totals, {"entered_inside": f"({exclusive_sum('flips')}) % 2"}
    )
    record_ends = "if(entered_inside = 1, odd_ends, even_ends)"
    offsets = {
        "lines_before": exclusive_sum("lines"),
        "ends_before": exclusive_sum(record_ends),
    }
    blocks = project(block_states, ["file", "block", "entered_inside"], offsets)
    lines = lookup_join(scanned, blocks, ["file", "block"], spread_by=["lines"])
    balanced = "(entered_inside + flips) % 2 = 0"
    flagged = lines.selectExpr(
        "*", f"{balanced} AS ends", f"({balanced}) != flipping AS starts"
    )
    record_lines = flagged.filter("NOT (blank AND ends)").selectExpr(
        *("file", "starts", "ends"),
        f"ends_before + {record_ends} - int(ends) AS record_no",
        "lines_before + lines AS line_no",
        "if(ends AND endswith(value, char(13)), left(value, length(value) - 1), value) AS text",
        """concat(if(starts, '', '"'), text, if(ends, '', '"')) AS closed""",
    )
    unquoted_text = (
        """if(contains(closed, '"'), regexp_replace(closed, '"[^"]*+"', ''), closed)"""
    )
    return record_lines.selectExpr(
        "*", f"{_count_occurrences_expr(unquoted_text, ',')} AS commas"
    )


def _assemble_records(lines: DataFrame, separator: str) -> DataFrame:
    single_line = lines.filter("starts AND ends").selectExpr(
        "file", "record_no", "line_no AS first_line", "1 AS n_lines", "text", "commas"
    )
    sorted_lines = "sort_array(collect_list(struct(line_no, text))).text"
    agg_exprs = {
        "first_line": "min(line_no)",
        "n_lines": "int(count(*))",
        "text": f"array_join({sorted_lines}, {literal(separator)})",
        "commas": "int(sum(commas))",
    }
    multiline = aggregate(
        lines.filter("NOT (starts AND ends)"), ["file", "record_no"], agg_exprs
    )
    return single_line.unionByName(multiline)


def _resolve_header(
    lines: DataFrame,
    path: str,
    separator: str,
    schema: StructType | None,
    record_bytes: int,
) -> list[str]:
    """Check that all headers match each other and the schema, if any, and return column names."""
    lines = lines.filter("record_no = 0")
    _require_well_formed(lines, None, True, record_bytes)
    normalized = F.expr("""lower(replace(text, '"'))""")
    headers = (
        _assemble_records(lines, separator)
        .groupBy(normalized)
        .agg(F.min(struct("file", "text")))
    )
    names = schema.names if schema else None
    for _, (file, text) in headers.take(2):
        header = [
            name or f"_c{index}" for index, name in enumerate(next(csv.reader([text])))
        ]
        names = names or header
        if [name.lower() for name in header] != [name.lower() for name in names]:
            raise InputError(
                f"{file}: the header does not conform to {', '.join(names)}"
            )
    if not names:
        raise InputError(f"{path} has no header")
    if len({name.lower() for name in names}) < len(names):
        raise InputError(f"{path}: the header names a column twice")
    return names


def _require_well_formed(
    lines: DataFrame, width: int | None, allow_short: bool, record_bytes: int
) -> None:
    """Raise on the first malformed record, since a missing quote can cause cascading errors."""
    misquoted = f"""contains(closed, '"') AND closed NOT RLIKE {literal(_VALID_QUOTING_PATTERN)}"""
    expected = literal(width)
    is_valid_line = (
        f"starts AND ends AND commas + 1 <=> {expected} AND NOT ({misquoted})"
    )
    error_expr = case_when(
        [
            (
                f"bool_or({misquoted}) OR NOT bool_or(ends)",
                "'has an unclosed or misplaced quote'",
            ),
            (
                f"sum(octet_length(text)) > {record_bytes}",
                f"'is longer than {record_bytes} bytes'",
            ),
            (
                f"sum(commas) >= {expected} OR sum(commas) + 1 < {expected} AND NOT {allow_short}",
                f"concat('has ', sum(commas) + 1, ' fields instead of {width}')",
            ),
        ]
    )
    agg_exprs = {"line_no": "min(line_no)", "fault": error_expr}
    records = aggregate(
        lines.filter(f"NOT ({is_valid_line})"), ["file", "record_no"], agg_exprs
    )
    if error := records.filter("fault IS NOT NULL").orderBy("file", "line_no").first():
        raise InputError(
            f"{error.file}: the record at line {error.line_no} {error.fault}"
        )


def _parse_records(
    records: DataFrame, fields: Sequence[StructField], dialect: Mapping[str, str | bool]
) -> DataFrame:
    """Parse each record's text into a typed ``fields`` struct.

    Doubles are read as strings and cast, since Spark's parser accepts few spellings of infinity.
    """
    double_cols = [field.name for field in fields if field.dataType == DoubleType()]
    read_fields = (
        StructField(f.name, StringType()) if f.name in double_cols else f
        for f in fields
    )
    schema = (
        StructType([*read_fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
        .toNullable()
        .toDDL()
    )
    padded_text = F.expr(f"text || repeat(',', {len(fields) - 1} - commas)")
    options = {
        **dialect,
        "header": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed = records.withColumn("read", from_csv(padded_text, schema, options))

    strings = f"CAST({array_of(f'read.{quote(name)}' for name in double_cols)} AS array<string>)"
    typed = with_columns(
        parsed, {"texts": strings, "doubles": "try_cast(texts AS array<double>)"}
    )
    values = {field.name: f"read.{quote(field.name)}" for field in fields}
    values |= {name: f"doubles[{index}]" for index, name in enumerate(double_cols)}
    cast_failed = "size(array_compact(texts)) > size(array_compact(doubles))"
    message = (
        "file || ': the record at line ' || first_line || ' has an unreadable value'"
    )
    checks = [
        (
            f"read.{_CORRUPT_RECORD_COLUMN} IS NOT NULL OR {cast_failed}",
            f"raise_error({message})",
        )
    ]
    validated = case_when(
        checks, otherwise=f"struct({', '.join(alias_expressions(values))})"
    )
    return typed.selectExpr(
        "file", "record_no", "first_line", "n_lines", f"{validated} AS fields"
    )
