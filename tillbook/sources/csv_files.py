"""Read and write raw and clean CSV files. Schemas are always explicit, never inferred."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tillbook.functions.csv_fields import header_positions
from tillbook.functions.dates import format_iso_date
from tillbook.functions.missing import MISSING_MARKERS
from tillbook.operators.cleaning import nullify_missing
from tillbook.operators.loading import parse_raw_records, parse_typed_records
from tillbook.schema import ENTITIES, REASON, Entity, Field, SchemaMismatch
from tillbook.sources import folders
from tillbook.sources.records import CsvFiles

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}
# Files with multiline fields are not splittable, so keep output files small.
_ROWS_PER_FILE = 250_000
# File extensions that Spark decompresses automatically.
COMPRESSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


def raw_paths(spark: SparkSession, raw_dir: str, entity: Entity) -> list[str]:
    """Return an export's directory (e.g. ``stores``) or files (e.g. ``Store_list.CSV.gz``)."""
    entries = folders.matching_names(spark, f"{raw_dir}/*")
    if not (names := [name for name in entries if _matches_export_name(entity, name)]):
        raise FileNotFoundError(f"{raw_dir} has no {entity.dataset} export")
    return [f"{raw_dir}/{folders.escape_glob(name)}" for name in names]


def list_unmatched_files(spark: SparkSession, raw_dir: str) -> list[str]:
    """List the paths under ``raw_dir`` that are not read as part of any export."""
    unmatched_paths = []
    for path in folders.matching_paths(spark, f"{raw_dir}/*"):
        if any(
            _matches_export_name(entity, path.rpartition("/")[2]) for entity in ENTITIES
        ):
            unmatched_paths += list_hidden_files(spark, folders.escape_glob(path))
        else:
            unmatched_paths.append(path)
    return unmatched_paths


def list_hidden_files(spark: SparkSession, dir_glob: str) -> list[str]:
    """Recursively list paths Spark ignores (``_`` or ``.`` prefix), except ``_SUCCESS`` markers."""
    hidden_paths = []
    while folders.last_matching_name(spark, f"{dir_glob}/*"):
        hidden_paths += folders.matching_paths(spark, f"{dir_glob}/[_.]*")
        dir_glob += "/[!_.]*"
    return [path for path in hidden_paths if not path.endswith("/_SUCCESS")]


def clean_path(clean_dir: str, entity: Entity) -> str:
    """Return a clean export's directory. Its name never collides with a raw export's."""
    return f"{clean_dir}/{entity.dataset}_clean"


def open_raw_files(
    spark: SparkSession, path: str | list[str], entity: Entity, multiline: bool = False
) -> CsvFiles:
    """Open a raw export. ``multiline`` allows line breaks in quoted fields."""
    return CsvFiles(spark, path, entity, len(entity.raw_fields) if multiline else None)


def read_raw_records(files: CsvFiles, entity: Entity) -> DataFrame:
    """Read all export records as unmodified strings, mapping columns by each file's header.

    Short records are ``padded`` with nulls. Unparseable records carry their ``file_path``,
    ``line_text`` and a ``reason``: ``invalid_header``, or ``malformed`` for invalid quoting or too
    many fields. The whole record is validated, regardless of which columns are selected later.
    """
    positions = header_positions(
        col("header"), [field.header for field in entity.raw_fields]
    )
    return parse_raw_records(files.records(positions=positions), entity, pad_short=True)


def read_raw_csv(
    spark: SparkSession,
    path: str | list[str],
    entity: Entity,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    multiline: bool = False,
) -> DataFrame:
    """Return the parseable rows from :func:`read_raw_records`, with missing values as null.

    Delimiter-only rows are kept. This reader has no quarantine, so an invalid header raises
    :class:`SchemaMismatch`, and malformed records are dropped and counted in a warning.
    """
    files = open_raw_files(spark, path, entity, multiline)
    require_headers(files, entity, in_every_file=True)
    df = read_raw_records(files, entity)
    if malformed_count := df.filter(isnotnull(REASON)).count():
        log.warning(
            "%s: %d malformed records are left out", entity.dataset, malformed_count
        )
    return nullify_missing(
        df.filter(isnull(REASON)).select(*entity.raw_columns), missing_markers
    )


def require_headers(files: CsvFiles, entity: Entity, in_every_file: bool) -> None:
    """Raise :class:`SchemaMismatch` unless the headers match the entity's columns.

    All files must match if ``in_every_file`` is set; otherwise one match is enough.
    """
    expected = [field.header for field in entity.raw_fields]
    is_invalid = header_positions(col("header"), expected).isNull()
    invalid = files.files.filter(is_invalid).first()
    if invalid and (in_every_file or not files.files.filter(~is_invalid).first()):
        raise SchemaMismatch(
            f"{invalid.file_path} has {invalid.header!r}, not {','.join(expected)!r}"
        )


def write_raw_csv(df: DataFrame, raw_dir: str, entity: Entity) -> None:
    """Write a raw export table to a new CSV directory, leaving its values unchanged."""
    _write(df, entity.raw_fields, f"{raw_dir}/{entity.dataset}", "errorifexists")


def write_clean_csv(df: DataFrame, clean_dir: str, entity: Entity) -> None:
    """Overwrite an entity's clean CSV output, with a header, ISO dates, 0/1 flags, empty nulls."""
    _write(df, entity.fields, clean_path(clean_dir, entity), "overwrite")


def read_clean_csv(spark: SparkSession, clean_dir: str, entity: Entity) -> DataFrame:
    """Read the output of :func:`write_clean_csv` with the types the cleaning step produces."""
    string_schema = ", ".join(f"{field.header} string" for field in entity.fields)
    reader = spark.read.schema(string_schema).options(**_CSV_OPTIONS, multiLine=True)
    df = reader.csv(clean_path(clean_dir, entity), **_STRICT_READ_OPTIONS)
    typed_cols = [col(field.header).cast(_clean_type(field)) for field in entity.fields]
    return df.select(*typed_cols).toDF(*entity.columns)


def open_clean_files(spark: SparkSession, path: str, entity: Entity) -> CsvFiles:
    """Open clean CSV files, allowing line breaks in quoted fields."""
    return CsvFiles(spark, path, entity, len(entity.fields))


def load_staging(files: CsvFiles, entity: Entity) -> DataFrame:
    """Parse files from :func:`open_clean_files` into the staging schema by column position.

    No records are dropped: invalid ones carry a ``reason``, ``file_path`` and ``line_text``.
    """
    return parse_typed_records(files.records(), entity)


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read manually maintained files, such as rulings; an invalid header or value fails the job."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, **_STRICT_READ_OPTIONS)


def _clean_type(field: Field) -> str:
    return "int" if field.dtype == "boolean" else field.dtype


def _matches_export_name(entity: Entity, name: str) -> bool:
    suffixes = "|".join(map(re.escape, COMPRESSIONS))
    pattern = rf"(?i:{entity.dataset})|(?i:{entity.dataset.removesuffix('s')}.*\.csv)(?:{suffixes})?"
    return bool(re.fullmatch(pattern, name))


def _write(df: DataFrame, fields: Sequence[Field], path: str, mode: str) -> None:
    formatters = {"date": format_iso_date, "boolean": lambda flag: flag.cast("int")}
    columns = [
        formatters.get(field.dtype, lambda value: value)(col(field.name)).alias(
            field.header
        )
        for field in fields
    ]
    writer = df.select(*columns).write.mode(mode)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)
