"""Parse, audit and render the CSV files in the two landing folders.

Each file has its own header, a malformed file is skipped entirely, and record position is the tiebreaker.
Spark's CSV source supports none of this: it maps columns by position and validates lines independently. Landing
files are small by design, one city each, so they are read whole and parsed with column expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StructType,
    TimestampNTZType,
)

from citylens import schemas
from citylens.functions.dates import (
    TIMESTAMP_FORMAT,
    parse_date_prefix,
    parse_timestamp_ntz,
)
from citylens.functions.evaluation import evaluate_once
from citylens.functions.numbers import parse_number

READ = "read"
IGNORED = "ignored"
UNREADABLE = "unreadable"
HISTORY_SUFFIX = "_historical.csv"

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows at any file size.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_VALID_QUOTING = rf'\A(?:(?:{_QUOTED_FIELD}|[^",\n]*+)(?:,|\r?\n|\z))*+\z'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"
_BYTE_ORDER_MARK = "\ufeff"

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def _is_snapshot_name(name: Column) -> Column:
    return (
        parse_date_prefix(name).isNotNull()
        & (F.substring(name, 11, 1) == "_")
        & name.endswith(".csv")
    )


def _is_history_name(name: Column) -> Column:
    return name.endswith(HISTORY_SUFFIX)


@dataclass(frozen=True)
class FileSpec:
    """The file name filter, schema and required columns for a landing folder."""

    label: str
    wanted: Callable[[Column], Column]
    schema: StructType
    required: tuple[str, ...]


SNAPSHOT_FILES = FileSpec(
    "current", _is_snapshot_name, schemas.SNAPSHOT_FILE, ("ville",)
)
HISTORY_FILES = FileSpec(
    "historical", _is_history_name, schemas.HISTORY_FILE, schemas.DAY_KEY
)


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` and ``records`` string arrays, or report its parse error in ``problem``."""
    content = F.col("content")
    header = F.get("lines", 0)
    parse_error = (
        F.when(~F.is_valid_utf8(content), "the file is not UTF-8")
        .when(
            content.contains('"') & ~content.rlike(_VALID_QUOTING),
            "the quoting is broken",
        )
        .when(header.isNull(), "the file has no header")
        .when(
            F.exists("lines", lambda line: F.size(line) != F.size(header)),
            "a record misfits the header",
        )
    )
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    is_valid = F.isnull("problem")
    return (
        files_df.withColumn("content", without_bom)
        .withColumn(
            "lines",
            evaluate_once(
                F.transform(
                    F.regexp_extract_all(content, F.lit(_RECORD), 0), _split_fields
                )
            ),
        )
        .withColumn("problem", parse_error)
        .select(
            "file_name",
            "problem",
            F.when(is_valid, header).alias("header"),
            F.when(is_valid, F.slice("lines", 2, F.size("lines"))).alias("records"),
        )
    )


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, DateType):
        return parse_date_prefix(text)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp_ntz(text)
    return F.when(text != "", text.try_cast(data_type))


def parse_records(files_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Explode split files to one row per record: ``file_name``, ``position``, raw ``fields`` and typed columns.

    Columns are matched by header name. Missing columns, empty fields and values that cannot be cast are null.
    Snapshots also get the run date from the file name prefix.
    """
    column_indices = [
        (F.array_position("header", name) - 1).cast("int") for name in spec.schema.names
    ]
    indexed_df = files_df.withColumn("places", evaluate_once(F.array(column_indices)))
    records = indexed_df.select(
        "file_name", "places", F.posexplode("records").alias("position", "fields")
    )
    columns = [
        _try_cast_field(F.get("fields", F.col("places")[index]), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(spec.schema)
    ]
    if spec is SNAPSHOT_FILES:
        columns.append(parse_date_prefix(F.col("file_name")).alias("date_donnees"))
    return records.select("file_name", "position", "fields", *columns)


def audit_files(names_df: DataFrame, files_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Report the status, reason and record counts for every file in a folder, given the ``split_files`` output."""

    def count_invalid_numbers(fields: Column) -> Column:
        def is_invalid_number(name: Column, text: Column) -> Column:
            return (
                name.isin(*schemas.DAILY_MEASURES)
                & (text != "")
                & parse_number(text).isNull()
            )

        return F.size(
            F.array_remove(F.zip_with("header", fields, is_invalid_number), False)
        )

    counts_df = files_df.select(
        "file_name",
        "problem",
        F.array_size("records").cast("long").alias("n_records"),
        F.aggregate(
            "records",
            F.lit(0).cast("long"),
            lambda acc, fields: acc + count_invalid_numbers(fields),
        ).alias("n_bad_numbers"),
    )
    is_ignored = ~spec.wanted(F.col("file_name"))
    is_unreadable = F.isnull("n_records")
    return names_df.join(counts_df, "file_name", "left").select(
        "file_name",
        F.when(is_ignored, IGNORED)
        .when(is_unreadable, UNREADABLE)
        .otherwise(READ)
        .alias("status"),
        F.when(is_ignored, "the name does not follow the folder's pattern")
        .when(
            is_unreadable,
            F.coalesce(
                "problem", F.lit("the file is empty, or hidden by a leading _ or .")
            ),
        )
        .alias("reason"),
        "n_records",
        "n_bad_numbers",
    )


def _render_csv(schema: StructType, records: Column) -> Column:
    lines = F.transform(records, lambda record: F.to_csv(record, _WRITE_OPTIONS))
    return F.concat_ws("\n", F.lit(",".join(schema.names)), lines, F.lit("")).alias(
        "content"
    )


def render_snapshot_files(snapshots_df: DataFrame) -> DataFrame:
    """Render each snapshot as a CSV file named ``<run date>_<ville>.csv``."""
    return snapshots_df.select(
        F.format_string(
            "%s_%s.csv", F.col("date_donnees").cast("string"), "ville"
        ).alias("file_name"),
        _render_csv(
            schemas.SNAPSHOT_FILE, F.array(F.struct(*schemas.SNAPSHOT_FILE.names))
        ),
    )


def render_history_files(extracts_df: DataFrame) -> DataFrame:
    """The file ``<slug>_historical.csv`` of each archive extract."""

    def build_record(day: Column) -> Column:
        return F.struct(
            "ville",
            *[day[name].alias(name) for name in ("date", *schemas.HISTORY_MEASURES)],
        )

    return extracts_df.select(
        F.concat("slug", F.lit(HISTORY_SUFFIX)).alias("file_name"),
        _render_csv(schemas.HISTORY_FILE, F.transform("days", build_record)),
    )
