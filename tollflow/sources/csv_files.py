"""Read and write headerless transit CSV in the column order of :data:`tollflow.schemas.TRANSIT`.

A logical file is either a plain file or a ``file_name=<name>`` directory of part files, which
allows parallel writes. Files are read as text lines, validated, split and cast to the schema.
Spark's CSV parser would silently repair stray quotes, drop extra fields and NUL characters, and
lose a record that ends in a doubled quote.

Files are identified by their path relative to the input directory. In externally delivered files,
each line is one record, so a stray quote corrupts only that line. Files exported by this module
are correctly quoted, so their records may span multiple lines.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructField

from tollflow import folders, schemas
from tollflow.functions.days import format_date, parse_date
from tollflow.functions.transits import travel_seconds_from_text
from tollflow.operators.transits import with_clock_text
from tollflow.sources.landing import FETCH_COLUMN

# Maximum number of records per exported part file.
RECORDS_PER_PART = 250_000

# Regexes for the CSV format. They never backtrack, so matching is linear in the line length.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_INSIDE_QUOTES}"|[^",]*+)'
_INTEGER = r"(?:-?[0-9]++(?:\.0)?+)?+"
_INTEGER_FIELD = f'(?:"{_INTEGER}"|{_INTEGER})'
_INTEGER_COLUMNS = [
    field.name for field in schemas.TRANSIT if field.dataType == schemas.BIGINT
]
# Some files have a 16th field. It is ignored because the travel time is always recomputed.
_COLUMNS = [*schemas.TRANSIT.names, "ignored"]
# Trailing fields may be omitted.
_WELL_FORMED = r"\A{}\z".format(
    r"(?:,|\z)".join(
        _INTEGER_FIELD if name in _INTEGER_COLUMNS else _FIELD for name in _COLUMNS
    )
)
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_OVERLONG = rf"\A(?:{_FIELD},){{{len(_COLUMNS)}}}"
_CONTENT_AFTER_COMMA = f',"?+((?<="){_INSIDE_QUOTES}|[^",]*+)'
_PARTS_PREFIX = "file_name="
_EXPORTED_PART = rf"/{_PARTS_PREFIX}[^/]*/part-[^/]*\.csv\z"

_EXPORT_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory, returning ``file_name`` and ``line_text`` for each record."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return assemble_records(_with_source_file(text_df, path))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from ``folder``, regardless of file age, for :func:`assemble_records`."""
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return _with_source_file(reader.text(folder, lineSep="\n"), folder)


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble LF-delimited lines into CSV records with ``file_name`` and ``line_text``.

    Only lines from exported files are shuffled, with each part file going to a single task. No row
    holds more than one record.
    """
    line = col("line_text")
    is_exported = col("part").rlike(_EXPORTED_PART)
    split_on_cr = when(line.contains("\r"), split(btrim(line, lit("\r")), "\r"))
    delivered_df = lines_df.where(~is_exported).select(
        "file_name", explode(split_on_cr.otherwise(array(line))).alias("line_text")
    )
    position = struct("block", monotonically_increasing_id())
    quote_count = length(line) - length(replace(line, lit('"')))
    running_window = Window.partitionBy("part").orderBy("place")
    sorted_lines = sort_array(collect_list(struct("place", line)))
    exported_df = (
        lines_df.where(is_exported)
        .withColumns({"place": position, "quotes": quote_count})
        .withColumn(
            "opens", (F.sum("quotes").over(running_window) - col("quotes")) % 2 == 0
        )
        .withColumn("record", count_if("opens").over(running_window))
        .groupBy("part", "record", "file_name")
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )
    return delivered_df.unionByName(exported_df.select("file_name", "line_text"))


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files and directories under ``path`` that Spark skips, as rejected-line rows.

    Spark skips names starting with ``_`` or ``.``. ``_SUCCESS`` markers are not reported.
    """
    names = [
        name
        for name in folders.list_hidden_paths(spark, path)
        if not name.endswith("_SUCCESS")
    ]
    return spark.range(1, numPartitions=1).select(
        explode(lit(names).cast("array<string>")).alias("file_name"),
        lit(None).cast("string").alias("line_text"),
        lit("hidden_file").alias("reason"),
    )


def write_lines(lines_df: DataFrame, folder: str, *parent_partition_cols: str) -> None:
    """Write ``line_text`` as text, partitioned by ``parent_partition_cols`` and ``file_name``.

    Each task writes one part file per logical file. Loads do not depend on part file order.
    """
    partition_cols = [*parent_partition_cols, "file_name"]
    sorted_df = lines_df.sortWithinPartitions(*partition_cols, "line_no")
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(folder)


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into raw transit rows, keeping ``file_name``.

    Lines with an invalid date or time are kept: the transit occurred even if it cannot be timed.
    """
    line = col("line_text")
    return (
        _with_parsed_fields(lines_df.where((line != "") & line.rlike(_WELL_FORMED)))
        .where(~_has_integer_overflow())
        .select(
            "file_name",
            *[_cast_field(field).alias(field.name) for field in schemas.TRANSIT],
        )
        .withColumn("travel_seconds", travel_seconds_from_text())
    )


def rejected(lines_df: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed, each with a rejection ``reason``.

    Only lines that are malformed or have enough consecutive digits to overflow are split.
    """
    line = col("line_text")
    is_malformed = ~line.rlike(_WELL_FORMED)
    reason = (
        when(~line.rlike(_WELL_QUOTED), "bad_quotes")
        .when(line.rlike(_OVERLONG), "too_many_fields")
        .otherwise("bad_integer")
    )
    return (
        _with_parsed_fields(lines_df.where(is_malformed | line.rlike("[0-9]{19}")))
        .where(is_malformed | _has_integer_overflow())
        .select("file_name", "line_text", reason.alias("reason"))
    )


def write_transits(log: DataFrame, folder: str) -> None:
    """Export log rows to a new ``folder`` as one logical CSV file per date, sorted by time.

    The sort uses range partitioning, so reading part files in name order preserves the row order.
    Line breaks in work keys are preserved by quoting.
    """
    name = concat(lit("transits_"), format_date(col("transit_date")), lit(".csv"))
    sorted_df = log.withColumn("file_name", name).orderBy(
        "file_name", "transit_secs", "source_index"
    )
    (
        with_clock_text(sorted_df)
        .withColumn("entry_date", format_date(col("entry_date")))
        .select(*schemas.TRANSIT.names, "file_name")
        .write.options(maxRecordsPerFile=RECORDS_PER_PART, **_EXPORT_OPTIONS)
        .partitionBy("file_name")
        .csv(folder)
    )


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add a string column for each CSV field, with enclosing quotes removed."""
    line = col("line_text")
    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CONTENT_AFTER_COMMA), 1
    )
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    columns = [
        get("fields", i).alias(name) for i, name in enumerate(schemas.TRANSIT.names)
    ]
    # The generator blocks predicate pushdown, so the split runs once per line, not once per filter.
    return lines_df.withColumn("fields", fields).select(
        "*", inline(array(struct(*columns)))
    )


def _has_integer_overflow() -> Column:
    """Return a condition that is true if any integer in a well-formed line overflows 64 bits."""
    overflow_checks = [
        (octet_length(name) > 18) & _cast_field(schemas.TRANSIT[name]).isNull()
        for name in _INTEGER_COLUMNS
    ]
    return coalesce(reduce(or_, overflow_checks), lit(False))


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    if field.dataType == schemas.BIGINT:
        return substring_index(text, ".", 1).try_cast("long")
    if field.dataType == schemas.DATE:
        return parse_date(text)
    return when(text != "", replace(text, lit('""'), lit('"')))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _with_source_file(text: DataFrame, root: str) -> DataFrame:
    """Add source file metadata. Paths are URI-encoded, so partition values are decoded twice."""
    path = col("_metadata.file_path")
    root_uri = substring_index(
        path, "/", folders.get_path_depth(text.sparkSession, root)
    )
    subpath = substr(path, length(root_uri) + 2)
    rel_path = when(subpath == "", col("_metadata.file_name")).otherwise(subpath)
    source_path = when(
        rel_path.startswith(f"{FETCH_COLUMN}="), _substring_after(rel_path, "/")
    ).otherwise(rel_path)
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    prefix = when(
        source_path.contains(_PARTS_PREFIX),
        substring_index(source_path, _PARTS_PREFIX, 1),
    )
    multipart_name = concat_ws(
        "", prefix, _percent_decode(_substring_after(parent_dir, "="))
    )
    file_name = when(parent_dir.startswith(_PARTS_PREFIX), multipart_name).otherwise(
        source_path
    )
    return text.select(
        _percent_decode(file_name).alias("file_name"),
        col("value").alias("line_text"),
        path.alias("part"),
        col("_metadata.file_block_start").alias("block"),
    )


def _substring_after(text: Column, delimiter: str) -> Column:
    return substr(text, instr(text, delimiter) + 1)
