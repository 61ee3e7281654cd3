"""Daily CSV files dropped in the landing area, parsed as Column expressions.

Each landed file is one row whose ``content`` is a whole CSV file. Records are
split with a pattern that lets quoted fields hold commas, doubled quotes and
newlines; fields are bound to columns by the header's names, so files with a
reordered header or with only some of the nine columns load correctly.
Records that do not parse (a stray quote, a wrong field count, a bad date)
are flagged for quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.schemas import ARTICLE_COLUMNS

_QUOTED = r'"(?:[^"]++|"")*+"'
# One record: unquoted runs, quoted fields (which may span lines) or a stray
# quote, up to a line break or the end of the file.
RECORD_PATTERN = r'((?:[^"\r\n]++|' + _QUOTED + r'|")*+)(?:\r\n|\n|\r|\z)'
FIELD_PATTERN = r',(' + _QUOTED + r'|[^,"]*+)'
VALID_RECORD_PATTERN = r'^(?:' + _QUOTED + r'|[^,"]*+)(?:,(?:' + _QUOTED + r'|[^,"]*+))*+\z'

STANDARD_HEADER = list(ARTICLE_COLUMNS)
FAILED_ONLY_HEADER = ["date", "url", "title", "text", "main_image"]


def records(content) -> Column:
    """Non-empty CSV records of a file, header first."""
    content = F.col(content) if isinstance(content, str) else content
    return F.filter(F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1), lambda r: r != "")


def fields(record: Column) -> Column:
    """Field values of one record, quotes removed and doubled quotes undone."""
    # With a comma in front every field starts with one, also an empty first field.
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def parse_landed(files: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per data record of every file: ``key``, line (from 1), the nine columns, valid.

    Absent columns and empty fields are NULL; ``date`` is parsed as yyyy-MM-dd.
    """
    split = files.select(key, records("content").alias("_records"))
    with_header = split.select(key, fields(F.get("_records", 0)).alias("_header"),
                               F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"))
    exploded = with_header.select(key, "_header", F.posexplode("_data").alias("_i", "_record"))
    parsed = exploded.select(key, (F.col("_i") + 1).cast("int").alias("line"), "_header", "_record",
                             fields(F.col("_record")).alias("_fields"))

    def value(name: str) -> Column:
        at = F.array_position("_header", name).cast("int")
        return F.nullif(F.get("_fields", at - 1), F.lit(""))

    raw_date = value("date")
    out = parsed.select(
        key, "line",
        F.try_to_date(raw_date, "yyyy-MM-dd").alias("date"),
        *[value(c).alias(c) for c in ARTICLE_COLUMNS[1:]],
        raw_date.alias("_raw_date"),
        F.col("_record").rlike(VALID_RECORD_PATTERN).alias("_shape_ok"),
        (F.size("_fields") == F.size("_header")).alias("_count_ok"))
    valid = (F.col("_shape_ok") & F.col("_count_ok")
             & (F.col("_raw_date").isNull() | F.col("date").isNotNull()))
    return out.withColumn("valid", valid).drop("_raw_date", "_shape_ok", "_count_ok")


def header_layout(content) -> Column:
    """standard, reordered, failed_only, empty or other, from the header's names."""
    content = F.col(content) if isinstance(content, str) else content
    names = fields(F.get(records(content), 0))
    standard = F.array(*[F.lit(c) for c in STANDARD_HEADER])
    failed = F.array(*[F.lit(c) for c in FAILED_ONLY_HEADER])
    same_set = (F.size(names) == len(STANDARD_HEADER)) & (F.size(F.array_distinct(names)) == len(STANDARD_HEADER)) \
        & (F.size(F.array_intersect(names, standard)) == len(STANDARD_HEADER))
    return (F.when(content == "", "empty")
            .when(names == standard, "standard")
            .when(same_set, "reordered")
            .when(names == failed, "failed_only")
            .otherwise("other"))


def first_line(content) -> Column:
    content = F.col(content) if isinstance(content, str) else content
    return F.regexp_extract(content, r"^([^\r\n]*)", 1)


def latest_arrivals(files: DataFrame) -> DataFrame:
    """For each file path, its latest arrival (by arrived_at, ties larger file_id)."""
    latest = files.groupBy("file_path").agg(F.max(F.struct("arrived_at", "file_id")).alias("_m"))
    return files.join(latest.select("file_path", F.col("_m.file_id").alias("file_id")),
                      ["file_path", "file_id"], "left_semi")


def landing_file_audit(files: DataFrame) -> DataFrame:
    """One line per arrival: header, layout, records, failed records and whether replaced."""
    parsed = parse_landed(files.select("file_id", "content"))
    per_file = parsed.groupBy("file_id").agg(
        F.count("*").cast("int").alias("records"),
        F.count_if(F.col("title").isNull()).cast("int").alias("failed_records"))
    latest = files.groupBy("file_path").agg(F.max(F.struct("arrived_at", "file_id")).alias("_m"))
    shaped = files.select("file_id", "file_path", "arrived_at",
                          first_line("content").alias("header"), header_layout("content").alias("layout"))
    return (shaped.join(latest, "file_path").join(per_file, "file_id", "left")
            .select("file_id", "file_path", "header", "layout",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("failed_records", F.lit(0)).alias("failed_records"),
                    (F.struct("arrived_at", "file_id") < F.col("_m")).alias("superseded")))
