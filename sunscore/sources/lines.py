"""Parsing of delivered CSV lines into typed samples.

Files sent as text arrive one row per line (``delivery_id, line_no, line``);
the delivery record supplies station, kind and channel. A line is split on
commas; each field is stripped of surrounding white space, a leading
byte-order mark and a trailing carriage return, and must read as a float
(``nan``, ``inf`` and ``-9999`` are values). Extra fields are ignored and
empty lines skipped; any other line is rejected with a reason.

Everything is a column expression, so parsing runs inside whole-stage
codegen next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunscore.plans.storage import materialize

# Field layout of each file kind, in file order.
LAYOUTS = {
    "irradiance": ("day", "day_frac", "variability", "irradiance"),
    "ratio": ("day", "day_frac", "ratio", "variability"),
    "variability": ("day", "day_frac", "variability"),
    "days": ("day",),
}
# Which layout field is the kind's measured value (none for variability and days).
VALUE_FIELD = {"irradiance": "irradiance", "ratio": "ratio"}

# A float as Python's float() reads it from these files. Runs of digits are
# taken whole, so that long junk fails after one pass.
_NUMBER = r"(?i)^[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?|inf|infinity|nan)$"


# Characters stripped from both ends of a field: white space, the byte-order
# mark and the carriage return.
_STRIP = " \t\r\n\x0b\x0c\ufeff"


# In a line of these characters alone no field needs stripping, and a cast takes
# the same fields for numbers as ``_NUMBER`` does. Most lines are such.
_PLAIN = r"^[0-9eE.,+-]*+\z"


def _number(fields: Column, i: int, plain: Column) -> Column:
    field = F.get(fields, i)
    text = F.btrim(field, F.lit(_STRIP))
    return F.when(plain, field.try_cast("double")).when(text.rlike(_NUMBER), text.try_cast("double"))


def _is_empty(line: Column) -> Column:
    return F.ltrim(line, F.lit(_STRIP)) == ""


def _with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    text = F.col(line)
    return lines.select("*", F.split(text, ",").alias("_fields"), _is_empty(text).alias("_empty"), text.rlike(_PLAIN).alias("_plain"))


def parse_layout(lines: DataFrame, names, *, line: str = "line") -> DataFrame:
    """Adds the parsed fields ``names`` and ``_status`` ('ok', 'empty',
    'too_few_fields' or 'not_a_number')."""
    parsed = _with_fields(lines, line)
    parsed = parsed.select("*", *[_number(F.col("_fields"), i, F.col("_plain")).alias(n) for i, n in enumerate(names)])
    all_numbers = F.lit(True)
    for n in names:
        all_numbers = all_numbers & F.col(n).isNotNull()
    status = (F.when(F.col("_empty"), "empty")
              .when(F.size("_fields") < len(names), "too_few_fields")
              .when(~all_numbers, "not_a_number")
              .otherwise("ok"))
    return parsed.withColumn("_status", status).drop("_fields", "_empty", "_plain")


def lines_of_kind(raw_lines: DataFrame, deliveries: DataFrame, kind: str) -> DataFrame:
    """Lines of the deliveries of ``kind`` with station and channel attached."""
    d = deliveries.where(F.lower(F.trim("kind")) == kind).select("delivery_id", "station_id", "channel")
    return raw_lines.join(d, "delivery_id")


def scan_kind_lines(raw_lines: DataFrame, deliveries: DataFrame, kind: str) -> DataFrame:
    """Parsed lines of one kind with ``_status``; see ``LAYOUTS``."""
    return parse_layout(lines_of_kind(raw_lines, deliveries, kind), LAYOUTS[kind])


def with_status(parsed: DataFrame, statuses, columns) -> DataFrame:
    """The lines whose ``_status`` is in ``statuses``, as ``columns``.

    Written as a generator over a zero- or one-element array rather than a
    filter: a filter on the computed status would be pushed below the
    projection and parse every line twice."""
    row = F.struct(*[F.col(c) for c in columns])
    kind = T.ArrayType(T.StructType([T.StructField(c, parsed.schema[c].dataType) for c in columns]))
    keep = F.col("_status").isin(*statuses)
    return parsed.select(F.inline(F.when(keep, F.array(row)).otherwise(F.array().cast(kind))))


REJECTED_COLUMNS = ("delivery_id", "line_no", "reason", "line")
REJECT_REASONS = ("too_few_fields", "not_a_number", "unknown_delivery")


def accepted(parsed: DataFrame) -> DataFrame:
    return with_status(parsed, ["ok"], [c for c in parsed.columns if c != "_status"])


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse, with their reason (empty lines are skipped)."""
    return with_status(parsed.withColumn("reason", F.col("_status")), REJECT_REASONS, REJECTED_COLUMNS)


# Columns of accepted lines, by kind.
SCAN_COLUMNS = {
    "irradiance": ("station_id", "channel", "delivery_id", "line_no", "day", "day_frac", "variability", "irradiance"),
    "ratio": ("station_id", "channel", "delivery_id", "line_no", "day", "day_frac", "ratio", "variability"),
    "variability": ("station_id", "delivery_id", "line_no", "day", "day_frac", "variability"),
    "days": ("station_id", "delivery_id", "line_no", "day"),
}


def parse_all_kinds(raw_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every line parsed by its delivery's layout; the status of lines whose
    delivery is not on record is 'unknown_delivery'."""
    d = deliveries.select("delivery_id", "station_id", "kind", "channel")
    return parse_by_kind(raw_lines.join(d, "delivery_id", "left"), ("delivery_id", "line_no"))


def parse_by_kind(lines: DataFrame, keys) -> DataFrame:
    """Every line parsed by the layout of its ``kind``, in one pass.

    Columns: ``keys``, line, station_id, kind, channel, day, day_frac, value,
    variability, _status ('unknown_delivery' for lines without a kind)."""
    joined = lines.withColumn("_k", F.lower(F.trim("kind")))
    f = [_number(F.col("_fields"), i, F.col("_plain")) for i in range(4)]
    need = (F.when(F.col("_k") == "irradiance", 4).when(F.col("_k") == "ratio", 4)
            .when(F.col("_k") == "variability", 3).when(F.col("_k") == "days", 1))
    base = _with_fields(joined).select("*", *[x.alias(f"_f{i}") for i, x in enumerate(f)])
    ok_fields = F.lit(True)
    for i in range(4):
        ok_fields = ok_fields & (F.col(f"_f{i}").isNotNull() | (need <= i))
    status = (F.when(need.isNull(), "unknown_delivery")
              .when(F.col("_empty"), "empty")
              .when(F.size("_fields") < need, "too_few_fields")
              .when(~ok_fields, "not_a_number")
              .otherwise("ok"))
    k = F.col("_k")
    return base.select(
        *keys, "line", "station_id", "kind",
        F.when(k.isin("irradiance", "ratio"), F.col("channel")).alias("channel"),
        F.col("_f0").alias("day"),
        F.when(need >= 2, F.col("_f1")).alias("day_frac"),
        F.when(k == "irradiance", F.col("_f3")).when(k == "ratio", F.col("_f2")).alias("value"),
        F.when(k == "irradiance", F.col("_f2")).when(k == "ratio", F.col("_f3"))
        .when(k == "variability", F.col("_f2")).alias("variability"),
        status.alias("_status"),
    )


INGESTED_COLUMNS = ("delivery_id", "line_no", "station_id", "kind", "channel", "day",
                    "day_frac", "value", "variability")


def without_accepted_text(parsed: DataFrame) -> DataFrame:
    """Parsed lines of which only those that are not accepted keep their text."""
    return parsed.withColumn("line", F.when(F.col("_status") != "ok", F.col("line")))


def parse_once(parsed: DataFrame) -> DataFrame:
    """Parsed lines computed now and kept, so that accepted and rejected ones can
    both be written without parsing again. Accepted lines lose their text."""
    return materialize(without_accepted_text(parsed))


def split_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted samples, rejected lines with reason) of ``parse_all_kinds``."""
    return with_status(parsed, ["ok"], INGESTED_COLUMNS), rejected(parsed)


def ingest_lines(raw_lines: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted samples, rejected lines with reason) of all delivered lines."""
    return split_lines(parse_all_kinds(raw_lines, deliveries))


def parse_error_summary(rejected_lines: DataFrame) -> DataFrame:
    """Rejected lines per delivery and reason: count and first line number."""
    return (rejected_lines.groupBy("delivery_id", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").cast("int").alias("first_line_no")))


def read_logger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files that loggers keep, as (file, line, station_id,
    kind, channel).

    ``folder`` holds a folder ``station_id=N`` per instrument, with its files at
    any depth. Their names give kind and channel, whatever their case and outer
    white space: ``irradiance_data_filter1.csv`` to 6,
    ``direct_to_diff_data_filter1.csv`` to 6 and ``variability_data.csv``. Other
    files are left out."""
    path = F.col("_metadata.file_path")
    text = spark.read.option("recursiveFileLookup", True).text(folder).select(path.alias("_path"), F.col("value").alias("line"))
    # One row per file, so that its name is taken apart once and not on every line.
    names = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    file = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    names = names.select(path.alias("_path"), F.regexp_extract(path, r".*/station_id=(-?[0-9]+)/", 1).try_cast("long").alias("station_id"), file.alias("file"))
    name = F.lower(F.btrim("file", F.lit(_STRIP)))
    numbered = r"^(irradiance|direct_to_diff)_data_filter([1-6])\.csv$"
    what = F.regexp_extract(name, numbered, 1)
    kind = (F.when(what == "irradiance", "irradiance").when(what == "direct_to_diff", "ratio")
            .when(name == "variability_data.csv", "variability"))
    known = names.select("*", kind.alias("kind"), F.regexp_extract(name, numbered, 2).try_cast("int").alias("channel")).where(
        "kind IS NOT NULL AND station_id IS NOT NULL")
    return text.join(F.broadcast(known), "_path").select("file", "line", "station_id", "kind", "channel")


# Reference SQL (DuckDB) of the line parser: every delivered line with its
# kind's layout; status as in ``parse_all_kinds``.
PARSED_LINES_SQL = r"""
WITH j AS (
  SELECT r.delivery_id, r.line_no, r.line, d.station_id, d.kind, d.channel,
         lower(trim(d.kind)) AS k,
         regexp_replace(regexp_replace(r.line, '^' || chr(65279), ''), '\r$', '') AS txt
  FROM raw_lines r JOIN deliveries d USING (delivery_id)
), f AS (
  SELECT *, string_split(txt, ',') AS parts,
         CASE k WHEN 'irradiance' THEN 4 WHEN 'ratio' THEN 4 WHEN 'variability' THEN 3 WHEN 'days' THEN 1 END AS need
  FROM j
), v AS (
  SELECT *, list_transform(parts, lambda x: CASE
              WHEN regexp_matches(regexp_replace(x, '^[\s' || chr(65279) || ']+|\s+$', '', 'g'),
                   '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]|[nN][aA][nN])$')
              THEN TRY_CAST(regexp_replace(x, '^[\s' || chr(65279) || ']+|\s+$', '', 'g') AS DOUBLE) END) AS nums
  FROM f
)
SELECT delivery_id, line_no, station_id, kind, k, channel, need, nums,
       CASE WHEN regexp_replace(txt, '[\s' || chr(65279) || ']', '', 'g') = '' THEN 'empty'
            WHEN len(parts) < need THEN 'too_few_fields'
            WHEN list_count(list_filter(nums[1:need], lambda x: x IS NOT NULL)) < need THEN 'not_a_number'
            ELSE 'ok' END AS status
FROM v WHERE need IS NOT NULL
"""

INGEST_RAW_FILES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT delivery_id, line_no, station_id, kind,
       CASE WHEN k IN ('irradiance', 'ratio') THEN channel END AS channel,
       nums[1] AS day, CASE WHEN need >= 2 THEN nums[2] END AS day_frac,
       CASE k WHEN 'irradiance' THEN nums[4] WHEN 'ratio' THEN nums[3] END AS value,
       CASE k WHEN 'irradiance' THEN nums[3] WHEN 'ratio' THEN nums[4] WHEN 'variability' THEN nums[3] END
         AS variability
FROM p WHERE status = 'ok'
"""

PARSE_ERROR_SUMMARY_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT delivery_id, status AS reason, count(*) AS n_lines, CAST(min(line_no) AS INTEGER) AS first_line_no
FROM p WHERE status IN ('too_few_fields', 'not_a_number') GROUP BY delivery_id, status
"""

SCAN_IRRADIANCE_LINES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT station_id, channel, delivery_id, line_no, nums[1] AS day, nums[2] AS day_frac,
       nums[3] AS variability, nums[4] AS irradiance
FROM p WHERE status = 'ok' AND k = 'irradiance'
"""

SCAN_RATIO_LINES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT station_id, channel, delivery_id, line_no, nums[1] AS day, nums[2] AS day_frac,
       nums[3] AS ratio, nums[4] AS variability
FROM p WHERE status = 'ok' AND k = 'ratio'
"""

SCAN_VARIABILITY_LINES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT station_id, delivery_id, line_no, nums[1] AS day, nums[2] AS day_frac, nums[3] AS variability
FROM p WHERE status = 'ok' AND k = 'variability'
"""

SCAN_DAY_LIST_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT station_id, delivery_id, line_no, nums[1] AS day FROM p WHERE status = 'ok' AND k = 'days'
"""
