"""Form files and submission counts.

The cleaned form store holds one file per form (``<form>.csv``), repeat-group
files (``<form>-repeat_<group>.csv``), JSON sidecars and other objects.  Jobs
count the rows of the main form files.  The file selection is a pure predicate
on the path, so it is applied to the submission rows as well: the
``startsWith`` part reaches the Parquet scan, and rows of other files are
dropped before any shuffle.  Counting happens before the join with the small
file listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.dates import (
    MICROS_PER_DAY, MICROS_PER_HOUR, day_start_micros, epoch_micros, to_utc_datetime, visit_date)
from fieldwatch.functions.text import file_name, file_stem, null_tokens
from fieldwatch.operators.versions import best_rows

FORM_PREFIX = "clean-form/"
DEFAULT_AS_OF = "2024-01-25 21:00:00"


def is_form_file(path: Column | str = "path", prefix: str = FORM_PREFIX) -> Column:
    """Main form data file: under the prefix, '.csv' in the path, no '-repeat' (case-sensitive)."""
    p = F.col(path) if isinstance(path, str) else path
    return p.startswith(prefix) & p.contains(".csv") & ~p.contains("-repeat")


def file_listing(files: DataFrame, prefix: str = FORM_PREFIX) -> DataFrame:
    """Every listed file under a prefix, with its name and size."""
    return (files.where(F.col("path").startswith(prefix))
            .select("path", file_name("path").alias("file_name"), "size_bytes"))


def selected_form_files(files: DataFrame, prefix: str = FORM_PREFIX) -> DataFrame:
    """The main form files with their form id (file stem); equal stems stay separate."""
    return files.where(is_form_file("path", prefix)).select("path", file_stem("path").alias("fid"))


def parse_form_rows(rows: DataFrame, files: DataFrame, prefix: str = FORM_PREFIX) -> DataFrame:
    """Rows of the selected files with a typed visit date and missing tokens as null."""
    listed = selected_form_files(files, prefix)
    return (rows.where(is_form_file("path", prefix))
            .join(listed, "path", "inner")
            .select("path", "fid", "key", visit_date("todays_date").alias("visit_date"),
                    "submission_date", null_tokens("wid").alias("wid"), null_tokens("hhid").alias("hhid")))


class Recent:
    """The reporting day of ``as_of`` and the start of its seven-day window.

    A row is dated today when its visit date equals as_of's UTC date, and recent
    when 00:00 UTC of its visit date is at or after as_of minus seven days (so the
    seventh day back only counts when as_of is exactly midnight, and future dates
    count).
    """

    def __init__(self, as_of: str | dt.datetime = DEFAULT_AS_OF, days: int = 7):
        self.as_of = to_utc_datetime(as_of)
        self.day = self.as_of.date()
        self.cutoff_micros = epoch_micros(self.as_of) - days * MICROS_PER_DAY

    def today(self, visit: Column) -> Column:
        return visit == F.lit(self.day)

    def recent(self, visit: Column) -> Column:
        return day_start_micros(visit) >= F.lit(self.cutoff_micros)

    def first_day(self) -> dt.date:
        """The earliest visit date that counts as recent."""
        cutoff = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=self.cutoff_micros)
        day = cutoff.date()
        return day if cutoff == dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) \
            else day + dt.timedelta(days=1)

    def text_prefilter(self, text: Column) -> Column:
        """A filter on the raw date text that every recent row passes (ISO text orders
        like its date), so it can reach the Parquet scan; ``recent`` still decides."""
        return text >= F.lit(self.first_day().isoformat())


def _counts(rows: DataFrame, window: Recent, prefix: str) -> DataFrame:
    visit = visit_date("todays_date")
    return (rows.where(is_form_file("path", prefix))
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("submissions_total"),
                 F.count_if(window.today(visit)).alias("submissions_today"),
                 F.count_if(window.recent(visit)).alias("submissions_p7d")))


COUNT_COLUMNS = ("path", "fid", "submissions_total", "submissions_today", "submissions_p7d")


def form_file_row_counts(rows: DataFrame, files: DataFrame, as_of=DEFAULT_AS_OF,
                         prefix: str = FORM_PREFIX) -> DataFrame:
    """Counts for every selected file; files without rows give zeros."""
    counts = _counts(rows, Recent(as_of), prefix)
    joined = selected_form_files(files, prefix).join(counts, "path", "left")
    return joined.select("path", "fid", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                          for c in COUNT_COLUMNS[2:]])


def submission_summary(rows: DataFrame, files: DataFrame, as_of=DEFAULT_AS_OF,
                       active_only: bool = True, prefix: str = FORM_PREFIX) -> DataFrame:
    """Per selected file: total, today's and past-week submissions; active files only by default."""
    out = form_file_row_counts(rows, files, as_of, prefix)
    return out.where(F.col("submissions_p7d") > 0) if active_only else out


def submission_daily_counts(rows: DataFrame, files: DataFrame, prefix: str = FORM_PREFIX) -> DataFrame:
    """Rows per selected file and visit date (a null date is its own group)."""
    counts = (rows.where(is_form_file("path", prefix))
              .groupBy("path", visit_date("todays_date").alias("visit_date"))
              .agg(F.count(F.lit(1)).alias("submissions")))
    return counts.join(selected_form_files(files, prefix).select("path"), "path", "left_semi")


def late_submissions(rows: DataFrame, max_days: int = 2) -> DataFrame:
    """Distinct submissions received more than ``max_days`` days after their visit day began."""
    visit = visit_date("todays_date")
    lag = F.unix_micros("submission_date") - day_start_micros(visit)
    return (rows.select("path", "key", visit.alias("visit_date"), "submission_date", lag.alias("lag"))
            .where(F.col("lag") > F.lit(max_days * MICROS_PER_DAY))
            .select("path", "key", "visit_date", "submission_date",
                    F.floor(F.col("lag") / F.lit(MICROS_PER_DAY)).cast("long").alias("days_late"))
            .distinct())


def duplicate_submissions(rows: DataFrame) -> DataFrame:
    """Keys on more than one row: copies (rows) and versions (distinct rows, nulls equal).

    Rows are first counted per version, by the hash of the whole row, so a key that
    arrives very often is spread over tasks; the versions of a key are then added up.
    """
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("key").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def top_workers_p7d(rows: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k workers with most recent submissions (repeats counted), ranked."""
    window = Recent(as_of)
    counts = (rows.where(F.col("wid").isNotNull() & window.text_prefilter(F.col("todays_date"))
                         & window.recent(visit_date("todays_date")))
              .groupBy("wid").agg(F.count(F.lit(1)).alias("submissions")))
    order = Window.orderBy(F.col("submissions").desc(), F.col("wid").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("rank", "wid", "submissions"))


def json_objects(text: Column | str) -> Column:
    """The JSON objects in a text as maps: one element if the text is exactly one object."""
    # As an element of a list, an object cannot be followed by anything unnoticed.
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})


def form_field_profile(rows: DataFrame) -> DataFrame:
    """Per file and top-level answer field: rows having it and rows where it is not JSON null.

    Text that is not exactly one JSON object contributes nothing.
    """
    answers = rows.select("path", json_objects("fields_json").alias("found")).where(F.size("found") == 1).select(
        "path", F.map_entries(F.col("found")[0]).alias("answers"))
    # A name given twice in one object is one field, filled if either value is.
    names = F.array_distinct("answers.key")
    filled = F.array_distinct(F.transform(F.filter("answers", lambda a: a["value"].isNotNull()), lambda a: a["key"]))
    fields = F.concat(F.transform(filled, lambda k: F.struct(k.alias("field"), F.lit(True).alias("filled"))),
                      F.transform(F.array_except(names, filled), lambda k: F.struct(k.alias("field"), F.lit(False).alias("filled"))))
    return (answers.select("path", F.inline(fields)).groupBy("path", "field")
            .agg(F.count(F.lit(1)).alias("rows_present"), F.count_if("filled").alias("rows_filled")))


def submission_delay_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per file: rows with a visit date and approximate median / 90th percentile upload delay (hours).

    ``percentile_approx`` keeps a fixed-size sketch per group, so a large file
    costs no more memory than a small one; its rank error is 1/accuracy.
    """
    visit = visit_date("todays_date")
    delay = (F.unix_micros("submission_date") - day_start_micros(visit)) / F.lit(float(MICROS_PER_HOUR))
    q = F.percentile_approx(F.col("delay"), [0.5, 0.9], accuracy)
    return (rows.select("path", delay.alias("delay"))
            .where(F.col("delay").isNotNull())
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("path", "rows", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))


def stale_form_files(rows: DataFrame, files: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14,
                     prefix: str = FORM_PREFIX) -> DataFrame:
    """Per selected file: last visit date, last receipt, days since the last visit and whether
    no visit falls within ``days`` days of as_of (files without dated rows are stale)."""
    day = Recent(as_of).day
    visit = visit_date("todays_date")
    last = (rows.where(is_form_file("path", prefix))
            .groupBy("path")
            .agg(F.max(visit).alias("last_visit_date"),
                 F.max(F.when(visit <= F.lit(day), visit)).alias("last_past_visit"),
                 F.max("submission_date").alias("last_submission")))
    out = selected_form_files(files, prefix).join(last, "path", "left")
    since = F.datediff(F.lit(day), F.col("last_visit_date")).cast("long")
    return out.select("path", "fid", "last_visit_date", "last_submission", since.alias("days_since_visit"),
                      # A visit dated after as_of says nothing about the days before it.
                      F.coalesce(F.datediff(F.lit(day), F.col("last_past_visit")) > days, F.lit(True)).alias("stale"))


def worker_daily_submissions(rows: DataFrame) -> DataFrame:
    """Submissions per worker and visit date (repeats counted; rows without a date or worker skipped)."""
    return (rows.select(null_tokens("wid").alias("wid"), visit_date("todays_date").alias("visit_date"))
            .where(F.col("wid").isNotNull() & F.col("visit_date").isNotNull())
            .groupBy("wid", "visit_date").agg(F.count(F.lit(1)).alias("submissions")))


def submission_upload_profile(rows: DataFrame, files: DataFrame, prefix: str = FORM_PREFIX) -> DataFrame:
    """Per selected file and UTC hour of day of receipt: receipts, rows with a visit date, and
    the mean and longest upload delay in hours (receipt minus 00:00 UTC of the visit date)."""
    visit = visit_date("todays_date")
    delay = (F.unix_micros("submission_date") - day_start_micros(visit)) / F.lit(float(MICROS_PER_HOUR))
    hour = F.floor(F.pmod(F.unix_micros("submission_date"), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    profile = (rows.where(is_form_file("path", prefix))
               .select("path", hour.cast("int").alias("hour_of_day"), delay.alias("delay"))
               .groupBy("path", "hour_of_day")
               .agg(F.count(F.lit(1)).alias("receipts"), F.count("delay").alias("dated"),
                    F.avg("delay").alias("mean_delay_hours"), F.max("delay").alias("max_delay_hours")))
    return profile.join(selected_form_files(files, prefix).select("path"), "path", "left_semi")


def worker_form_mix(rows: DataFrame, files: DataFrame, as_of=DEFAULT_AS_OF, prefix: str = FORM_PREFIX) -> DataFrame:
    """Recent submissions and households of every active worker in every active form file, zeros included.

    The active files, a part of the store's form files, are listed first and unpacked beside each worker.
    """
    window = Recent(as_of)
    recent = (rows.join(selected_form_files(files, prefix).select("path").distinct(), "path", "left_semi")
              .where(window.text_prefilter(F.col("todays_date")) & window.recent(visit_date("todays_date"))
                     & ~F.col("wid").isin("", "NA"))
              .select("wid", "path", F.when(~F.col("hhid").isin("", "NA"), F.col("hhid")).alias("hhid")))
    paths = [r.path for r in recent.select("path").distinct().collect()]
    done = recent.groupBy("wid", "path").agg(F.count(F.lit(1)).alias("submissions"),
                                             F.count_distinct("hhid").alias("households"))
    pairs = recent.select("wid").distinct().select("wid", F.explode(F.lit(paths).cast("array<string>")).alias("path"))
    return (pairs.join(done, ["wid", "path"], "left")
            .select("wid", "path", file_stem("path").alias("fid"), F.coalesce("submissions", F.lit(0)).alias("submissions"),
                    F.coalesce("households", F.lit(0)).alias("households")))


def form_history(rows: DataFrame) -> DataFrame:
    """Every version of each submission with the time from which, and until which, it was valid.

    Of versions received at the same moment one counts, and a version that changes nothing is left out.
    """
    others = ["path", "todays_date", "wid", "hhid", "fields_json"]
    versions = best_rows(rows.select("key", "submission_date", *others), ["key", "submission_date"],
                         ["todays_date", "fields_json", "path", "wid", "hhid"])
    in_order = Window.partitionBy("key").orderBy("submission_date")
    before = F.lag(F.struct(*others)).over(in_order)
    changed = versions.withColumn("changed", ~before.eqNullSafe(F.struct(*others))).where("changed")
    return changed.select("key", *others, F.col("submission_date").alias("valid_from"),
                          F.lead("submission_date").over(in_order).alias("valid_to"))
