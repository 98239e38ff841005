"""Jobs that read files as they come: form CSV files, the site files table, and fetched run histories.

The form store is listed once, the main form files are selected from the listing
(repeat groups, sidecars and other objects are never opened), and the selected
files are read with one CSV scan per distinct header.  The counting is the same
code as for the Parquet tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.operators import digests, site_forms, submissions
from fieldwatch.plans.exports import export_parquet
from fieldwatch.plans.outbox import append_new_messages
from fieldwatch.session import source_tag, work_path
from fieldwatch.sources import storage
from fieldwatch.sources.files import list_store_files, read_csv_files
from fieldwatch.sources.histories import read_raw_histories
from fieldwatch.sources.site_files import FIELDS, read_site_files
from fieldwatch.sources.tables import load


def _store_form_rows(spark: SparkSession, folder: str, prefix: str = submissions.FORM_PREFIX):
    """(listing, rows of the selected form files) for the store below ``folder``."""
    files = list_store_files(spark, folder)
    selected = [r["path"] for r in submissions.selected_form_files(files, prefix).collect()]
    rows = read_csv_files(spark, folder, selected)
    # Forms without visits, or a store without forms, lack the column.
    return files, rows if "todays_date" in rows.columns else rows.withColumn("todays_date", F.lit(None).cast("string"))


def submission_summary_from_store(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF,
                                  active_only: bool = True) -> DataFrame:
    """Per form file in the store: total, today's and past-week submissions."""
    files, rows = _store_form_rows(spark, folder)
    return submissions.submission_summary(rows, files, as_of, active_only)


def form_submission_digest_from_store(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF,
                                      outbox: str | None = None) -> DataFrame:
    """Queue the daily form digest computed from the store's CSV files."""
    summary = submission_summary_from_store(spark, folder, as_of)
    message = digests.form_submission_digest(summary, as_of)
    return append_new_messages(message, outbox or work_path(spark, "outbox", source_tag(folder)))


def run_histories_from_json(spark: SparkSession, folder: str, multi_line: bool = False) -> DataFrame:
    """Run histories fetched as JSON files, in the layout of the table that reports and alerts read."""
    return read_raw_histories(spark, folder, multi_line)


def _site_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_site_files(load(spark, folder, "site_files"))


def form_store_load(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the form files of all sites into one table of records.

    The stored table tells the kind of each row: ``record``, ``header``, or ``surplus`` for the path and number
    of records with more values than their header, which are set aside and not returned.
    """
    loaded = export_parquet(_site_records(spark, folder), table or work_path(spark, "site_records", source_tag(folder)))
    return loaded.where("kind = 'record'").drop("kind")


def _file_versions(files: DataFrame) -> DataFrame:
    """One digest per path; a path that comes several times has one digest of all its contents."""
    contents = files.select("path", F.sha2(F.coalesce("content", F.lit("")), 256).alias("digest"))
    return contents.groupBy("path").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("digest")), ","), 256).alias("version"))


def refresh_site_records(files: DataFrame, table: str) -> DataFrame:
    """Bring the table of records up to date with a delivery of site files, parsing only new and changed ones.

    ``files`` is the whole delivery (path, content).  The ledger in ``table`` knows the digest of each file and the
    delivery that brought it; deliveries without new content take no number.  A record counts as long as the ledger
    names its file and delivery, so the rows of changed and missing files go without any rewriting.  The ledger is
    replaced last: a run that fails before leaves the table as it was, and the next one does its work again.
    """
    spark = files.sparkSession
    ledger, listed = f"{table}/ledger", f"{table}/listed/{uuid.uuid4().hex}"
    versions, number = _file_versions(files), 1
    first = not storage.exists(spark, ledger)
    if first:
        versions = versions.withColumn("delivery", F.lit(number))
    else:
        known = spark.read.parquet(ledger)
        number += known.agg(F.max("delivery")).first()[0] or 0
        versions = versions.join(known, ["path", "version"], "left").withColumn("delivery", F.coalesce("delivery", F.lit(number)))
    versions.write.partitionBy("delivery").parquet(listed)
    # Read from its own folder, the list of new files has a known size: if small, it is broadcast and no content is shuffled.
    new = f"{listed}/delivery={number}"
    if first or storage.exists(spark, new):
        changed = files if first else files.join(spark.read.parquet(new).select("path"), "path", "left_semi")
        (read_site_files(changed).withColumn("delivery", F.lit(number)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{table}/records"))
    export_parquet(spark.read.schema("path string, version string, delivery int").parquet(listed), ledger)
    return site_records(spark, table)


def site_records(spark: SparkSession, table: str) -> DataFrame:
    """The records of all files in the latest delivery, with the delivery that brought each file's content."""
    rows = spark.read.schema(f"path string, fid string, kind string, record bigint, fields {FIELDS}, delivery int").parquet(f"{table}/records")
    current = spark.read.parquet(f"{table}/ledger").select("path", "delivery")
    return (rows.where("kind = 'record'").join(current, ["path", "delivery"], "left_semi")
            .select("path", "fid", "record", "fields", "delivery"))


def form_schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of each form over the files of all sites."""
    return site_forms.schema_catalog(_site_records(spark, folder))


def household_moves(spark: SparkSession, folder: str) -> DataFrame:
    """People listed in two or more households, with their visits in each."""
    return site_forms.household_moves(_site_records(spark, folder))
