"""Monitoring jobs over a folder of tables that return their result without writing outputs.

Two have side effects inside the session: ``clean_form_load`` registers one
temporary view per form file, and ``household_member_components`` checkpoints
its rounds to the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.functions.dates import iso_date
from fieldwatch.operators import (anomalies, consent, households, history_pages, person_ids, recovery, runs, status,
                                  submissions, visits)
from fieldwatch.operators.reports import failure_report as _failure_report
from fieldwatch.sources.tables import load

# ---- anomalies -------------------------------------------------------------


def anomaly_completion(spark: SparkSession, folder: str, exclude=anomalies.EXCLUDED_FORMS) -> DataFrame:
    """Per form: distinct anomalies detected and resolved, and the resolved share."""
    return anomalies.anomaly_completion(load(spark, folder, "anomaly_detections"),
                                        load(spark, folder, "anomaly_resolutions"), exclude)


def anomaly_burn_rate(spark: SparkSession, folder: str, exclude=anomalies.EXCLUDED_FORMS) -> DataFrame:
    """Study totals of detected and resolved anomalies, and the burn rate."""
    return anomalies.anomaly_burn_rate(load(spark, folder, "anomaly_detections"),
                                       load(spark, folder, "anomaly_resolutions"), exclude)


def top_anomaly_types(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k anomaly types with most distinct anomalies."""
    return anomalies.top_anomaly_types(load(spark, folder, "anomaly_detections"), k)


def top_anomaly_workers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k workers with most distinct anomalies reported to them."""
    return anomalies.top_anomaly_workers(load(spark, folder, "anomaly_detections"), k)


def unresolved_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog of detected anomalies without any resolution."""
    return anomalies.unresolved_anomalies(load(spark, folder, "anomaly_detections"),
                                          load(spark, folder, "anomaly_resolutions"))


def anomaly_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new and resolved anomaly ids (burn-down series)."""
    return anomalies.anomaly_daily_flow(load(spark, folder, "anomaly_detections"),
                                        load(spark, folder, "anomaly_resolutions"))


def worker_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies per hundred submissions for each worker."""
    return anomalies.worker_anomaly_rate(load(spark, folder, "form_rows"),
                                         load(spark, folder, "anomaly_detections"))

def anomaly_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days from first detection to first resolution, per form."""
    return anomalies.anomaly_resolution_times(load(spark, folder, "anomaly_detections"),
                                              load(spark, folder, "anomaly_resolutions"))

# ---- consent forms ---------------------------------------------------------


def consent_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Aged open consent-form issues of every snapshot row."""
    return consent.consent_aging(load(spark, folder, "icf_snapshots"))


def consent_aging_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Consent-form aging with efficacy labels on efficacy issues."""
    return consent.consent_aging(load(spark, folder, "icf_snapshots"), buckets=consent.CORRECTED_AGING_BUCKETS)


def consent_aging_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aged issue rows and participants per day, metric and label."""
    return consent.consent_aging_counts(consent_aging(spark, folder))


def consent_aging_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Aged open issues of the latest snapshot day."""
    return consent.consent_aging_latest(load(spark, folder, "icf_snapshots"))


def consent_issue_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of consecutive snapshot days each open consent issue lasted."""
    snapshots = load(spark, folder, "icf_snapshots")
    days = snapshots.select(iso_date("run_date").alias("run_date"))
    return consent.consent_issue_spans(consent.consent_aging(snapshots), days)


def icf_snapshot_lookup(spark: SparkSession, folder: str, run_dates=("2024-01-05", "2024-01-06")) -> DataFrame:
    """Visit and starting status of participants on chosen snapshot days."""
    return consent.icf_snapshot_lookup(load(spark, folder, "icf_snapshots"), run_dates)


def icf_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Consent status changes between consecutive snapshots of a participant."""
    return consent.icf_status_transitions(load(spark, folder, "icf_snapshots"))

# ---- forms and submissions -------------------------------------------------


def form_file_listing(spark: SparkSession, folder: str, prefix: str = submissions.FORM_PREFIX) -> DataFrame:
    """Stored files under a prefix with name and size."""
    return submissions.file_listing(load(spark, folder, "form_files"), prefix)


def form_files_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Main form data files with their form id."""
    return submissions.selected_form_files(load(spark, folder, "form_files"))


def submission_summary(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF) -> DataFrame:
    """Per active form file: total, today's and past-week submissions."""
    return submissions.submission_summary(load(spark, folder, "form_rows"), load(spark, folder, "form_files"), as_of)


def form_file_row_counts(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF) -> DataFrame:
    """Submission counts for every selected form file."""
    return submissions.form_file_row_counts(load(spark, folder, "form_rows"), load(spark, folder, "form_files"),
                                            as_of)


def form_rows_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the selected form files with typed visit dates."""
    return submissions.parse_form_rows(load(spark, folder, "form_rows"), load(spark, folder, "form_files"))


def submission_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily submissions per form file."""
    return submissions.submission_daily_counts(load(spark, folder, "form_rows"), load(spark, folder, "form_files"))


def late_submissions(spark: SparkSession, folder: str, max_days: int = 2) -> DataFrame:
    """Submissions received long after their visit date."""
    return submissions.late_submissions(load(spark, folder, "form_rows"), max_days)


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Submission keys on several rows, with copies and versions."""
    return submissions.duplicate_submissions(load(spark, folder, "form_rows"))


def top_workers_p7d(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF) -> DataFrame:
    """The ten workers with most submissions in the past seven days."""
    return submissions.top_workers_p7d(load(spark, folder, "form_rows"), as_of)


def form_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and fill counts of each answer field per form file."""
    return submissions.form_field_profile(load(spark, folder, "form_rows"))


def approx_submission_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile upload delay per form file."""
    return submissions.submission_delay_quantiles(load(spark, folder, "form_rows"))

def stale_form_files(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Form files without visits in the last ``days`` days."""
    return submissions.stale_form_files(load(spark, folder, "form_rows"), load(spark, folder, "form_files"),
                                        as_of, days)


def submission_upload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts and upload delay per form file and hour of day."""
    return submissions.submission_upload_profile(load(spark, folder, "form_rows"), load(spark, folder, "form_files"))


def worker_daily_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily submissions per fieldworker."""
    return submissions.worker_daily_submissions(load(spark, folder, "form_rows"))

# ---- households and roster -------------------------------------------------


def household_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people per household in the safety member group."""
    return households.household_size(load(spark, folder, "form_rows"), load(spark, folder, "member_rows"))


def household_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Households per household size."""
    return households.household_size_distribution(household_size(spark, folder))


def participant_status(spark: SparkSession, folder: str) -> DataFrame:
    """Roster safety status of every listed safety member."""
    return households.participant_status(load(spark, folder, "member_rows"), load(spark, folder, "participants"))


def orphan_member_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows whose parent submission is missing."""
    return households.orphan_member_rows(load(spark, folder, "member_rows"), load(spark, folder, "form_rows"))


def members_missing_from_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Listed person ids unknown to the roster."""
    return households.members_missing_from_roster(load(spark, folder, "member_rows"),
                                                  load(spark, folder, "participants"))


def participants_not_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Roster ids that no member group lists."""
    return households.participants_not_listed(load(spark, folder, "participants"), load(spark, folder, "member_rows"))


def roster_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Roster ids on several rows and whether their safety status disagrees."""
    return households.roster_duplicates(load(spark, folder, "participants"))


def household_member_components(spark: SparkSession, folder: str) -> DataFrame:
    """Households linked through shared people, as connected components."""
    links = households.household_links(load(spark, folder, "form_rows"), load(spark, folder, "member_rows"))
    return households.household_components(links)


def approx_distinct_members_per_form(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct people per member-group file."""
    return households.distinct_members_approx(load(spark, folder, "member_rows"))


def recovery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on both servers whose kept copies disagree."""
    return recovery.recovery_conflicts(load(spark, folder, "form_rows"), load(spark, folder, "restored_rows"))

# ---- workflow runs ---------------------------------------------------------


def run_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event of every fetched run history."""
    return runs.run_event_rows(load(spark, folder, "run_histories"))


def run_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every run event with the state last entered."""
    return runs.run_current_state(load(spark, folder, "run_histories"))


def run_history_capped(spark: SparkSession, folder: str, cap: int = 300) -> DataFrame:
    """The first ``cap`` events of every run."""
    return runs.run_history_capped(load(spark, folder, "run_histories"), cap)


def run_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end time of every run."""
    return runs.run_time_bounds(load(spark, folder, "run_histories"))


def step_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every task attempt's outcome with its state."""
    return runs.step_outcomes(load(spark, folder, "run_histories"))


def step_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, failures and retried runs per workflow step."""
    return runs.step_failure_counts(step_outcomes(spark, folder))


def step_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Time spent in each task state per workflow."""
    return runs.step_duration_stats(load(spark, folder, "run_histories"))


def failure_causes_top(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The commonest task error codes per workflow."""
    return runs.failure_causes_top(load(spark, folder, "run_histories"), k)


def failure_report(spark: SparkSession, folder: str, watch=status.WATCHED_PIPELINES) -> DataFrame:
    """Failure report for each failed watched run."""
    return _failure_report(load(spark, folder, "status_changes"), load(spark, folder, "run_histories"), watch)


def failed_run_histories(spark: SparkSession, folder: str, watch=status.WATCHED_PIPELINES) -> DataFrame:
    """Fetched histories of failed watched runs."""
    return status.failed_run_histories(load(spark, folder, "status_changes"), load(spark, folder, "run_histories"),
                                       watch)


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Duration and final status of every finished run."""
    return status.run_durations(load(spark, folder, "status_changes"))


def machine_daily_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of failed runs per workflow."""
    return status.machine_daily_failure_rate(run_durations(spark, folder))


def late_status_events(spark: SparkSession, folder: str, lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Late status events per workflow."""
    return status.late_status_events(load(spark, folder, "status_changes"), lag)

# ---- cleaning, detection and the form catalog -------------------------------


def form_cleaning_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned submissions: the latest version per key, typed dates, copy counts."""
    from fieldwatch.operators.cleaning import clean_submissions

    return clean_submissions(load(spark, folder, "form_rows"))


def clean_form_load(spark: SparkSession, folder: str) -> DataFrame:
    """Register every cleaned form and repeat-group file as a view; returns the table list."""
    from fieldwatch.sources.catalog import load_form_tables

    return load_form_tables(spark, load(spark, folder, "form_files"), load(spark, folder, "form_rows"),
                            load(spark, folder, "member_rows"))


def consent_verification_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from consent to verification, per snapshot day and consent form."""
    return consent.consent_verification_lag(load(spark, folder, "icf_snapshots"))


def worker_form_mix(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF) -> DataFrame:
    """Recent submissions and households per worker and form file, zeros included."""
    return submissions.worker_form_mix(load(spark, folder, "form_rows"), load(spark, folder, "form_files"), as_of)


def run_history_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Run histories put together from fetched pages, with what is missing of each."""
    return history_pages.assemble_histories(load(spark, folder, "history_pages"))


def extid_typo_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Roster ids that unknown member ids may be typing errors of."""
    return person_ids.extid_typo_matches(load(spark, folder, "member_rows"), load(spark, folder, "participants"))


def participant_status_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Consent and study status of each listed person as known on the day of the visit."""
    return visits.participant_status_at_visit(load(spark, folder, "form_rows"), load(spark, folder, "member_rows"),
                                              load(spark, folder, "icf_snapshots"))
