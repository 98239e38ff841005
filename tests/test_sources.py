"""Reading form files from a file store: listing, headers per file, quoted newlines, NA tokens."""

from __future__ import annotations

import os

from fieldwatch.operators import submissions
from fieldwatch.sources.files import list_store_files, read_csv_files


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_forms_with_different_headers(spark, scratch):
    root = f"{scratch}/store"
    write(root, "clean-form/a/a.csv", "todays_date,wid\n2024-01-18,w1\n2024-01-19,w1\n2024-01-25,w2\n"
                                      "2024-01-26,w2\nNA,w3\n")
    # made-up answers with a quoted line break inside one cell
    write(root, "clean-form/b/b.csv", 'note,todays_date\n"two\nlines",2024-01-25\n')
    write(root, "clean-form/c/c.csv", "todays_date\n2024-01-01\n")
    write(root, "clean-form/d/d.csv", "todays_date,wid\n")
    write(root, "clean-form/a/a-repeat_x.csv", "todays_date\n2024-01-25\n")
    write(root, "clean-form/a/a.json", "{}")
    files = list_store_files(spark, root)
    assert sorted(r.path for r in files.collect()) == [
        "clean-form/a/a-repeat_x.csv", "clean-form/a/a.csv", "clean-form/a/a.json", "clean-form/b/b.csv",
        "clean-form/c/c.csv", "clean-form/d/d.csv"]
    selected = [r.path for r in submissions.selected_form_files(files).collect()]
    rows = read_csv_files(spark, root, selected)
    assert rows.where("path = 'clean-form/b/b.csv'").first().note == "two\nlines"
    assert rows.where("path = 'clean-form/a/a.csv' AND todays_date IS NULL").count() == 1
    counts = {r.path: (r.submissions_total, r.submissions_today, r.submissions_p7d)
              for r in submissions.form_file_row_counts(rows, files, "2024-01-25 21:00:00").collect()}
    assert counts == {"clean-form/a/a.csv": (5, 1, 3), "clean-form/b/b.csv": (1, 1, 1),
                      "clean-form/c/c.csv": (1, 0, 0), "clean-form/d/d.csv": (0, 0, 0)}


def test_empty_store_gives_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    write(scratch, "empty/readme.txt", "x")
    files = list_store_files(spark, f"{scratch}/empty")
    assert submissions.selected_form_files(files).count() == 0
    assert read_csv_files(spark, f"{scratch}/empty", []).count() == 0


def test_raw_histories_feed_the_run_jobs(spark, scratch):
    from fieldwatch.operators import runs
    from fieldwatch.sources.histories import read_raw_histories

    # made-up run history in the workflow service's field names; the second event has no id
    line = ('{"executionArn": "arn:x:states:r:0:execution:pipe:run1", "stateMachineArn": "arn:x:stateMachine:pipe", '
            '"fetchedAt": "2024-01-02T00:00:00Z", "events": ['
            '{"id": 1, "type": "ExecutionStarted", "timestamp": "2024-01-01T10:00:00Z"}, '
            '{"type": "TaskStateEntered", "timestamp": "2024-01-01T10:00:05Z", '
            '"stateEnteredEventDetails": {"name": "Extract", "input": "{}"}}, '
            '{"id": 3, "type": "TaskFailed", "timestamp": "2024-01-01T10:00:09Z", '
            '"taskFailedEventDetails": {"error": "States.Timeout", "cause": "slow"}}]}\n')
    write(scratch, "histories/part-0.json", line)
    histories = read_raw_histories(spark, f"{scratch}/histories")
    got = [(r.id, r.step, r.status) for r in runs.step_outcomes(histories).collect()]
    assert got == [(3, "Extract", "Failed")]
    assert [r.error for r in runs.failure_causes_top(histories).collect()] == ["States.Timeout"]


def test_digest_from_store_files(spark, scratch):
    import json

    from fieldwatch.plans.store import form_submission_digest_from_store, submission_summary_from_store

    root = f"{scratch}/store"
    write(root, "clean-form/safety/safety.csv", "todays_date,wid\n2024-01-25,w1\n2024-01-24,w2\n2024-01-02,w3\n")
    write(root, "clean-form/pk/pk.csv", "wid,todays_date\nw1,2024-01-20\n")
    write(root, "clean-form/safety/safety-repeat_individual.csv", "extid\nX1\n")
    summary = {r.fid: (r.submissions_total, r.submissions_today, r.submissions_p7d)
               for r in submission_summary_from_store(spark, root).collect()}
    assert summary == {"safety": (3, 1, 2), "pk": (1, 0, 1)}
    message = form_submission_digest_from_store(spark, root, outbox=f"{scratch}/box").first()
    lines = json.loads(message.payload)["text"].splitlines()
    assert lines[4].split() == ["safety", "3", "1", "2"] and lines[5].split() == ["pk", "1", "0", "1"]
