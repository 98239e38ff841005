"""Jobs with default output places continue where an earlier session stopped."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

JOBS = """
import json, sys
from fieldwatch.plans import exports, messages, streams
from fieldwatch.session import build_session, work_path

folder, shared, day = sys.argv[1:]
spark = build_session("one-session", master="local[2]", conf={
    "spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "4"})
messages.form_submission_digest(spark, folder)
exports.metadata_snapshot_write(spark, folder, run_date=day)
history = spark.read.parquet(work_path(spark, "history", "participants_hist"))
days = history.select("run_date").distinct().count()
events = streams.failed_status_stream(spark, folder).count()
alerts = streams.failure_alert_stream(spark, folder).count()
outbox = spark.read.option("recursiveFileLookup", True).parquet(work_path(spark, "outbox"))
print(json.dumps([outbox.count(), days, events, alerts]))
spark.stop()
"""


def test_second_session_continues_the_first(data_dir, tmp_path):
    def session(day: str) -> list[int]:
        done = subprocess.run([sys.executable, "-c", JOBS, f"{data_dir}/sf0.001", str(tmp_path), day], text=True,
                              cwd=Path(__file__).parents[1], capture_output=True, check=True, timeout=150)
        return json.loads(done.stdout.splitlines()[-1])

    digests, days, events, alerts = session("2024-02-01")
    assert digests == days == 1 and events and alerts
    assert session("2024-02-02") == [1, 2, events, alerts]
