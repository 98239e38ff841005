"""History pages, mistyped person ids, statuses at visits and failed exports, on rows made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from fieldwatch.operators.history_pages import assemble_histories
from fieldwatch.operators.person_ids import extid_typo_matches
from fieldwatch.operators.runs import run_time_bounds, step_outcomes
from fieldwatch.plans.exports import export_parquet
from fieldwatch.sources import storage

RUN = "arn:aws:states:eu-west-1:000000000000:execution:nightly:{}"
PAGES = "execution_arn string, page int, fetched_at string, response string"


def history(n, last="ExecutionSucceeded"):
    """``n`` events: a task step after the start, and the run's end if there is one."""
    out = [{"id": i, "previousEventId": i - 1, "type": "TaskSucceeded", "timestamp": f"2024-01-01T03:{i % 60:02}:00.000000+03:00"}
           for i in range(1, n + 1)]
    out[0]["type"] = "ExecutionStarted"
    if n > 2:
        out[1] |= {"type": "TaskStateEntered", "stateEnteredEventDetails": {"name": "Load", "input": "{}"}}
    if last:
        out[-1]["type"] = last
    return out


def page(run, number, day, events, more=False):
    return RUN.format(run), number, f"2024-01-{day:02} 00:00:00", json.dumps({"events": events} | ({"nextToken": "t"} if more else {}))


def assembled(spark, rows):
    pages = spark.createDataFrame(rows, PAGES).selectExpr("execution_arn", "page", "cast(fetched_at as timestamp) fetched_at", "response")
    return assemble_histories(pages.repartition(3))


def test_pages_become_whole_histories(spark):
    whole = history(250)
    cut = page("cut", 2, 2, whole[100:200], True)
    rows = [
        # Fetched while going on, then again in full; the second page came twice.
        page("twice", 1, 1, history(130, None)[:100], True), page("twice", 2, 1, history(130, None)[100:]),
        page("twice", 1, 2, whole[:100], True), page("twice", 2, 2, whole[100:200], True), page("twice", 2, 2, whole[100:200], True),
        page("twice", 3, 2, whole[200:]),
        page("cut", 1, 2, whole[:100], True), (*cut[:3], cut[3][:-40]), page("cut", 3, 2, whole[200:]),
        page("going", 1, 1, history(3, None)), page("more", 1, 1, history(100, None), True),
        (RUN.format("error"), 1, "2024-01-01 00:00:00", '{"error": "ThrottlingException", "message": "slow down"}'),
        (RUN.format("text"), 1, "2024-01-01 00:00:00", "502 Bad Gateway"), (RUN.format("text"), 2, "2024-01-01 00:00:00", ""),
        (None, 1, "2024-01-01 00:00:00", "{}"),
    ]
    runs = assembled(spark, rows)
    got = {r.execution_arn.rsplit(":", 1)[1]: ([e.id for e in r.events], r.finished, [tuple(m) for m in r.missing], r.complete,
                                               r.unreadable_pages) for r in runs.collect()}
    assert got == {
        "twice": (list(range(1, 251)), True, [], True, 0),
        "cut": ([*range(1, 101), *range(201, 251)], True, [(101, 200)], False, 1),
        "going": ([1, 2, 3], False, [], False, 0),
        "more": (list(range(1, 101)), False, [(101, None)], False, 0),
        "error": ([], False, [(1, None)], False, 1),
        "text": ([], False, [(1, None)], False, 2)}
    # The other run jobs read the result as it is.
    steps = step_outcomes(runs.where("complete")).collect()
    assert len(steps) == 247 and {(s.pipeline, s.step, s.status) for s in steps} == {("nightly", "Load", "Succeeded")}
    bounds = run_time_bounds(runs.where("complete")).selectExpr("string(start_ts)", "string(end_ts)").first()
    assert tuple(bounds) == ("2024-01-01 00:01:00", "2024-01-01 00:10:00")
    assert runs.where("complete").first().state_machine_arn == "arn:aws:states:eu-west-1:000000000000:stateMachine:nightly"
    assert assembled(spark, []).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_any_lost_pages_are_reported(spark, seed):
    rng = random.Random(seed)
    rows, expected = [], {}
    for run in range(40):
        n = rng.randint(1, 60)
        events, held, known = history(n), set(), 0
        for fetch in range(rng.randint(1, 3)):
            upto = n if rng.random() < 0.6 else rng.randint(1, n)
            for k in range(0, upto, 10):
                last, lost = min(k + 10, upto), rng.random() < 0.3
                one = page(run, k // 10 + 1, fetch + 1, events[k:last], last < upto)
                if lost:
                    one = (*one[:3], one[3][:rng.randint(0, len(one[3]) - 1)])
                else:
                    held |= set(range(k + 1, last + 1))
                    known = max(known, last + (last < upto))
                rows.append(one)
        known = known or 1
        expected[RUN.format(run)] = (sorted(held), [i for i in range(1, known + 1) if i not in held])
    for r in assembled(spark, rows).collect():
        ids, lost = expected[r.execution_arn]
        assert [e.id for e in r.events] == ids
        assert [i for m in r.missing for i in range(m.first, (m.last or m.first) + 1)] == lost
        assert r.complete == (r.finished and not lost)


def one_edit(a, b):
    """Whether inserting, leaving out or replacing one character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_typing_errors_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    ids = ["".join(rng.choices("AB1é😀", k=rng.randint(1, 5))) for _ in range(500)]
    members = [None, "", "  ", "a", " ab1 ", *ids[:300], *[x.lower() for x in ids[:40]]]
    roster = [None, "", "AB", "AB", *ids[250:]]
    got = extid_typo_matches(spark.createDataFrame([(x,) for x in members], "extid string"),
                             spark.createDataFrame([(x,) for x in roster], "extid string")).collect()

    def plain(x):
        return "".join(c.upper() if "a" <= c <= "z" else c for c in (x or "").strip(" "))

    known = {plain(x) for x in roster} - {""}
    listed = [plain(x) for x in members if plain(x) and plain(x) not in known]
    assert {tuple(r) for r in got} == {(u, k, listed.count(u)) for u in set(listed) for k in known if one_edit(u, k)}
    assert len(got) == len({(r.extid, r.roster_extid) for r in got}) > 50


def test_failed_swap_puts_the_old_export_back(spark, scratch, monkeypatch):
    prefix = f"{scratch}/out/roster"
    export_parquet(spark.range(3), prefix)
    rename = storage.rename

    def failing(session, source, target):
        if "_staging" in source:
            raise OSError("no space left")
        rename(session, source, target)

    monkeypatch.setattr(storage, "rename", failing)
    with pytest.raises(OSError, match="no space"):
        export_parquet(spark.range(50), prefix)
    assert spark.read.parquet(prefix).count() == 3
    with pytest.raises(OSError, match="no space"):   # nothing to put back
        export_parquet(spark.range(50), f"{scratch}/out/other")
