"""The path tree of the URL filter against plain Python, reopened digest indexes, and bitmaps of shingles.

All urls and texts are made up.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

from fieldwatch.llm import digest_index, near_duplicates, url_templates

PAGES = "page_id bigint, url string, bad int"


def templates_by_hand(pages, repeats=3, deviation=2):
    """Template of each (host, segments, bad), deciding node by node."""
    templates = {i: "" for i in range(len(pages))}
    for level in range(max(len(s) for _, s, _ in pages)):
        nodes = defaultdict(lambda: defaultdict(list))
        for i, (host, segments, _) in enumerate(pages):
            if len(segments) > level:
                nodes[host, templates[i]][segments[level]].append(i)
        for branches in nodes.values():
            labels = [pages[i][2] for rows in branches.values() for i in rows if pages[i][2] is not None]
            share = sum(labels) / len(labels) if labels else None
            for name, rows in branches.items():
                own = [pages[i][2] for i in rows if pages[i][2] is not None]
                far = bool(own) and abs(sum(own) / len(own) - share) > deviation * math.sqrt(share * (1 - share) / len(own))
                for i in rows:
                    templates[i] += "/" + (name if len(rows) >= repeats and (len(branches) == 1 or far) else "*")
    return templates


def test_templates_equal_those_of_a_plain_tree(spark):
    rng = random.Random(8)
    pages = []
    for _ in range(900):
        host = rng.choice(["a.org", "a.org", "b.org"])
        segments = [rng.choice(["x", "y", "z", str(rng.randint(0, 99))]) for _ in range(rng.choice([0, 1, 3, 7]))]
        pages.append((host, segments, rng.choice([None, int("x" in segments[:5:4]), int("x" in segments[4:])])))
    rows = spark.createDataFrame([(i, f"http://{h}/{'/'.join(s)}", b) for i, (h, s, b) in enumerate(pages)], PAGES)
    got = {r.page_id: r.template for r in url_templates.judge_urls(rows, {}).collect()}
    assert got == templates_by_hand(pages)


def test_sections_that_differ_only_far_down(spark):
    made = [(i, f"http://h.org/a/b/c/d/{'spam' if i < 60 else 'news'}/{i}", int(i < 60)) for i in range(160)]
    judged = url_templates.judge_urls(spark.createDataFrame(made, PAGES), {}).collect()
    assert {(r.page_id < 60, r.template, r.verdict) for r in judged} == {
        (True, "/a/b/c/d/spam/*", "block"), (False, "/a/b/c/d/news/*", "allow")}


def test_reopened_index_knows_its_texts_under_other_settings(spark, scratch):
    texts = spark.range(200).selectExpr("id doc_id", "concat('text ', id) text")
    tables = len(spark.catalog.listTables())
    assert digest_index.deduplicate(texts, f"{scratch}/index", 4).where("kept").count() == 200
    later = texts.selectExpr("doc_id + 1000 doc_id", "text")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        assert digest_index.deduplicate(later, f"{scratch}/index").where("kept").count() == 0
        more = later.union(spark.createDataFrame([(1, "new")], later.schema))
        assert [r.doc_id for r in digest_index.deduplicate(more, f"{scratch}/index", 9).where("kept").collect()] == [1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(spark.catalog.listTables()) == tables


def test_bitmaps_rule_out_no_similar_sets():
    rng = np.random.default_rng(2)
    for size in (3, 40, 150, 700, 5000):
        first = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for kept in range(size // 2, size + 1, max(1, size // 40)):
            second = np.r_[first[:kept], rng.integers(0, 1 << 63, rng.integers(0, size - kept + 1), dtype=np.uint64)]
            counts = np.array([len(first), len(second)])
            values = np.r_[first, second]
            signature = np.hstack([near_duplicates.signatures(values, counts).view(np.uint8), near_duplicates.bitmaps(values, counts)])
            may = near_duplicates.may_overlap(signature[:1], signature[1:], counts[:1], counts[1:], 80)[0]
            similarity = kept / (size + len(second) - kept)
            assert may or similarity < 0.8
            assert not may or similarity > 0.7 or size > 500   # and it tells small sets apart
