"""Corpus operators against plain Python on small tables, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from fieldwatch.llm import (digest_index, licenses, mixing, near_duplicates, pieces, quality, shards, token_files,
                            toxicity, url_templates)

DOCS = "doc_id bigint, text string, source string, row string, size string"
LONG = "long words " * 30_000
ODD = [(1, None, "a", "x", "y"), (2, "", None, None, None), (3, "one", "a", "", ""), (4, "one", "b", "", ""),
       (5, " \n\t ", "b", "", ""), (6, LONG, None, "", ""), (7, "É è ﬁ 日本 😀\r\nA", "c", "", "")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_mix_reaches_targets_and_repeats(spark, empty):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.randint(0, 90), rng.choice([None, 0.5, 2.0])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, quality double")
    got = mixing.mix_sources(docs).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in mixing.mix_sources(docs.repartition(7)).collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * r.size
    # Filling by hand: divide what is left among open sources until none runs over.
    weight, left, full = dict(zip(["a", "b", None], [5, 2, 1])), 1.5 * sum(sizes.values()), {}
    while True:
        level = (left - sum(full.values())) / sum(w for s, w in weight.items() if s not in full)
        over = [s for s in weight if s not in full and level * weight[s] > 2 * sizes[s]]
        if not over:
            break
        full |= {s: 2 * sizes[s] for s in over}
    for s in sizes:
        assert targets[s] == pytest.approx(full.get(s, level * weight[s]))
        assert abs(taken[s] - targets[s]) <= 1
    nothing = empty.select("doc_id", "source", F.lit(1).alias("size"), F.lit(1.0).alias("quality"))
    assert mixing.mix_sources(nothing).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).alias("size"),
                                    F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("quality"))
    taken = mixing.mix_sources(docs, share=0.25).groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()
    good, bad = (dict(map(tuple, taken))[k] for k in (0, 1))
    assert good > 2.5 * bad


def test_pipeline_prefers_good_documents(spark, scratch):
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.lit("a b").alias("text"))
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    mixed = corpus_pipeline.mix(spark, docs, scratch).where("source = '2'")   # the others are full and go in twice
    drawn = Counter(r.doc_id % 2 for r in mixed.collect())
    assert drawn[1] > 1.3 * drawn[0]


def test_pipeline_with_repeated_and_missing_ids(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(1, "s", "a b"), (1, "s", "a b"), (1, "s", "c d e"), (2, "s", "c d e"), (None, "s", "f"), (None, "s", "a b")]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id bigint, source string, text string"), scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, "s", "a b"), (2, "s", "c d e"), (None, "s", "f")])
    again = spark.createDataFrame([(1, "s", "a b"), (1, "s", "c d"), (None, "s", "f g")], kept.schema)
    mixed = Counter(r.text for r in corpus_pipeline.mix(spark, again, scratch).collect())
    assert set(mixed) == {"a b", "c d", "f g"} and max(mixed.values()) <= 2   # no text goes in more than twice


def test_pipeline_keeps_columns_whatever_their_names(spark, scratch):
    spark.createDataFrame([(9, 1, 1)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    names = ["doc_id", "source", "text", "row", "digest", "score", "copies", "copy", "drawn", "size"]
    rows = [(i, "s", f"text number {i} of some", *[f"{n}{i}" for n in names[3:]]) for i in range(20)]
    rows += [(90, "s", None, *["x"] * 7), (91, "s", "", *["y"] * 7), (92, "s", "text number 3 of some", *["z"] * 7)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {'bigint' if n == 'doc_id' else 'string'}" for n in names))
    for stage, kept in ((corpus_pipeline.drop_toxic, set(rows)), (corpus_pipeline.drop_near_copies, set(rows) - {rows[-1]})):
        assert {tuple(r) for r in stage(spark, docs, scratch).collect()} == kept
    once = {tuple(r) for r in corpus_pipeline.drop_copies(spark, docs, scratch).collect()}
    assert len(once) == 21 and once < set(rows)   # null counts as empty, so one of those two goes as well
    mixed = corpus_pipeline.mix(spark, docs, scratch)
    assert mixed.columns == names and {tuple(r) for r in mixed.collect()} <= set(rows)
    encoded = corpus_pipeline.encode(spark, docs, scratch)
    assert encoded.count() == len(rows) and encoded.where("size(ids) = 0").count() == 2


def test_exact_duplicates_across_batches(spark, odd, empty, scratch):
    got = {r.doc_id: r for r in digest_index.deduplicate(odd, f"{scratch}/index", 4).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {1: 2, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6, 7: 7}
    assert got[3].group_size == 2 and not got[3].kept and got[4].kept
    assert all(bytes(got[i].digest).hex() == hashlib.sha256((t or "").encode()).hexdigest() for i, t, *_ in ODD)
    later = spark.createDataFrame([(20, "one"), (21, "new"), (22, "new")], "doc_id bigint, text string")
    again = {r.doc_id: (r.keep_id, r.kept) for r in digest_index.deduplicate(later, f"{scratch}/index", 4).collect()}
    assert again == {20: (4, False), 21: (22, False), 22: (22, True)}
    assert digest_index.deduplicate(empty, f"{scratch}/other", 4).count() == 0


def linked_classes(texts, n, percent):
    sets = {}
    for i, t in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_match_comparing_all_pairs(spark, empty, n):
    rng = random.Random(n)
    made = {i: t for i, t, *_ in ODD}
    passage = " ".join(rng.choices("abcdefgh", k=40))
    for family in range(25):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(2, 150))]
        for _ in range(rng.randint(1, 8)):
            copy = [w.upper() if rng.random() < 0.1 else f"v{rng.random()}" if rng.random() < 0.03 else w for w in base]
            made[len(made) + 100] = " ".join(copy) + (f"\n{passage}" if family % 5 == 0 else "")
    docs = spark.createDataFrame([(i, t, "x") for i, t in made.items()], "doc_id bigint, text string, bucket string")
    got = near_duplicates.find_near_duplicates(docs, n, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_classes(made, n, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_near_copies_assembled_from_common_passages(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    rng = random.Random(8)
    passages = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(40)) for _ in range(12)]
    rows, expected = [], {}
    for group, chosen in enumerate(rng.sample(list(combinations(passages, 6)), 900)):
        for copy in range(3):   # similar by 0.98; texts of other groups share at most five passages, less than 0.8
            rows.append((group + 900 * copy, f"{' '.join(chosen)} v{rng.random()}"))
            expected[group + 900 * copy] = group
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(docs, 2).collect()} == expected


def test_further_links_join_classes(spark):
    roots = spark.createDataFrame([(1, 1), (4, 1), (2, 2), (5, 2), (3, 3), (6, 3)], "id bigint, root bigint").checkpoint()
    links = spark.createDataFrame([(2, 3), (2, 3), (0, 3), (8, 9)], "root_a bigint, root_b bigint").checkpoint()
    got = {tuple(r) for r in near_duplicates.join_classes(roots, links).collect()}
    assert got == {(1, 1), (4, 1), (0, 0), (2, 0), (5, 0), (3, 0), (6, 0), (8, 8), (9, 8)}


def test_pipeline_drops_near_copies_without_moving_other_texts(spark, scratch):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(i, f"{text} v{i}" if i in (3, 70) else f"text {i} of some") for i in range(100)]
    spark.createDataFrame([*rows, (None, "no id")], "doc_id bigint, text string").write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    assert {tuple(r) for r in kept.collect()} == {*rows, (None, "no id")} - {rows[70]}
    # Rows that share no bit with a dropped id reach the result by a branch of their own, without a shuffle by id.
    tree = kept._jdf.queryExecution().sparkPlan().toString().split("\n")
    assert tree[0].startswith("Union") and not any("SortMergeJoin" in line for line in tree if line.startswith(":"))


def test_quality_counts(spark, odd, empty):
    texts = dict([(i, t) for i, t, *_ in ODD if t != LONG] + [
        (10, "a b c a b c d"), (11, "x x x x x"), (12, "l1 #\n l1 #\nl1 #\n\n\nq"), (13, "p q r s\tp q r t p q r")])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for r in quality.judge_quality(docs).collect():
        t = texts[r.doc_id] or ""
        w = words(t)
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {k + d for k, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for d in range(3)}
        lines = [x for x in t.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(covered)), t
    assert quality.judge_quality(odd).count() == len(ODD) and quality.judge_quality(empty).count() == 0


def test_shards_are_even_and_gapless(spark, odd, empty):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i % 700} " * (i % 40)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("run", F.lit("kept"))
    got = shards.shard_documents(docs, 8, F.length("text")).collect()
    size, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += len(r.text)
        slots[r.shard].append(r.slot)
        places[r.text].add(r.shard)
        assert r.run == "kept"
    assert max(size.values()) - min(size.values()) <= 0.03 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == 6000
    copies, share = Counter(r.text for r in got), sum(size.values()) / 8
    assert all(len(places[t]) == 1 for t in copies if copies[t] * len(t) <= 0.01 * share)
    assert shards.shard_documents(odd, 3, F.lit(1)).count() == len(ODD)
    assert shards.shard_documents(empty, 3, F.lit(1)).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    path = vocabulary("word_bpe_49k.json")
    token_files.write_token_files(odd, f"{scratch}/tokens", path, 2)
    start = 0
    for r, (i, t, *_) in zip(token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect(), ODD):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start) == (i, start)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_marks_inside_words_stay_one_token():
    path = vocabulary("word_bpe_49k.json")
    encoder = token_files.WordEncoder(path)
    texts = ["<|endoftext|>", "see <|startoftext|>, or a<|endoftext|>b.", "<|ENDOFTEXT|> <|endoftext |>", "x|> y."]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_joined_words_keep_their_own_ids():
    path = vocabulary("word_bpe_49k.json")
    # Some letters are normalised into a letter and a mark, which then stand apart.
    texts = [" ".join(f"{a}{b}" for a in "abcdefghij" for b in ("one", "É", "字", "ß")), "İstanbul \u0958a \u0958 x\u0958 end", "ﬁ ª ǅ"]
    for some in (texts, texts[:1], texts[1:]):
        encoder = token_files.WordEncoder(path)
        for text, ids in zip(some, encoder.encode(some)):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encoding_starts_no_threads_beside_the_task():
    code = """if True:
        import os, sys
        from fieldwatch.llm import token_files
        encoder = token_files.word_encoder(sys.argv[1])
        before = len(os.listdir("/proc/self/task"))
        list(encoder.encode([" ".join(f"w{i}" for i in range(5000))]))
        print(len(os.listdir("/proc/self/task")) - before)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", code, vocabulary("word_bpe_49k.json")], env=env, capture_output=True, text=True, check=True)
    assert int(run.stdout) == 0


def test_packed_blocks_return_unchanged():
    ids = np.arange(150_000, dtype="<u4").tobytes()
    assert token_files.unpack(*token_files.pack(ids)) == ids and token_files.unpack(*token_files.pack(b"")) == b""


def test_pieces_equal_the_library_and_return(spark, odd, empty):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_documents(odd, path)
    back = {r.doc_id: r for r in pieces.decode_documents(encoded.withColumn("copy", F.col("ids")), path).collect()}
    for i, t, _, row, _ in ODD:
        assert back[i].copy == library.encode(t or "") and back[i].text == (t or "") and back[i].row == row
    machine, rng = pieces.PieceMachine(path), random.Random(3)
    for _ in range(300):
        t = "".join(rng.choices(["th", "e", "ing", " ", "  ", "\n", ".", "é", "́", "▁", "9", "x"], k=50))
        assert np.frombuffer(machine.encode(t), "<u4").tolist() == library.encode(t), t
    assert pieces.encode_documents(empty, path).count() == 0


def test_toxicity_on_documents_not_learned_from(spark, odd, empty):
    rng = random.Random(1)

    def text(toxic):
        w = [f"{a}{b}" for a, b in (rng.choices(["lor", "em", "ip", "sum", "do", "lo", "ra"], k=2) for _ in range(60))]
        for _ in range(toxic * 3):
            w.insert(rng.randint(0, 60), "grumble" + rng.choice(["", "n", "st"]))
        return " ".join(w)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    assert "grumble" in model.stems
    scored = toxicity.score_documents(docs.where("doc_id >= 400"), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    assert all(r.score < 0.5 for r in toxicity.score_documents(odd, model).collect())
    assert toxicity.fit(empty, docs).stems == ()
    assert toxicity.score_documents(empty, model).count() == 0


def test_clauses_are_told_apart():
    hits = toxicity.hit_pattern(("fool",))

    def kinds(text):
        return dict(toxicity.clause_kinds(text, hits))

    assert kinds("You fool! What a fool.") == {"aimed insult": 1, "insult": 1}
    assert kinds("They said fool, he is not a fool") == {"reported": 1, "negated": 1}
    assert kinds("I will kill you") == {"threat": 1} and kinds("no harm") == {}


def test_url_parts_rules_and_templates(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = [None, "no scheme", "http://A.Example.NET/en/1?q#f", "https://x.net/de", "http://xnet/a", "http://b.org#t",
            "http://example.net?x=/en/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id bigint, url string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, rules).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
                   2: ("a.example.net", "/en/1", "example.net/en/", "allow"), 3: ("x.net", "/de", "net/", "block"),
                   4: ("xnet", "/a", None, "allow"), 5: ("b.org", "", None, "allow"), 6: ("example.net", "", None, "allow")}
    made = [(i, f"http://h.org/{'spam' if i % 3 == 0 else 'news'}/{i}", int(i % 3 == 0) if i % 2 else None) for i in range(300)]
    judged = url_templates.judge_urls(spark.createDataFrame(made, "page_id bigint, url string, bad int"), {}).collect()
    assert {(r.template, r.verdict) for r in judged} == {("/spam/*", "block"), ("/news/*", "allow")}
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_frequent_section_beside_many_rare_ones(spark):
    for n_spam in (80, 120):   # below and above half of all pages
        made = [(i, f"http://h.org/spam/{i}", 1) for i in range(n_spam)] + [(i, f"http://h.org/u{i}/{i}", 0) for i in range(500, 600)]
        judged = url_templates.judge_urls(spark.createDataFrame(made, "page_id bigint, url string, bad int"), {}).collect()
        assert {(r.page_id < 500, r.template, r.verdict) for r in judged} == {(True, "/spam/*", "block"), (False, "/*/*", "allow")}


def test_license_notices_match_comparing_every_window(spark, odd, empty):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files"
    texts = {1: "x " * 50 + "Released\nunder the MIT license!", 2: "released under the bsd license", 3: notice, 4: None,
             5: "work is licensed under the GNU General Public License, version 3."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {(r.doc_id, r.notice): r.first_word for r in licenses.scan_licenses(docs).collect()}
    expected = {}
    for i, t in texts.items():
        def runs(text, length=5):
            w = re.findall(r"[^\W_]+", (text or "").lower())
            return [tuple(w[k:k + length]) for k in range(len(w) - length + 1)]
        for k, (_, n) in enumerate(licenses.NOTICES):
            length = min(5, len(runs(n, 1)))
            shared = set(runs(t, length)) & set(runs(n, length))
            if len(shared) >= 0.85 * len(set(runs(n, length))):
                expected[i, k] = min(runs(t, length).index(s) for s in shared)
    assert got == expected and len(got) == 3
    assert licenses.scan_licenses(odd).count() == 0 == licenses.scan_licenses(empty).count()


def test_short_notices_and_other_versions(spark):
    texts = {1: "(c) A. Writer. All rights\nreserved.", 2: "# SPDX-License-Identifier: MIT", 3: "Licensed under CC BY-NC 3.0",
             4: "all rights are reserved", 5: "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
             6: "SPDX-License-Identifier: Apache-2.0", 7: "Licensed under CC BY-NC 4.0."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(docs).collect()) == [
        (1, "all rights reserved", 3), (2, "MIT", 0), (3, "CC-BY-NC-3.0", 0), (5, "CC-BY-SA-3.0", 0), (6, "Apache-2.0", 0),
        (7, "CC-BY-NC-4.0", 0)]


def test_texts_are_converted_some_at_a_time(spark):
    """Each row gets the number of rows that were converted together with it."""
    rows = spark.range(3000).coalesce(1).selectExpr("id as doc_id", "string(id) as text")
    together = pieces._replace(rows, "text", T.StructField("n", T.IntegerType()), lambda texts: pa.array([len(texts)] * len(texts), pa.int32()))
    found = together.collect()
    assert [r.doc_id for r in found] == list(range(3000)) and max(r.n for r in found) <= pieces.ROWS
