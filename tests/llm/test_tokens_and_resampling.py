"""Packing, resampling and tokenizer alignment against plain Python, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from fieldwatch.llm import alignment, packing, resampling
from fieldwatch.llm.byte_pairs import BytePairs, Pieces

DOCS = "doc_id bigint, text string, part string, base string, score string"
TEXTS = [None, "", " ", "one", "one", "  two  spaces \n\n\tand tabs ", "É è ﬁ 日本語 😀\r\nA", "it's <|endoftext|> </s> <unk> text", "a▁b",
         "\x00 null ﻿ mark", "x" * 5000, "The same words again and again. " * 900, "don't WON'T 12 345 6789"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    more = [" ".join(rng.choices(["tree", "Haus", "élan", "and", "7", "ox,", "re-do"], k=rng.randint(1, 400))) for _ in range(150)]
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(TEXTS + more)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(BYTES))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizers_library(texts, reference):
    ours = BytePairs(vocabulary(BYTES))
    for text in filter(None, texts.values()):
        ids = ours.encode(text)
        assert ids == reference(text)
        assert ours.lengths[ids].sum() == len(text.encode())


def test_packing_returns_every_token_in_full_sequences(spark, docs, texts, reference):
    placed = packing.pack_documents(docs, vocabulary(BYTES), capacity=64)
    rows = placed.collect()
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append(r)
    for doc_id, text in texts.items():
        found = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [i for r in found for i in np.frombuffer(r.ids, "<u4")] == [*reference(text or ""), 0]
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == [sum(q.length for q in found[:k]) for k in range(len(found))]
        assert all(r.length == 64 for r in found[1:])
    whole = {r.sequence_id: r for r in packing.sequences(placed).collect()}
    for sequence_id, members in filled.items():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == [sum(q.length for q in members[:k]) for k in range(len(members))]
        assert sum(r.length for r in members) <= 64
        assert bytes(whole[sequence_id].ids) == b"".join(bytes(r.ids) for r in members)
        assert whole[sequence_id].doc_ids == [r.doc_id for r in members]
    assert packing.pack_documents(docs.limit(0), vocabulary(BYTES)).count() == 0


def test_pieces_of_one_hot_length_keep_their_columns(spark):
    # A third of all rows has one length; columns may have the names that the operator uses itself.
    pieces = spark.range(3000).selectExpr("id part", "if(id % 3 = 0, 7, 1 + id % 10) length", "'x' base", "id nth", "'old' offset")
    rows = packing.place_pieces(pieces.repartition(6), 10).collect()
    assert sorted(r.part for r in rows) == list(range(3000)) and {r.base for r in rows} == {"x"}
    cells = {(r.sequence_id, r.offset + k) for r in rows for k in range(r.length)}
    assert len(cells) == sum(r.length for r in rows) and max(c for _, c in cells) < 10


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_all_pieces(seed):
    rng = random.Random(seed)
    tally = {rng.randint(1, 40): rng.choice([1, 2, 3, 50, 1000]) for _ in range(rng.randint(1, 30))}
    plan = packing.plan_sequences(tally, 40)
    total = sum(n * k for n, k in tally.items())
    assert plan.n_sequences >= math.ceil(total / 40)
    space = np.zeros((plan.n_sequences, 40), int)
    for length, n in tally.items():
        for k in range(n):
            number = plan.length_start[length] + k
            run = np.searchsorted(plan.first, number, "right") - 1
            sequence, within = divmod(number - plan.first[run], plan.times[run])
            at = plan.offset[run] + within * length
            space[plan.sequence[run] + sequence, at:at + length] += 1
    assert space.max() == 1 and space.sum() == total


@pytest.mark.parametrize("middle", [30, 200, 900])
def test_plan_needs_no_more_sequences_than_best_fit_decreasing(middle):
    rng = random.Random(middle)
    lengths = sorted((1 + int(rng.lognormvariate(math.log(middle), 1)) % 2048 for _ in range(3000)), reverse=True)
    gaps: list[int] = []
    n = 0
    for length in lengths:
        k = bisect_left(gaps, length)
        if k == len(gaps):
            n += 1
            insort(gaps, 2048 - length)
        else:
            insort(gaps, gaps.pop(k) - length)
    assert packing.plan_sequences(Counter(lengths), 2048).n_sequences <= n


def drawn_by_hand(texts, targets, n, buckets, min_words, percent, seed):
    """Importance resampling as nested loops."""
    def words(text):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)

    def found(text):
        w = words(text)
        return [crc32(" ".join(w[i:i + k]).encode()) % buckets for k in range(1, n + 1) for i in range(len(w) - k + 1)]

    corpus = Counter(b for t in texts.values() for b in found(t))
    target = Counter(b for t in targets for b in found(t))
    s, t = sum(corpus.values()), sum(target.values())
    out = {}
    for doc_id, text in texts.items():
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in found(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(words(text)), len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    fit = [d for d in out if out[d][0] >= min_words]
    for place, d in enumerate(sorted(fit, key=lambda d: (-out[d][3], d))[:percent * len(fit) // 100], 1):
        out[d][4] = place
    return out


@pytest.mark.parametrize("n, buckets", [(1, 10_000), (3, 50)])
def test_resampling_equals_nested_loops(spark, docs, texts, n, buckets):
    targets = ["Tree and tree, 7 oxen", None, "", "a haus. A haus"]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    got = {r.doc_id: list(r)[1:] for r in resampling.resample(docs, target, n, buckets, percent=35).collect()}
    assert got == drawn_by_hand(texts, targets, n, buckets, 20, 35, 2024)


def test_resampling_without_documents_or_target(spark, docs):
    nothing = docs.limit(0)
    assert resampling.resample(nothing, docs).count() == 0
    assert resampling.resample(docs, nothing).where("rank is not null").count() > 0


def test_resampling_gives_repeated_rows_places_of_their_own(spark):
    rows = spark.createDataFrame([(i, "word " * 30) for i in [1, 1, 1, 2, None]], "doc_id bigint, text string")
    ranks = [r["rank"] for r in resampling.resample(rows, rows, percent=100).collect()]
    assert sorted(ranks) == [1, 2, 3, 4, 5]


def aligned_by_hand(text, a, b, reference):
    """Groups and links of one text by walking over its bytes."""
    ids = b.encode(text) if text else []
    if not ids or b"".join(b.tokens[i] for i in ids) != b" " + text.encode():
        return [], []
    def owner(tokens, lengths):
        return [k for k, i in enumerate(tokens) for _ in range(lengths[i])]
    first = reference(" " + text)
    in_a, in_b = owner(first, a.lengths), owner(ids, b.lengths)
    links = list(dict.fromkeys(zip(in_a, in_b)))
    groups, start = [], 0
    for k in range(1, len(in_a) + 1):
        if k == len(in_a) or (in_a[k] != in_a[k - 1] and in_b[k] != in_b[k - 1]):
            groups.append(([first[i] for i in dict.fromkeys(in_a[start:k])], [ids[i] for i in dict.fromkeys(in_b[start:k])]))
            start = k
    return groups, [(first[i], ids[j]) for i, j in links]


@pytest.mark.parametrize("piece, block", [(1 << 16, 2 << 20), (7, 300)])
def test_alignment_equals_walking_over_bytes(spark, docs, texts, reference, monkeypatch, scratch, piece, block):
    a, b = BytePairs(vocabulary(BYTES)), Pieces(vocabulary(PIECES))
    monkeypatch.setattr(alignment, "PIECE_ENDS", piece)
    expected = {d: aligned_by_hand(t, a, b, reference) for d, t in texts.items()}
    together = alignment.align_texts(list(texts.values()), a, b)
    for written, (groups, _) in zip(alignment.group_texts(together), expected.values()):
        assert written.decode() == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
    held = Counter(pair for _, links in expected.values() for pair in set(links))
    most = defaultdict(int)
    for (first, _), n in held.items():
        most[first] = max(most[first], n)
    got = alignment.compare_tokenizers(docs, vocabulary(BYTES), vocabulary(PIECES), f"{scratch}/links").collect()
    assert len(got) == len(texts)
    for r in got:
        groups, links = expected[r.doc_id]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(r)[1:] == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                                sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
                                hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_aligned_groups_and_empty_tables(spark, docs, texts, reference):
    a, b = BytePairs(vocabulary(BYTES)), Pieces(vocabulary(PIECES))
    for r in alignment.align_documents(docs, vocabulary(BYTES), vocabulary(PIECES)).collect():
        assert [(g.a, g.b) for g in r.groups] == aligned_by_hand(texts[r.doc_id], a, b, reference)[0]
    assert alignment.compare_tokenizers(docs.limit(0), vocabulary(BYTES), vocabulary(PIECES)).count() == 0
