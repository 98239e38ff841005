"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are mapped to symbols: insult, threat, target, negation, reported speech.  A
finite-state machine reads the symbols of a clause and names the clause by what it says:
an insult, an insult aimed at somebody, a threat against somebody, or any of these
negated or reported.  A document's score is the logistic sum of its clauses' weights.

The insult stems and the weights are learned from labelled documents; the other word classes are
small closed lists.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.session import shared_dir

TARGETS = frozenset("""you your yours yourself he she him her they them their
    du dich dir dein deine ihr euch sie tu toi te ton ta vous votre vos tú ti tus usted ustedes""".split())
THREATS = frozenset("""kill hurt beat destroy shoot stab töten schlagen vernichten
    tuer frapper détruire matar golpear destruir""".split())
NEGATIONS = frozenset("""not no never nor nicht kein keine nie ne pas jamais nunca ni""".split())
REPORTS = frozenset("""said says wrote writes called quoted sagte schrieb nannte dit écrit appelé
    dijo escribió llamó""".split())

# Next state for (state, symbol); a symbol without an entry leaves the state as it is.
# plain -> target -> aimed, and so on: the name of the last state is the kind of the clause.
GRAMMAR = {
    ("clean", "insult"): "insult", ("clean", "target"): "target", ("clean", "threat"): "menace",
    ("clean", "negation"): "negation", ("clean", "report"): "report",
    ("target", "insult"): "aimed insult", ("target", "threat"): "threat",
    ("target", "negation"): "negation", ("target", "report"): "report",
    ("menace", "target"): "threat", ("menace", "insult"): "aimed insult",
    ("insult", "target"): "aimed insult",
    ("negation", "insult"): "negated", ("negation", "report"): "report",
    ("report", "insult"): "reported", ("negated", "target"): "negated", ("reported", "target"): "reported",
}
KINDS = ("insult", "aimed insult", "threat", "negated", "reported")
# Weights before any evidence, and the base score of a document that matches nothing.
PRIOR = np.array([2.0, 2.5, 1.5, 0.5, 0.5])
PRIOR_BASE = -3.0
MANY = 5   # further clauses of a kind add nothing

CLAUSE_END = re.compile(r"[.!?;:,\n]+")
WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    """Insult stems (a word starting with one is an insult) and the weight of each kind of clause."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]
    base: float


def clause_kinds(text: str, hits: re.Pattern) -> Counter:
    """How often each kind of clause occurs; an insult repeated in a clause counts again."""
    found: Counter = Counter()
    text = text.lower()
    if not hits.search(text):
        return found
    for clause in CLAUSE_END.split(text):
        if not hits.search(clause):
            continue
        state, insults = "clean", 0
        for word in WORDS.findall(clause):
            symbol = ("threat" if word in THREATS else "insult" if hits.match(word) else
                      "target" if word in TARGETS else "negation" if word in NEGATIONS else
                      "report" if word in REPORTS else "")
            insults += symbol == "insult"
            state = GRAMMAR.get((state, symbol), state)
        if state in KINDS:
            found[state] += max(1, insults)
    return found


def hit_pattern(stems: tuple[str, ...]) -> re.Pattern:
    """Words that can make a clause toxic: learned stems with any ending, and threats."""
    return re.compile(rf"\b(?:{'|'.join([*map(re.escape, stems), *(t + chr(92) + 'b' for t in sorted(THREATS))])})")


def score_texts(texts: pd.Series, model: Model, hits: re.Pattern) -> np.ndarray:
    """A score between 0 and 1 for each text; null counts as empty."""
    counts = np.array([[k[kind] for kind in KINDS] for k in (clause_kinds(t or "", hits) for t in texts)], float)
    return 1 / (1 + np.exp(-(model.base + np.minimum(counts.reshape(-1, len(KINDS)), MANY) @ np.array(model.weights))))


def insult_stems(sample: DataFrame, min_length: int = 3, max_length: int = 12, evidence: float = 30.0) -> list[str]:
    """Word beginnings found in toxic documents of ``sample`` (text, toxic) and hardly in others.

    A beginning qualifies if the log-likelihood ratio against chance reaches ``evidence`` and at most one in
    fifty documents with it is clean.  Of nested ones the shortest counts, written out as far as
    (nearly) all its documents agree on the next letter.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    heads = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= min_length),
        lambda w: F.transform(F.sequence(F.lit(min_length), F.least(F.length(w), F.lit(max_length))),
                              lambda k: F.substring(w, F.lit(1), k)))))
    totals = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    if not totals[0] or totals[0] == totals[1]:
        return []
    share = totals[0] / totals[1]
    surprise = (F.col("bad") * F.log(F.col("bad") / F.col("n") / share)
                + F.when(F.col("n") > F.col("bad"), (F.col("n") - F.col("bad")) * F.log(
                    (1 - F.col("bad") / F.col("n")) / (1 - share))).otherwise(0)) * 2
    found = {r.head: r.bad for r in
             sample.select("toxic", F.explode(heads).alias("head"))
             .groupBy("head").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
             .where((F.col("bad") >= 0.98 * F.col("n")) & (surprise >= evidence))
             .select("head", "bad").collect()}
    stems = set()
    for head in found:
        if any(head[:k] in found for k in range(min_length, len(head))):
            continue
        while longer := [h for h in found if len(h) == len(head) + 1 and h.startswith(head)
                         and found[h] >= 0.95 * found[head]]:
            head = longer[0]
        stems.add(head)
    return sorted(stems)


def fit(docs: DataFrame, labels: DataFrame, toxic_docs: int = 1500, clean_docs: int = 4500, rounds: int = 12) -> Model:
    """Learn stems and weights from those of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) knows.

    At most ``toxic_docs`` and ``clean_docs`` documents are used, chosen by the hash of their ids, so the
    sample is bounded and the same in every run.  Rows without a label or text are left out.  Without examples of both
    classes the model has no stems, and only threats count.
    """
    shared_dir(docs.sparkSession)
    # The sample is chosen by ids alone; only its own texts are moved.
    known = (docs.where(F.col("text").isNotNull()).select("doc_id")
             .join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
             .select("doc_id", "toxic", F.xxhash64("doc_id").alias("o")))
    picked = [known.where(F.col("toxic") == label).orderBy("o", "doc_id").limit(n) for label, n in ((1, toxic_docs), (0, clean_docs))]
    chosen = picked[0].unionByName(picked[1]).select("doc_id", "toxic").distinct()
    sample = (docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic").checkpoint())
    stems = tuple(insult_stems(sample))
    hits = hit_pattern(stems)

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [clause_kinds(t, hits) for t in batch["text"]]
            yield pd.DataFrame({"counts": [[float(k[kind]) for kind in KINDS] for k in found],
                                "toxic": batch["toxic"].astype(float)})

    rows = sample.mapInPandas(kinds, "counts array<double>, toxic double").toPandas()
    weights, base = PRIOR.copy(), PRIOR_BASE
    if len(rows):
        # Logistic regression by Newton steps; the prior counts as much as one document.
        x = np.c_[np.minimum(np.array(rows["counts"].tolist()), MANY), np.ones(len(rows))]
        prior = np.array([*PRIOR, PRIOR_BASE])
        w = prior.copy()
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-(x @ w)))
            slope = x.T @ (rows["toxic"].to_numpy() - p) - (w - prior)
            w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), slope)
        weights, base = np.maximum(w[:-1], 0), w[-1]
    return Model(stems, tuple(weights.tolist()), float(base))


def score_documents(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 from the text alone in ``column``.

    A null or empty text scores the base value.  An existing column of that name is replaced, every other one stays;
    repeated rows get equal scores, and an empty table stays empty.
    """
    hits = hit_pattern(model.stems)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts, model, hits))

    return docs.withColumn(column, score("text"))
