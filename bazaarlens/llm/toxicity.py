"""Toxicity scores learned by weak supervision.

Voters are lexicon entries (whole words) and patterns (word beginnings, which
catch inflected and compound insults), each occurring once or repeatedly, that
are more frequent in texts marked toxic.  A generative label model estimates how often each voter, and each given
mark, is right, and how far voters repeat one another; its posterior is a
cleaner label than the marks.  A linear classifier on the voters is trained on
that posterior and scores any number of texts in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.hashing import ALNUM, Texts, chunks
from bazaarlens.llm.texts import add_columns
from bazaarlens.session import ship_package, stage

_BEGINNINGS = (4, 5, 6, 7, 8)
_REPEATED = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the voters in ascending order, their weights and the intercept."""

    voters: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of a toxic label for each text."""
        total = np.full(len(texts), self.intercept)
        if len(self.voters):
            doc, voter = votes(texts, self.voters)
            np.add.at(total, doc, self.weights[voter])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _features(texts: list[bytes | None]):
    """Hash and text number of every word and word beginning, one family at a time."""
    held = Texts(texts)
    start, end, doc = held.words(ALNUM)
    yield held.spans(start, end), doc
    for size in _BEGINNINGS:
        long = end - start > size
        yield held.spans(start[long], start[long] + size) ^ np.uint64(size), doc[long]


def votes(texts: list[bytes | None], voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and voter number."""
    single = np.unique(np.concatenate([voters, voters ^ _REPEATED]))
    found = []
    for hashes, doc in _features(texts):
        at = np.minimum(np.searchsorted(single, hashes), len(single) - 1)
        hit = single[at] == hashes
        found.append(doc[hit] * len(single) + at[hit])
    pairs, n = np.unique(np.concatenate(found), return_counts=True)
    doc, hashes = pairs // len(single), single[pairs % len(single)]
    doc, hashes = np.concatenate([doc, doc[n > 1]]), np.concatenate([hashes, hashes[n > 1] ^ _REPEATED])
    at = np.minimum(np.searchsorted(voters, hashes), len(voters) - 1)
    hit = voters[at] == hashes
    order = np.lexsort((at[hit], doc[hit]))
    return doc[hit][order], at[hit][order]


def _document_counts(marked: DataFrame, known: np.ndarray | None) -> DataFrame:
    """In how many texts each feature occurs; only the ``known`` ones if given."""
    def run(batches):
        for _, texts in chunks(batches):
            if known is None:
                pairs = np.concatenate([np.rec.fromarrays([h, d], names="h,d") for h, d in _features(texts)])
                pairs, times = np.unique(pairs, return_counts=True)
                hashes, n = np.unique(np.concatenate([pairs["h"], pairs["h"][times > 1] ^ _REPEATED]).view(np.int64), return_counts=True)
            else:
                voter, n = np.unique(votes(texts, known)[1], return_counts=True)
                hashes = known[voter].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n.astype(np.int64))], ["feature", "n"])

    texts = marked.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def label_model(matrix: np.ndarray, marks: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of toxicity from voters (columns of 0 and 1) and the given marks.

    Each voter has a rate of firing on toxic and on clean texts and abstains where
    it does not fire, as insults of one language say nothing about another; the
    marks are one more voter, which never abstains and is taken to be wrong on at
    most a few percent of the texts.  Voters that repeat one another within a class
    share one vote, by their correlations.
    """
    votes_ = np.column_stack([matrix, marks]).astype(np.float32)
    posterior = np.where(marks > 0, 0.9, 0.02)
    for _ in range(rounds):
        share = posterior.mean()
        p1 = (posterior @ votes_ + 0.5) / (posterior.sum() + 1)
        p0 = ((1 - posterior) @ votes_ + 0.5 * share) / ((1 - posterior).sum() + 1)
        p0[-1], p1[-1] = np.clip(p0[-1], 0.002, 0.02), np.clip(p1[-1], 0.9, 0.99)
        rest = (votes_ - np.outer(posterior, p1) - np.outer(1 - posterior, p0)).astype(np.float32)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        alike = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        alone = 1 / np.maximum(np.where(alike > 0.1, alike, 0).sum(axis=0), 1)
        alone[-1] = 1
        logit = (np.log(share / (1 - share)) + votes_ @ (alone * np.log(p1 / p0))
                 + (1 - marks) * np.log((1 - p1[-1]) / (1 - p0[-1])))
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


def fit_linear(matrix: np.ndarray, labels: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([matrix, np.ones(len(matrix))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (labels - p) - ridge * w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, id_: str = "doc_id", max_rows: int = 12_000, max_voters: int = 400,
          min_documents: int = 5, max_features: int = 50_000) -> ToxicityModel:
    """Fit the classifier to the documents that ``labels`` marks as ``toxic`` (1 or 0).

    About ``max_rows`` labels are used, chosen by the hash of their id, so the
    training texts are bounded; null ids, texts and marks are left out.  Voters are chosen from words and word
    beginnings in at least ``min_documents`` toxic training texts; if these are more than ``max_features``, the rarest
    are not considered.  Without marks of both kinds the model gives every text the share of toxic marks.
    """
    spark = documents.sparkSession
    ship_package(spark)
    marks = labels.select(F.col(id_).alias("id"), "toxic").where("id is not null and toxic in (0, 1)")
    n = marks.count()
    if n > max_rows:
        marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(max_rows / n * (1 << 30)))
    # the ids are bounded by ``max_rows``, so the texts need no shuffle
    usable = documents.select(F.col(id_).alias("id"), "text").where("text is not null").join(F.broadcast(marks), "id").select("text", "toxic")
    usable = stage(usable, spark, "marked-texts")
    kinds = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((toxic + 0.5) / (clean + 0.5))))
    if not toxic or not clean:
        return nothing
    common = (_document_counts(usable.where("toxic = 1"), None).where(F.col("n") >= min_documents)
              .orderBy(F.desc("n"), "feature").limit(max_features).toPandas())
    if common.empty:
        return nothing
    known = np.sort(common["feature"].to_numpy(np.int64).view(np.uint64))
    in_toxic = dict(zip(common["feature"], common["n"], strict=True))
    in_clean = {r["feature"]: r["n"] for r in _document_counts(usable.where("toxic = 0"), known).collect()}
    a = np.array([in_toxic[int(k)] for k in known.view(np.int64)], float)
    b = np.array([in_clean.get(int(k), 0) for k in known.view(np.int64)], float)
    lift = np.log(((a + 0.5) / (toxic + 1)) / ((b + 0.5) / (clean + 1)))
    order = np.argsort(-np.sqrt(a) * lift, kind="stable")
    chosen = known[np.sort(order[(lift[order] > 2)][:max_voters])]
    if not len(chosen):
        return nothing

    def ballots(batches):
        for rows, texts in chunks(batches):
            doc, voter = votes(texts, chosen)
            parts = np.split(voter.astype(np.int32), np.searchsorted(doc, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_arrays([rows.column("toxic").cast(pa.int32()), pa.array(parts, pa.list_(pa.int32()))], ["toxic", "voters"])

    rows = usable.select(F.col("text").cast("binary").alias("text"), "toxic").mapInArrow(ballots, "toxic int, voters array<int>").toArrow()
    matrix, marks = np.zeros((rows.num_rows, len(chosen)), np.float32), rows.column("toxic").to_numpy()
    voters = rows.column("voters").combine_chunks()
    matrix[np.repeat(np.arange(len(voters)), voters.value_lengths().to_numpy()), voters.flatten().to_numpy()] = 1
    weights, intercept = fit_linear(matrix, label_model(matrix, marks))
    return ToxicityModel(chosen, weights, intercept)


def score_texts(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1), the probability of a toxic label.

    Null and empty texts get the score of a text without any sign; an existing
    column ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, text, "score double", lambda texts, _: {"score": shared.value.score(texts)})
