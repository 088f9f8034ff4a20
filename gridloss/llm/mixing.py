"""Document rates that bring a corpus to target weights of domains known only by example.

A classifier learned from a labelled table gives every document a probability for each
domain: soft membership.  Nonnegative rates are then fitted by least squares so that the
expected tokens of each domain meet their targets, with a small pull towards leaving
documents as they are.

The fit is projected gradient descent over all documents.  Its gradient depends on a
document only through its memberships and on the corpus only through one total per domain.
So a step is one aggregation that returns those totals, and a document's rate is replayed
from the totals of earlier steps instead of being stored.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloss.llm.quality import text_features
from gridloss.llm.textbytes import Texts, find_words, lower_ascii, slices, word_hashes
from gridloss.plans.workspace import new_run_folder
from gridloss.sources.tables import read_table

MAX_LABELLED = 20_000
VOCABULARY = 512
# Rows whose inputs are widened to double precision at a time while a model is fitted.
FITTED_ROWS = 1024
ROUNDS = 40
# Weight of leaving a document's rate at 1, against meeting the targets.
PULL = 0.002
# Rates this close to a whole number are that number when copies are drawn.
SLACK = 0.05

# Shares of tokens wanted from sound, low-quality and toxic text.
DOMAINS = ("sound", "junk", "toxic")
WEIGHTS = {"sound": 0.99, "junk": 0.005, "toxic": 0.005}
# Domains whose share may also be smaller: a lack of them never costs other text.
LIMITED = frozenset({"junk", "toxic"})


def label_domain() -> Column:
    """Domain of a row of ``labels``: toxic first, then low quality, else sound."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "sound")


def _distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct words, and the text of each; A-Z in lower case."""
    data = lower_ascii(texts.data)
    words = find_words(texts)
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.first))
    hashes = word_hashes(data, words).view(np.int64)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _label_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            words, owner = _distinct_words(texts)
            domain = batch.column("domain").slice(texts.row, len(texts.offsets) - 1).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([domain, pa.array(words)], ["domain", "word"])


def _inputs(texts: Texts, vocabulary: np.ndarray) -> np.ndarray:
    """Features of the text's form, and which words of the sorted vocabulary it has."""
    present = np.zeros((len(texts.offsets) - 1, len(vocabulary)), np.float32)
    if len(vocabulary):
        words, owner = _distinct_words(texts)
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = vocabulary[at] == words
        present[owner[known], at[known]] = 1
    return np.column_stack([text_features(texts), present]).astype(np.float32)


class DomainModel:
    """Multinomial logistic regression from text to domain probabilities."""

    def __init__(self, domains: tuple[str, ...], vocabulary: np.ndarray, x: np.ndarray, y: np.ndarray):
        self.domains, self.vocabulary = domains, vocabulary
        self.mean, self.scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.float32(0), np.float32(1))
        width = x.shape[1] if len(x) else 1
        self.weights = np.zeros((width + 1, len(domains)))
        self.seen = len(set(y.tolist())) > 1
        if self.seen:
            self._fit(self._standard(x), np.eye(len(domains))[y])

    def _standard(self, x: np.ndarray) -> np.ndarray:
        """Standardised inputs and a constant, in the single precision that ``x`` has."""
        out = np.ones((len(x), x.shape[1] + 1), np.float32)
        inner = out[:, :-1]
        np.subtract(x, self.mean, out=inner)
        np.divide(inner, self.scale, out=inner)
        np.clip(inner, -8, 8, out=inner)
        return out

    def _fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 300) -> None:
        def through(w: np.ndarray, change: Callable[[np.ndarray, slice], np.ndarray]) -> np.ndarray:
            """``x.T @ change(x @ w)`` in double precision, some rows at a time."""
            total = np.zeros_like(w)
            for low in range(0, len(x), FITTED_ROWS):
                rows = slice(low, low + FITTED_ROWS)
                some = x[rows].astype(float)
                total += some.T @ change(some @ w, rows)
            return total

        # Accelerated gradient steps; the step size comes from the largest singular value.
        v = np.ones(x.shape[1])
        for _ in range(30):
            v = through(v, lambda z, _: z)
            v /= np.linalg.norm(v)
        step = 2 / (v @ through(v, lambda z, _: z) / len(x) + 1e-3)
        w = ahead = self.weights
        for i in range(rounds):
            new = ahead - step * (through(ahead, lambda z, rows: _softmax(z) - y[rows]) / len(x) + 1e-4 * ahead)
            ahead, w = new + i / (i + 3) * (new - w), new
        self.weights = w

    def probabilities(self, texts: Texts) -> np.ndarray:
        """One row per text; where fewer than two domains were seen, all are equally likely."""
        if not self.seen:
            return np.full((len(texts.offsets) - 1, len(self.domains)), 1 / len(self.domains))
        return _softmax(self._standard(_inputs(texts, self.vocabulary)).astype(float) @ self.weights)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def fit_domains(
    docs: DataFrame, labels: DataFrame, domains: tuple[str, ...] = DOMAINS, max_labelled: int = MAX_LABELLED
) -> DomainModel:
    """Learn from ``labels`` (``doc_id``, ``domain``) over the texts of ``docs``.

    At most ``max_labelled`` labelled rows, in the order of a hash of their id, take part.
    The vocabulary is the words whose presence depends most on the domain.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("domain").isin(*domains)).select("doc_id", "domain")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(max_labelled)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    counts = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    everywhere = sum((F.col(f"n{i}") for i in range(len(domains))), F.lit(0))
    # Chi-squared distance between a word's documents and all documents, by domain.
    surprise = sum(
        (F.pow(F.col(f"n{i}") - everywhere * (sizes.get(d, 0) / max(total, 1)), F.lit(2))
         / (everywhere * (max(sizes.get(d, 0), 1) / max(total, 1))) for i, d in enumerate(domains)),
        F.lit(0.0),
    )
    words = (
        sample.mapInArrow(_label_words, "domain string, word long").groupBy("word").agg(*counts)
        .where(everywhere >= 5).orderBy(surprise.desc(), "word").limit(VOCABULARY).collect()
    )
    vocabulary = np.array(sorted(r["word"] for r in words), np.int64)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                both = _inputs(texts, vocabulary)
                form, present = np.split(both, [both.shape[1] - len(vocabulary)], axis=1)
                # A bit for each word: the rows of all labelled texts meet in one place.
                columns = [pa.array([r.tobytes() for r in rows], pa.binary()) for rows in (form, np.packbits(present > 0, axis=1))]
                domain = batch.column("domain").slice(texts.row, len(form))
                yield pa.RecordBatch.from_arrays([domain, *columns], ["domain", "form", "present"])

    rows = sorted(sample.mapInArrow(inputs, "domain string, form binary, present binary").collect())
    x = np.zeros((len(rows), len(rows[0]["form"]) // 4 + len(vocabulary) if rows else 0), np.float32)
    for inputs_of, r in zip(x, rows):
        form = np.frombuffer(r["form"], np.float32)
        inputs_of[: len(form)] = form
        inputs_of[len(form) :] = np.unpackbits(np.frombuffer(r["present"], np.uint8), count=len(vocabulary))
    return DomainModel(domains, vocabulary, x, np.array([domains.index(r["domain"]) for r in rows], int))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``n_words`` and ``posterior`` (one probability per domain) of every row."""

    def posteriors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                p = model.probabilities(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.row, len(p)), pa.array(np.diff(find_words(texts).first), pa.int64()),
                     pa.array(list(p), pa.list_(pa.float64()))],
                    ["doc_id", "n_words", "posterior"],
                )

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema.add("n_words", "long").add("posterior", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(posteriors, schema)


def _rate(steps: list[list[float]], size: float, pull: float) -> Column:
    """A document's rate after ``steps``, each the gradient of the domain totals."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    along = lambda g: sum((g[i] * F.col("posterior")[i] for i in range(len(steps[0]))), F.lit(0.0))
    return F.aggregate(history, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - size * (along(g) + pull * (r - 1))))


def fit_rates(
    members: DataFrame, weights: list[float], limited: list[bool], rounds: int = ROUNDS, pull: float = PULL
) -> Column:
    """Rates over ``members`` (``n_words``, ``posterior``) whose domain totals have shares ``weights``.

    The budget is the largest at which no domain has to be repeated to meet its share.
    ``limited`` marks the domains whose weight is an upper limit: they do not lower the
    budget, and only what they have beyond their share counts as an error.  Domains of
    weight 0 have no say.
    Every step aggregates all documents into one total per domain.
    """
    k = len(weights)

    def totals(rate: Column) -> np.ndarray:
        parts = [F.sum(F.col("n_words") * F.col("posterior")[i] * rate) for i in range(k)]
        return np.array([v or 0.0 for v in members.agg(*parts).first()], float)

    there = totals(F.lit(1.0))
    words = there.sum()
    if not words:
        return F.lit(1.0)
    wanted = np.array(weights, float) / sum(weights)
    budget = min((there[i] / wanted[i] for i in range(k) if wanted[i] and there[i] and not limited[i]), default=words)
    # In units of each domain's own size, so that small domains are met as closely as large ones.
    own = np.maximum(there, 1e-6 * words)
    target, size, steps = wanted * budget / own, 1 / (k + pull), []
    now = there / own
    for _ in range(rounds):
        error = now - target
        steps.append([float(g) for g in np.where(limited, np.maximum(error, 0), error) * (wanted > 0)])
        after = totals(_rate(steps, size, pull)) / own
        done = np.abs(after - now).max() < 1e-4
        now = after
        if done:
            break
    return _rate(steps, size, pull)


def mix_to_weights(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = WEIGHTS, limited: Collection[str] = LIMITED
) -> DataFrame:
    """Per row of ``docs``: its domain memberships, its rate and the copies to take.

    ``labels`` needs ``doc_id`` and ``domain``.  Returns ``doc_id``, ``n_words``,
    ``posterior`` (in the order of ``weights``), ``rate`` and ``copies``: the rate's whole
    part, plus one for a share of documents that equals its fraction, picked by a hash of
    the id.  NULL and empty texts have no words and count for nothing, but get a rate like
    all others.  The weights of ``limited`` domains are upper limits.  Labels of fewer than
    two domains tell nothing apart: every rate is 1.  An empty table gives an empty one.

    A weight of 0 removes a domain: a document that most likely belongs to it gets rate 0,
    however rare the domain is.  The others' small doubts about it do not count.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "memberships")
    model = fit_domains(docs, labels, tuple(weights))
    domain_posteriors(docs, model).write.parquet(path)
    members = spark.read.parquet(path)
    rate = F.lit(1.0)
    if model.seen:
        likeliest = F.array_position("posterior", F.array_max("posterior"))
        removed = likeliest.isin([i + 1 for i, w in enumerate(weights.values()) if not w])
        fitted = fit_rates(members.where(~removed), list(weights.values()), [d in limited for d in weights])
        rate = F.when(removed, 0.0).otherwise(fitted)
    near = F.round("rate")
    drawn = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    copies = F.when(F.abs(F.col("rate") - near) <= SLACK, near).otherwise(
        F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("int")
    )
    return members.withColumn("rate", rate).withColumn("copies", copies.cast("int"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates of all documents for the default weights of sound, low-quality and toxic text."""
    labels = read_table(spark, root, "labels").select("doc_id", label_domain().alias("domain"))
    return mix_to_weights(read_table(spark, root, "documents"), labels)
