"""Toxicity by a vote of the nearest labelled examples.

The vectors are TF-IDF weights of all words.  Terms that speak for toxicity weigh
more: words, and beginnings of words (which stand for their inflected forms), found
in significantly more contexts of toxic than of other examples.  A context is
counted once however many copies of a text repeat it.  Examples with equal vectors
are one entry of an inverted index.  A search adds up the postings of a text's rarer
words.  For common words it first takes the greatest weight in each block of entries:
only entries that could be among the nearest by this bound are worked out in full, so
the neighbours are exact.  They vote by distance, and a logistic curve
fitted on left-out votes turns the vote into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.llm.common import documents, held_out, labelled_sample, staged, word_array
from assayframe.llm.tokens import hashed_tokens
from assayframe.sources.tables import read_table

ship_by_value(__name__)

#: Labelled documents that examples are taken from, at most.
MAX_EXAMPLES = 10_000
#: Letters of the beginnings of words that are terms as well.
STEMS = (5, 7)
#: Log-likelihood ratio from which a word counts as evidence: chance reaches it once in a billion terms.
MIN_RATIO = 37.0
#: Share of a term's contexts that have to be toxic.
MIN_SHARE = 0.7
#: Weight that a telling term has besides its weight as a word.
EMPHASIS = 100.0
NEIGHBOURS = 15
#: Entries that share the maxima of common terms, and the share of all entries from which a term is common.
BLOCK, COMMON = 4, 0.2
TOXIC_FROM = 0.7


def telling_terms(sample: DataFrame) -> list[str]:
    """The terms that speak for toxicity, by contexts in which ``sample`` has them."""
    words = sample.select("label", word_array("text").alias("words"))
    placed = words.select("label", "words", F.posexplode("words").alias("pos", "word"))
    around = F.xxhash64(F.get("words", F.col("pos") - 1), F.get("words", F.col("pos") + 1))
    terms = F.array_distinct(F.array("word", *(F.substring("word", 1, n) for n in STEMS)))
    contexts = placed.select("label", F.explode(terms).alias("term"), around.alias("around")).distinct()
    counts = staged(contexts.groupBy("term").agg(F.sum("label").alias("a"), F.count("*").alias("n")), "term-contexts")
    total = counts.agg(F.sum("a").alias("a"), F.sum("n").alias("n")).first()
    if not total["a"]:
        return []
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    a, n, rate = F.col("a"), F.col("n"), total["a"] / total["n"]
    ratio = 2 * (part(a, n * rate) + part(n - a, n * (1 - rate)))
    return sorted(r["term"] for r in counts.filter((a >= MIN_SHARE * n) & (a > n * rate) & (ratio >= MIN_RATIO)).collect())


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.diff(np.append(starts, len(keys)))


class Terms:
    """Counts of terms in texts.

    The telling terms come first.  The next term, ``size``, is the length of a text that
    has any of them, counted in powers of 2.  Then come the words of the examples, given by
    their hashes.  The last number, ``other``, stands for each word that no example has.
    """

    def __init__(self, telling: list[str], words: np.ndarray) -> None:
        self.size = len(telling)
        self.stems = sorted({len(t.encode()) for t in telling if len(t) in STEMS})
        hashes = np.concatenate([np.zeros(0, np.uint64), *(part[2] for part in hashed_tokens(pa.array(telling, pa.string())))])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(2**16, bool)  # by the last bits of a hash, whether a telling term has them
        self.maybe[hashes & np.uint64(2**16 - 1)] = True
        self.words = np.unique(words >> np.uint64(20))
        self.other = self.size + 1 + len(self.words)

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the numbers of the terms that it has, and how often; only some texts' terms are in memory together."""
        none = np.zeros(0, np.int64)
        known = np.append(self.words, np.uint64(2**64 - 1))
        for _, places, words, beginnings in hashed_tokens(texts, stems=self.stems):
            lengths = np.diff(places)
            found = [(none, none)] * len(lengths)
            rows = np.repeat(np.arange(len(lengths)), lengths)
            # One sort brings equal words of a text together: the row, then 44 bits of hash.
            keys, counts = distinct(rows.astype(np.uint64) << np.uint64(44) | words >> np.uint64(20))
            hashes = keys & np.uint64(2**44 - 1)
            at = np.searchsorted(self.words, hashes)
            terms = np.where(known[at] == hashes, self.size + 1 + at, self.other)
            bounds = np.searchsorted(keys, np.arange(len(lengths) + 1, dtype=np.uint64) << np.uint64(44))
            for k in np.flatnonzero(lengths):
                found[k] = terms[bounds[k] : bounds[k + 1]], counts[bounds[k] : bounds[k + 1]]

            telling = []
            for k, tokens in enumerate([words, *beginnings] if self.size else []):
                hit = np.flatnonzero(self.maybe[tokens & np.uint64(2**16 - 1)])
                at = np.minimum(np.searchsorted(self.hashes, tokens[hit]), self.size - 1)
                right = self.hashes[at] == tokens[hit]
                if k:  # a word that is no longer than its beginning was counted before
                    right &= tokens[hit] != words[hit]
                telling.append(rows[hit[right]] * self.size + self.order[at[right]])
            keys, counts = distinct(np.concatenate([none, *telling]))
            rows, terms = np.divmod(keys, max(self.size, 1))
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(keys)]):
                k = rows[a]
                others = found[k]
                length = 1 << int(lengths[k]).bit_length()
                found[k] = np.concatenate([terms[a:b], [self.size], others[0]]), np.concatenate([counts[a:b], [length], others[1]])
            yield from found


class Examples:
    """Labelled vectors in an inverted index, and the calibrated vote of the nearest."""

    def __init__(self, found: list, labels: np.ndarray, ids: np.ndarray, idf: np.ndarray) -> None:
        self.idf = idf
        groups: dict[bytes, list] = {}
        for (terms, counts), label, i in zip(found, labels, ids):
            group = groups.setdefault(blake2b(terms.tobytes() + counts.tobytes(), digest_size=16).digest(), [terms, counts, 0, 0, i])
            group[2:] = group[2] + 1, group[3] + label, min(group[4], i)
        entries = sorted(groups.values(), key=lambda g: g[4])
        without = [g for g in entries if not len(g[0])]
        rate = labels.mean() if len(labels) else 0.5
        self.base = (sum(g[3] for g in without) + rate) / (sum(g[2] for g in without) + 1)
        entries = self._alike_together([g for g in entries if len(g[0])])
        self.size, self.toxic, self.ids = (np.array([g[k] for g in entries]) for k in (2, 3, 4))
        vectors = [self.weights(g[0], g[1]) for g in entries]
        rows = np.repeat(np.arange(len(entries), dtype=np.int32), [len(g[0]) for g in entries])
        terms = np.concatenate([g[0] for g in entries]) if entries else np.zeros(0, np.int64)
        weights = np.concatenate(vectors) if entries else np.zeros(0)
        held = np.bincount(terms, minlength=len(idf))
        common = held > COMMON * len(entries)
        self.column = np.where(common, np.cumsum(common) - 1, -1)  # of a common term in ``full`` and ``most``
        self.full = np.zeros((len(entries), common.sum()))
        often = common[terms]
        self.full[rows[often], self.column[terms[often]]] = weights[often]
        self.most = np.maximum.reduceat(self.full, np.arange(0, len(entries), BLOCK)) if entries else self.full
        rows, terms, weights = rows[~often], terms[~often], weights[~often]
        order = np.lexsort((rows, terms))
        self.rows, self.values = rows[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.known: dict[bytes, tuple] = {}
        self.curve = self._calibrated(entries)

    def _alike_together(self, entries: list) -> list:
        """Entries by their most frequent term, which tells the language, and by length, so that a block's maxima are close."""
        held = np.bincount(np.concatenate([g[0] for g in entries]), minlength=len(self.idf)) if entries else None
        return sorted(entries, key=lambda g: (g[0][np.argmax(held[g[0]])], np.linalg.norm((1 + np.log(g[1])) * self.idf[g[0]]), g[4]))

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = (1 + np.log(counts)) * self.idf[terms]
        return w / np.linalg.norm(w)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, own: int = -1) -> list[tuple[float, int]]:
        """Cosine and entry of the nearest examples; all that tie with the last of ``NEIGHBOURS`` are there."""
        columns = self.column[terms]
        common = columns >= 0
        pull = np.zeros(self.full.shape[1])
        pull[columns[common]] = weights[common]
        terms, weights = terms[~common], weights[~common]
        starts, stops = self.starts[terms], self.starts[terms + 1]
        parts = [slice(a, b) for a, b in zip(starts.tolist(), stops.tolist()) if a < b]
        pulls = np.repeat(weights, stops - starts)
        if len(pulls):
            pulls *= np.concatenate([self.values[p] for p in parts])
            cosines = np.bincount(np.concatenate([self.rows[p] for p in parts]), pulls, len(self.size))
        else:
            cosines = np.zeros(len(self.size))
        bounds = cosines + np.repeat(self.most @ pull, BLOCK)[: len(cosines)]

        most = min(NEIGHBOURS + 1, len(cosines))  # one of them may be ``own``
        last_of = lambda values: -np.partition(-values, most - 1)[most - 1]
        likely = np.argpartition(-bounds, min(4 * most, len(bounds)) - 1)[: 4 * most]
        near = np.flatnonzero(bounds >= last_of(cosines[likely] + self.full[likely] @ pull) - 1e-9)
        cosines[near] += self.full[near] @ pull
        near = near[(cosines[near] > 0) & (cosines[near] >= last_of(cosines[near]) - 1e-9)]
        near = near[np.argsort(-cosines[near], kind="stable")]
        left = self.size[near] - (near == own)
        last = np.searchsorted(np.cumsum(left), NEIGHBOURS)
        if last < len(near):
            left[cosines[near] < cosines[near[last]] - 1e-9] = 0
        return [(float(cosines[k]), int(k)) for k in near[left > 0]]

    def vote(self, terms: np.ndarray, counts: np.ndarray, own: int = -1, label: int = 0) -> tuple[float, list]:
        """The log odds of toxicity that the neighbours give, and the neighbours.

        One example of entry ``own``, of the given label, is left out.
        """
        near = self.nearest(terms, self.weights(terms, counts), own)
        pull = [(1 / (1.01 - cosine), k) for cosine, k in near]
        total = sum(w * (self.size[k] - (k == own)) for w, k in pull)
        toxic = sum(w * (self.toxic[k] - label * (k == own)) for w, k in pull)
        share = (toxic + self.base) / (total + 1)
        return float(np.log(share / (1 - share))), near

    def _calibrated(self, entries: list) -> np.ndarray:
        """Slope and shift of the logistic curve that fits the votes on left-out examples."""
        left_out = [(self.vote(g[0], g[1], k, y)[0], y, n) for k, g in enumerate(entries) for y, n in ((1, g[3]), (0, g[2] - g[3])) if n]
        curve = np.array([1.0, 0.0])
        if not left_out:
            return curve
        votes, y, n = np.array(left_out).T
        x = np.column_stack([votes, np.ones(len(votes))])
        for _ in range(30):  # Newton's method, held near the uncalibrated curve where votes are few
            p = 1 / (1 + np.exp(-x @ curve))
            slope = x.T @ (n * (p - y)) + (curve - [1, 0])
            curve = curve - np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        return curve

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """Probability of toxicity and its evidence; without a word, the share among such examples."""
        if not len(terms) or not len(self.size):
            return float(self.base), []
        key = blake2b(terms.tobytes() + counts.tobytes(), digest_size=16).digest()
        if key not in self.known:
            if len(self.known) >= 10_000:
                self.known.clear()
            vote, near = self.vote(terms, counts)
            evidence = [{"doc_id": int(self.ids[k]), "cosine": c, "toxic": float(self.toxic[k] / self.size[k])} for c, k in near[:3]]
            self.known[key] = float(1 / (1 + np.exp(-self.curve @ [vote, 1]))), evidence
        return self.known[key]


def toxicity_score(docs: DataFrame, labels: DataFrame):
    """Learn from ``labels.toxic`` and return a function from a text column to score and evidence.

    Word frequencies come from all of ``docs``, examples from a sample of at most
    ``MAX_EXAMPLES`` labelled ones.  A word that no example has weighs as if one text had it.  Without labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", MAX_EXAMPLES)
    hashes = lambda texts: pa.array([np.unique(w[a:b]).view(np.int64) for _, at, w, _ in hashed_tokens(texts) for a, b in zip(at, at[1:])], pa.list_(pa.int64()))
    words = sample.select(F.explode(F.arrow_udf(hashes, "array<bigint>")("text")).alias("word")).distinct().toArrow()
    terms = Terms(telling_terms(sample), words["word"].to_numpy().view(np.uint64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(terms.other + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                for found, _ in terms.counts(batch.column(0).slice(at, 500)):
                    rows[found] += 1
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(rows[some])], ["term", "rows"])

    frequency = np.zeros(terms.other + 1, np.int64)
    counts = docs.select("text").mapInArrow(held, "term bigint, rows bigint").groupBy("term").agg(F.sum("rows").alias("rows")).toArrow()
    frequency[counts["term"].to_numpy()] = counts["rows"].to_numpy()
    rows = docs.count()
    frequency[terms.size], frequency[terms.other] = rows, 1
    idf = np.log((rows + 1) / (frequency + 1)) + 1
    idf[: terms.size + 1] *= EMPHASIS

    counted = F.arrow_udf(lambda texts: pa.array([np.concatenate(x).astype(np.int32) for x in terms.counts(texts)], pa.list_(pa.int32())), "array<int>")
    rows = sample.select("doc_id", "label", counted("text").alias("found")).toArrow()
    halves = [np.split(found.values.to_numpy(), 2) for found in rows["found"]]
    examples = Examples(halves, rows["label"].to_numpy().astype(np.int64), rows["doc_id"].to_pylist(), idf)
    kind = "struct<score: double, evidence: array<struct<doc_id: bigint, cosine: double, toxic: double>>>"
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.float64())]))

    def scored(texts: pa.Array) -> pa.Array:
        found = [examples.score(*x) for x in terms.counts(texts)]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], evidence)], ["score", "evidence"])

    return F.arrow_udf(scored, kind)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` and ``evidence`` of every row.

    ``evidence`` holds up to three nearest examples: their id, cosine and toxic share.
    Null and empty texts get the score of a text without words.  Repeated rows
    are scored one by one; other columns are ignored.
    """
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(docs, labels)("text").alias("found"))
    predicted = (F.col("found.score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", "held_out", "found.score", predicted.alias("predicted"), "found.evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` whose toxicity score stays below ``TOXIC_FROM``, columns unchanged."""
    return docs.filter(toxicity_score(docs, labels)("text")["score"] < TOXIC_FROM)


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of the same folder."""
    return toxicity(documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))
