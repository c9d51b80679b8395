"""Toxic spans and document scores by a linear-chain conditional random field.

Each word of a text is tagged clean or toxic. A word's evidence is the sum of
the weights of its features (itself, its first and last letters), and a
transition weight ties it to its neighbours' tags. Forward-backward gives each
word's marginal chance of being toxic; the words above one half are the
offending spans, and the strongest marginal, calibrated on labelled documents,
is the document's score.

Only documents carry labels, so the words' training tags come from them: a
feature is offensive if toxic documents hold it more often than chance allows,
and a word of a toxic document is toxic if one of its features is offensive.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Words of a document that make up one chain; longer documents are several chains.
CHAIN = 64
#: Weights are kept by a hash of the feature.
BUCKETS = 1 << 18


def features(word: str) -> tuple[str, ...]:
    """A word in lower case and, of longer words, beginnings and the end."""
    n = len(word)
    if n < 5:
        return (word, word[:3] + "-") if n == 4 else (word,)
    found = (word, word[:3] + "-", word[:4] + "-", "-" + word[-4:])
    return found if n == 5 else (*found, word[:5] + "-") if n == 6 else (*found, word[:5] + "-", word[:6] + "-")


def _slots(word: str) -> list[int]:
    return [zlib.crc32(f.encode("utf-8", "replace")) % BUCKETS for f in features(word)]


def marginals(evidence: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Chance of the toxic tag for each word of each chain.

    ``evidence`` (chains x words) is the weight of toxic over clean;
    ``transitions[a, b]`` is the weight of tag ``b`` after tag ``a``.
    """
    n, length = evidence.shape
    t = np.exp(transitions)
    e = np.exp(np.clip(evidence, -30, 30))
    # Only the ratio of toxic to clean matters, in both directions.
    forward, backward = np.empty((n, length)), np.ones((n, length))
    forward[:, 0] = e[:, 0]
    for i in range(1, length):
        r = forward[:, i - 1]
        forward[:, i] = e[:, i] * (t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r)
    for i in range(length - 2, -1, -1):
        r = e[:, i + 1] * backward[:, i + 1]
        backward[:, i] = (t[1, 0] + t[1, 1] * r) / (t[0, 0] + t[0, 1] * r)
    odds = forward * backward
    return odds / (1 + odds)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    transitions: np.ndarray
    #: Score of a document: logistic of calibration[0] + calibration[1] * log odds of its strongest word.
    calibration: tuple[float, float]
    _known: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_known": {}}

    def _evidence(self, words: list[str]) -> list[float]:
        known = self._known
        if len(known) > 300_000:
            known.clear()
        weights = known.get(None) or known.setdefault(None, self.weights.tolist())
        for w in set(words).difference(known):
            known[w] = sum([weights[i] for i in _slots(w)])
        return [known[w] for w in words]

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Marginals of all words of each text, in order."""
        counts, flat = [], []
        for text in texts:
            words = WORD.findall(text.lower())
            counts.append(len(words))
            flat += self._evidence(words)
        flat = np.array(flat, dtype=float)
        sizes, starts = [], []
        at = 0
        for n in counts:
            for s in range(0, n, CHAIN):
                starts.append(at + s)
                sizes.append(min(CHAIN, n - s))
            at += n
        out = np.empty(len(flat))
        sizes, starts = np.array(sizes, dtype=int), np.array(starts, dtype=int)
        for size in np.unique(sizes):  # chains of equal length go together, so none needs filling up
            at = starts[sizes == size][:, None] + np.arange(size)
            out[at] = marginals(flat[at], self.transitions)
        return np.split(out, np.cumsum(counts)[:-1]) if counts else []

    def _score(self, tagged: list[np.ndarray]) -> np.ndarray:
        top = np.array([p.max() if len(p) else 0.0 for p in tagged])
        a, b = self.calibration
        return 1 / (1 + np.exp(-(a + b * log_odds(top))))

    def score_text(self, text: Column) -> Column:
        """Chance that a whole text is toxic; null counts as empty."""

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(self._score(self.tag(texts.tolist())), dtype=float)

        return of(F.coalesce(text.cast("string"), F.lit("")))

    def spans(self, text: Column, at_least: float = 0.5) -> Column:
        """Offending words of a text: start, end (exclusive, code points) and marginal."""

        @F.pandas_udf("array<struct<start int, end int, marginal double>>")
        def of(texts: pd.Series) -> pd.Series:
            out = []
            for t, p in zip(texts, self.tag(texts.tolist())):
                places = [m.span() for m in WORD.finditer(t)] if len(p) and p.max() >= at_least else []
                # Lower-casing a few letters changes how many there are; the words stay in order.
                out.append([{"start": a, "end": b, "marginal": float(q)} for (a, b), q in zip(places, p) if q >= at_least])
            return pd.Series(out, dtype=object)

        return of(F.coalesce(text.cast("string"), F.lit("")))


def log_odds(p):
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p) - np.log1p(-p)


def offensive_features(toxic: list[set], clean: list[set], chance: float = 0.01) -> set[str]:
    """Features that toxic documents hold too often for chance.

    The bound on the chance of a feature's counts, if toxic documents held it
    like any other, must stay under ``chance`` over all features together.
    """
    a, b = Counter(), Counter()
    for counts, docs in ((a, toxic), (b, clean)):
        for words in docs:
            counts.update({f for w in words for f in features(w)})
    share = len(toxic) / max(1, len(toxic) + len(clean))
    limit = math.log(chance / max(1, len(a)))
    found = set()
    for f, n in a.items():
        p = n / (n + b[f])
        if p > max(share, 0.9):
            divergence = p * math.log(p / share) + ((1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0)
            if -(n + b[f]) * divergence < limit:
                found.add(f)
    return found


def train(texts: list[str], toxic: list[int], steps: int = 60, chains: int = 20_000, decay: float = 1e-5) -> ToxicityModel:
    """Train on whole labelled texts.

    All chains with a toxic word are used and, evenly chosen, up to ``chains``
    others. Without both kinds of document every score is the share of toxic ones.
    """
    docs = [WORD.findall(t.lower()) for t in texts]
    kinds = np.array(toxic, dtype=bool)
    model = ToxicityModel(np.zeros(BUCKETS), np.zeros((2, 2)), (0.0, 0.0))
    rate = (kinds.sum() + 0.5) / (len(kinds) + 1)
    model.calibration = (float(log_odds(rate)), 0.0)
    if not kinds.any() or kinds.all():
        return model
    bad = offensive_features([set(d) for d, k in zip(docs, kinds) if k], [set(d) for d, k in zip(docs, kinds) if not k])
    marked = {w for d, k in zip(docs, kinds) if k for w in d if not bad.isdisjoint(features(w))}
    if not marked:
        return model
    with_toxic, others = [], []
    for d, k in zip(docs, kinds):
        for s in range(0, len(d), CHAIN // 4):
            words = d[s:s + CHAIN // 4]
            tags = [k and w in marked for w in words]
            (with_toxic if any(tags) else others).append((words, tags))
    chosen = with_toxic + others[::max(1, len(others) // chains)]
    vocabulary: dict[str, int] = {}
    groups = []
    for size in sorted({len(words) for words, _ in chosen}):  # the last chain of a text is often shorter
        own = [c for c in chosen if len(c[0]) == size]
        groups.append((np.array([[vocabulary.setdefault(w, len(vocabulary)) for w in words] for words, _ in own]),
                       np.array([t for _, t in own], dtype=float)))
    slots = [_slots(w) for w in vocabulary]
    of_word, flat = np.repeat(np.arange(len(slots)), [len(s) for s in slots]), np.array([x for s in slots for x in s])
    # Adagrad on the gradient of the log-likelihood: observed less expected.
    seen_w, seen_t = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    w, t = model.weights, model.transitions

    def followed(p: np.ndarray) -> np.ndarray:
        """How often each tag follows each."""
        a, b = p[:, :-1], p[:, 1:]
        return np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])

    pairs = sum(followed(tags) for _, tags in groups)
    for _ in range(steps):
        evidence = np.bincount(of_word, w[flat], len(slots))
        by_word, expected = np.zeros(len(slots)), np.zeros((2, 2))
        for ids, tags in groups:
            p = marginals(evidence[ids], t)
            by_word += np.bincount(ids.ravel(), (tags - p).ravel(), len(slots))
            expected += followed(p)
        gradient = np.bincount(flat, by_word[of_word], BUCKETS) - decay * len(chosen) * w
        seen_w += gradient ** 2
        w += 0.5 * gradient / np.sqrt(seen_w)
        gradient = pairs - expected
        seen_t += gradient ** 2
        t += 0.1 * gradient / np.sqrt(seen_t)
    x = log_odds(np.array([q.max() if len(q) else 0.0 for q in model.tag(texts)]))
    a = b = 0.0
    for _ in range(50):  # Newton steps of a logistic regression with a light penalty
        q = 1 / (1 + np.exp(-(a + b * x)))
        v = q * (1 - q)
        h = np.array([[v.sum() + 0.1, (v * x).sum()], [(v * x).sum(), (v * x * x).sum() + 0.1]])
        g = np.array([(kinds - q).sum() - 0.1 * a, ((kinds - q) * x).sum() - 0.1 * b])
        step = np.linalg.solve(h, g)
        a, b = a + float(np.clip(step[0], -2, 2)), b + float(np.clip(step[1], -1, 1))
    model.calibration = (a, max(0.0, b))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_kind: tuple[int, int] = (3_000, 1_000),
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out).
    ``per_kind`` bounds the clean and toxic documents, which are chosen by a hash
    of their ids; whole texts are used.
    """
    chosen = None
    for kind, most in enumerate(per_kind):
        part = (labels.where((F.col("toxic") == kind) & F.col("doc_id").isNotNull())
                .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas())
    rows = rows.sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["toxic"].tolist())
