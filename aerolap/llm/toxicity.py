"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two passages are alike when they share short letter sequences, also where other
characters stand between the letters (``i.d.i.o.t``).  The machine is trained on
passages of labelled documents with a few of them as landmarks (Nyström
approximation).  As the kernel is a sum over letter sequences, the trained
machine collapses into one weight per sequence, and scoring costs the same
however many landmarks it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.buffers import padded_bytes, steps

SPAN = 7          # symbols that a sequence of four may spread over
PASSAGE = 8       # sequence ends that make one passage
DECAY = 0.7       # weight of each symbol skipped inside a sequence
PAD = 16          # zeros between texts: no passage spans two of them
BLOCK = 500_000   # symbols scored at a time
SEQUENCES = 32 ** 4

# Where the first three symbols lie, counted back from the fourth.
BACK = [tuple(sorted(c, reverse=True)) for c in combinations(range(1, SPAN), 3)]


def _symbol_table() -> np.ndarray:
    """Last byte of a character to one of 32 symbols: 26 letters without case, 5 for non-ASCII characters, 0 for the rest."""
    table = np.zeros(256, np.uint8)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    table[128:] = 27 + np.arange(128, 256) % 5
    return table


SYMBOL_TABLE = _symbol_table()


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each after PAD zeros; where each text starts, and its length.

    A character is one symbol, and so is a run of characters that are no letters.
    Between letters that stand alone such a run is left out, so ``i--d--i--o--t``
    reads like the word itself.
    """
    data, starts, lengths = padded_bytes(texts, 0)
    data = np.append(data, np.zeros(3, np.uint8))
    lead, second, third = data[:-3], data[1:-2], data[2:-1]
    # Latin signs (U+0080 to U+00BF) and general punctuation (U+2000 to U+207F) are no letters.
    sign = lead == 0xC2
    sign[1:] |= sign[:-1]
    general = np.flatnonzero((lead == 0xE2) & (second < 0x82) & (third > 0))
    sign[general + 2] = True
    found = SYMBOL_TABLE[lead] * ~sign
    kept = (second & 0xC0) != 0x80  # the last byte of each character
    text_of = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)[kept]
    found = found[kept]
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:] == 0) & (found[:-1] == 0) & (text_of[1:] == text_of[:-1])
    found, text_of = found[~again], text_of[~again]

    beside, beside_of = np.pad(found, 2), np.pad(text_of, 2, constant_values=-1)

    def near(step: int) -> np.ndarray:
        at = slice(2 + step, 2 + step + len(found))
        return beside[at] * (beside_of[at] == text_of)

    joint = (found == 0) & (near(-1) > 0) & (near(1) > 0) & (near(-2) == 0) & (near(2) == 0)
    found, text_of = found[~joint], text_of[~joint]
    lengths = np.bincount(text_of, minlength=len(starts))
    starts = np.cumsum(lengths + PAD) - lengths
    out = np.zeros(int(lengths.sum()) + PAD * (len(lengths) + 1), np.int32)
    out[np.arange(len(found)) + PAD * (text_of + 1)] = found
    return out, starts, lengths


def _best(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The highest score within each text; none of the texts is empty."""
    return np.maximum.reduceat(scores, np.stack([starts, starts + lengths], 1).reshape(-1))[::2]


@dataclass
class ToxicityModel:
    """Weight of each four-symbol sequence, and the logistic curve over the best passage."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The most toxic passage of each text; an empty text has margin 0."""
        out = [np.zeros(0)]
        for part in steps(texts):
            data, starts, lengths = symbols(part)
            best = np.zeros(len(part))
            if (full := lengths > 0).any():
                best[full] = _best(_scores(data, self.weights), starts[full], lengths[full])
            out.append(best)
        return np.concatenate(out)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -50, 50)))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, from its whole text (NULL counts as empty)."""
        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(text)


def _sequences(s: np.ndarray):
    """Per way to skip symbols: the code of the sequence ending at each symbol, and its weight."""
    a, b, c, n = s << 15, s << 10, s << 5, len(s) - SPAN + 1
    for i, j, k in BACK:
        at = SPAN - 1
        code = a[at - i:at - i + n] | b[at - j:at - j + n]
        code |= c[at - k:at - k + n]
        code |= s[at:]
        yield code, DECAY ** (i - 3)


def _ends(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weight of the sequences that end at each symbol."""
    out = np.zeros(len(data), np.float32)
    if len(data) < SPAN:
        return out
    for code, decay in _sequences(data):
        found = weights[code]
        found *= np.float32(decay)
        out[SPAN - 1:] += found
    return out


def _passages(ends: np.ndarray) -> np.ndarray:
    """Sums over the PASSAGE symbols from each symbol on."""
    step, out = 1, ends
    while step < PASSAGE:
        out = out + np.append(out[step:], np.zeros(step, out.dtype))
        step *= 2
    return out


def _scores(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of the passage that begins at each symbol."""
    out = np.empty(len(data), np.float32)
    for lo in range(0, len(data), BLOCK):
        first = max(0, lo - SPAN + 1)
        own = _passages(_ends(data[first:lo + BLOCK + PASSAGE], weights))
        out[lo:lo + BLOCK] = own[lo - first:lo - first + BLOCK]
    return out


def _features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences of the passages beginning at ``at``: passage, code and weight."""
    window = data[at[:, None] + np.arange(1 - SPAN, PASSAGE)]
    rows, codes, weights = [], [], []
    flat = window.reshape(-1)
    width = window.shape[1]
    for code, decay in _sequences(flat):
        code = np.concatenate([np.zeros(SPAN - 1, code.dtype), code]).reshape(-1, width)[:, SPAN - 1:]
        rows.append(np.repeat(np.arange(len(at)), PASSAGE))
        codes.append(code.reshape(-1))
        weights.append(np.full(code.size, decay, np.float32))
    rows, codes, weights = map(np.concatenate, (rows, codes, weights))
    keep = codes != 0
    return rows[keep], codes[keep], weights[keep]


def _kernel(data: np.ndarray, at: np.ndarray, vocabulary: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of the passages at ``at`` against the landmarks (dense over their vocabulary)."""
    out = np.empty((len(at), len(landmarks)), np.float32)
    for lo in range(0, len(at), 256):
        rows, codes, weights = _features(data, at[lo:lo + 256])
        place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
        known = vocabulary[place] == codes
        block = np.bincount(rows[known] * len(vocabulary) + place[known], weights[known],
                            minlength=256 * len(vocabulary)).astype(np.float32).reshape(256, -1)
        out[lo:lo + 256] = (block @ landmarks.T)[:len(at) - lo]
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Linear machine with squared hinge loss and balanced classes, by Newton steps; last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    each = np.where(y > 0, len(y) / 2 / max(1, (y > 0).sum()), len(y) / 2 / max(1, (y < 0).sum())) * cost / len(y)
    each = each.astype(x.dtype)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 1e-3
    ridge[-1, -1] = 1e-9
    active = np.ones(len(y), bool)
    for _ in range(rounds):
        xa, ea = x[active], each[active]
        w = np.linalg.solve(ridge + xa.T @ (xa * ea[:, None]), xa.T @ (ea * y[active]))
        now = y * (x @ w) < 1
        if (now == active).all() or not now.any():
            break
        active = now
    return w


def _curve(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve from margin to probability, with targets kept off 0 and 1, balanced by class."""
    pos, neg = max(1, int((y > 0).sum())), max(1, int((y < 0).sum()))
    target = np.where(y > 0, (pos + 1) / (pos + 2), 1 / (neg + 2))
    each = np.where(y > 0, 0.5 / pos, 0.5 / neg)
    centre, spread = margins.mean(), margins.std() or 1.0
    x = np.stack([(margins - centre) / spread, np.ones(len(y))], 1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (each * p * (1 - p))[:, None]) + np.eye(2) * 1e-6,
                               x.T @ (each * (target - p)) - 1e-6 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(0.0, w[0] / spread), w[1] - max(0.0, w[0] / spread) * centre


def train(texts: pa.Array, toxic: np.ndarray, landmarks: int = 256, rounds: int = 4,
          seed: int = 7) -> ToxicityModel:
    """Fits the machine to whole labelled texts (``toxic`` holds 0 and 1).

    Labels belong to texts, the machine to passages: a toxic text counts by its
    most toxic passage and by those that stand out from nearly all clean texts, a
    clean one by the passage most easily taken for toxic.
    The first passages come from sequences far more frequent in toxic texts;
    each round then trains on the passages that the machine before it picked.
    Without texts of both kinds every text gets the share of toxic ones.
    """
    y = np.where(np.asarray(toxic) > 0, 1.0, -1.0)
    share = float((y > 0).mean()) if len(y) else 0.0
    nothing = ToxicityModel(np.zeros(SEQUENCES, np.float32), 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    if not 0 < share < 1:
        return nothing
    data, starts, lengths = symbols(texts)
    inside = lengths > 0
    y, starts, lengths = y[inside], starts[inside], lengths[inside]
    if not 0 < (y > 0).sum() < len(y):
        return nothing

    weights = _contrast(data, starts, lengths, y)
    rng, pool_at, pool_y = np.random.default_rng(seed), [], []
    for _ in range(rounds):
        scores = _scores(data, weights)
        best = np.array([s + int(scores[s:s + n].argmax()) for s, n in zip(starts, lengths)])
        clean = np.flatnonzero(y < 0)
        positive = np.unique(np.concatenate([
            best[y > 0], *(_peaks(scores, s, n, np.quantile(scores[best[clean]], 0.995))
                           for s, n in zip(starts[y > 0], lengths[y > 0]))]))
        other = starts[clean] + (rng.random(len(clean)) * lengths[clean]).astype(np.int64)
        pool_at = [*pool_at, best[clean], other]
        negative = np.unique(np.concatenate(pool_at))
        at = np.concatenate([positive, negative])
        sign = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
        weights = _fit_passages(data, at, sign, landmarks, rng)
    model = ToxicityModel(weights, 1.0, 0.0)
    scores = _scores(data, weights)
    margins = _best(scores, starts, lengths)
    model.slope, model.offset = _curve(margins.astype(float), y)
    return model


def _peaks(scores: np.ndarray, start: int, length: int, least: float, most: int = 2) -> np.ndarray:
    """The best separate passages of one text whose score is above ``least``."""
    own, out = scores[start:start + length].copy(), []
    while len(out) < most and own[at := int(own.argmax())] > max(least, 0):
        out.append(start + at)
        own[max(0, at - PASSAGE):at + PASSAGE] = -np.inf
    return np.array(out, np.int64)


def _contrast(data, starts, lengths, y) -> np.ndarray:
    """Log ratio of the shares of toxic and clean texts that hold each unbroken sequence."""
    counts = {1.0: np.zeros(SEQUENCES, np.int32), -1.0: np.zeros(SEQUENCES, np.int32)}
    for start, length, sign in zip(starts, lengths, y):
        s = data[start - 3:start + length]
        counts[sign][np.unique(s[:-3] << 15 | s[1:-2] << 10 | s[2:-1] << 5 | s[3:])] += 1
    in_toxic, in_clean = counts[1.0], counts[-1.0]
    ratio = np.log((in_toxic + 0.1) / ((y > 0).sum() + 0.2)) - np.log((in_clean + 0.1) / ((y < 0).sum() + 0.2))
    ratio[(in_toxic < 2) | (ratio < 1)] = 0
    ratio[0] = 0
    return (ratio * in_toxic).astype(np.float32)


def _fit_passages(data, at, sign, landmarks: int, rng) -> np.ndarray:
    """Machine over the landmark features of the passages, collapsed to weights per sequence."""
    marks = np.concatenate([rng.permutation(at[sign > 0])[:landmarks * 3 // 4],
                            rng.permutation(at[sign < 0])[:landmarks // 4]])
    rows, codes, weights = _features(data, marks)
    vocabulary, places = np.unique(codes, return_inverse=True)
    dense = np.zeros((len(marks), len(vocabulary)), np.float32)
    np.add.at(dense, (rows, places), weights)
    gram = (dense @ dense.T).astype(np.float64)
    scale = np.trace(gram) / len(marks)
    values, vectors = np.linalg.eigh(gram / scale)
    good = values > 1e-4
    root = vectors[:, good] / np.sqrt(values[good])
    x = _kernel(data, at, vocabulary, dense) @ (root / scale).astype(np.float32)
    w = _machine(x, sign)
    out = np.zeros(SEQUENCES, np.float32)
    out[vocabulary] = dense.T @ (root @ w[:-1]) / scale
    return out


def fit(documents: DataFrame, labels: DataFrame, most_per_class: int = 1500, most_chars: int = 20_000) -> ToxicityModel:
    """Trains on labelled documents: ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``most_per_class`` toxic and twice as many clean documents are used,
    picked by a hash of their id, of which those of over ``most_chars`` characters are
    left out, so the driver's share is bounded; labels that are NULL don't count, and an id
    labelled twice counts as toxic if either label says so.
    """
    marked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (marked.where("toxic > 0").orderBy(*order).limit(most_per_class)
              .unionByName(marked.where("toxic <= 0").orderBy(*order).limit(2 * most_per_class)))
    short = documents.where(F.coalesce(F.length("text"), F.lit(0)) <= most_chars)
    rows = (short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy())
