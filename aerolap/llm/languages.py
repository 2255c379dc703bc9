"""Language identification by a mixture over whole documents.

A document may hold passages in several languages.  Its proportions are found by
expectation-maximisation over short blocks of byte n-grams; languages whose
removal costs less likelihood than the penalty for keeping them are dropped, and
the largest of the remaining ones names the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.buffers import padded_bytes, steps

BUCKETS = 1 << 17   # hashed n-grams per language
GRAM = 4            # bytes in an n-gram
BLOCK = 16          # n-grams that are taken to be of one language
PAD = 4
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that ends at each byte, without case for ASCII letters."""
    low = _LOWER[data]
    code = low.copy()
    for back in range(1, GRAM):
        code[back:] |= low[:-back] << np.uint32(8 * back)
    code *= np.uint32(2654435761)
    return code >> np.uint32(15)


@dataclass
class LanguageModel:
    """Log likelihood of each n-gram bucket in each language."""

    languages: list[str]
    log_likelihood: np.ndarray  # (BUCKETS, languages)
    penalty: float = 3.0

    def proportions(self, texts: pa.Array) -> np.ndarray:
        """Each text's language proportions, 0 for languages that were dropped; empty texts are all 0."""
        out = [np.zeros((0, len(self.languages)))]
        for part in steps(texts):
            data, starts, lengths = padded_bytes(part, PAD)
            shares = np.zeros((len(part), len(self.languages)))
            if (full := lengths > 0).any() and self.languages:
                shares[full] = self._mixtures(_grams(data), starts[full], lengths[full])
            out.append(shares)
        return np.concatenate(out)

    def _mixtures(self, grams, starts, lengths) -> np.ndarray:
        blocks = -(-lengths // BLOCK)
        first = np.cumsum(blocks) - blocks
        owner = np.repeat(np.arange(len(starts)), blocks)
        begin = starts[owner] + (np.arange(len(owner)) - first[owner]) * BLOCK
        # A block ends with its text: the sums leave out the padding between texts.
        cuts = np.stack([begin, np.minimum(begin + BLOCK, (starts + lengths)[owner])], 1).reshape(-1)
        table = self.log_likelihood[grams]
        table = np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)])
        scores = np.add.reduceat(table, cuts)[::2].astype(np.float64)
        top = scores.max(1, keepdims=True)
        likely = np.exp(scores - top)
        base = np.add.reduceat(top[:, 0], first)

        active = np.ones((len(starts), len(self.languages)), bool)
        shares, fit = _expectation_maximisation(likely, owner, first, blocks, active)
        fit = fit + base
        for _ in range(len(self.languages) - 1):
            ranked = np.where(active, shares, np.inf)
            fewer = active.copy()
            fewer[np.arange(len(starts)), ranked.argmin(1)] = False
            fewer[active.sum(1) == 1] = active[active.sum(1) == 1]
            next_shares, next_fit = _expectation_maximisation(likely, owner, first, blocks, fewer)
            next_fit = next_fit + base
            better = (next_fit + self.penalty * np.log1p(blocks) >= fit) & (active.sum(1) > 1)
            if not better.any():
                break
            active[better], shares[better], fit[better] = fewer[better], next_shares[better], next_fit[better]
        return shares

    def predict(self, text: Column) -> Column:
        """Struct of ``lang_pred`` and ``score``, the language's share of the text.

        NULL and texts without a letter get ``und`` and 0, as does every text
        when nothing was learned.
        """
        @F.arrow_udf("lang_pred string, score double")
        def language(texts: pa.Array) -> pa.Array:
            shares = self.proportions(texts)
            best = shares.argmax(1) if self.languages else np.zeros(len(shares), int)
            known = has_letter(texts) & (shares.sum(1) > 0)
            names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            score = np.where(known, shares.max(1, initial=0.0), 0.0)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                                              ["lang_pred", "score"])

        return language(text)


def _expectation_maximisation(likely, owner, first, blocks, active, rounds: int = 8):
    """Proportions of the active languages per text, and the log likelihood they reach."""
    shares = active / active.sum(1, keepdims=True)
    for _ in range(rounds):
        joint = shares[owner] * likely
        total = joint.sum(1, keepdims=True) + 1e-300
        joint /= total
        shares = np.add.reduceat(joint, first) / blocks[:, None]
    total = (shares[owner] * likely).sum(1) + 1e-300
    return shares, np.add.reduceat(np.log(total), first)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script; NULL has none."""
    ascii_letter = pc.match_substring_regex(texts, "[A-Za-z]").fill_null(False).to_numpy(zero_copy_only=False)
    out = ascii_letter.copy()
    for i in np.flatnonzero(~ascii_letter):
        out[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return out


def gram_counts(documents: DataFrame) -> DataFrame:
    """How often each n-gram bucket occurs per language, over ``documents`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                mine = batch.column("text").filter(pc.equal(langs.indices, code))
                for part in steps(mine):
                    data, starts, lengths = padded_bytes(part, PAD)
                    inside = np.zeros(len(data) + 1, np.int8)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, starts + lengths, -1)
                    own += np.bincount(_grams(data)[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(own[seen])],
                ["lang", "gram", "n"])

    known = documents.where(F.col("lang").isNotNull()).select("lang", "text")
    return (known.mapInArrow(count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def fit(documents: DataFrame) -> LanguageModel:
    """Learns every language from all texts of ``documents`` (lang, text) whose lang isn't NULL.

    What reaches the driver is bounded by languages times hash buckets.
    """
    counts = gram_counts(documents).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    codes = pc.index_in(counts["lang"], pa.array(names, pa.string())).to_numpy() if names else np.zeros(0, int)
    table = np.zeros((BUCKETS, len(names)))
    if names:
        table[counts["gram"].to_numpy(), codes] = counts["n"].to_numpy()
    log_likelihood = np.log((table + 0.1) / (table.sum(0) + 0.1 * BUCKETS)).astype(np.float32)
    return LanguageModel(names, log_likelihood)
