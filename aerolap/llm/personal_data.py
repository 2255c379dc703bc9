"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find what is well formed.  A character tagger, trained on what
the patterns found, adds what only looks like it, such as a card number with a
digit gone wrong.
"""

from __future__ import annotations

import re
import string
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.tagger import Tagger
from aerolap.operators.stats import materialize

KINDS = ("email", "ip", "card", "phone")
# Each pattern takes time in proportion to the text.  An e-mail address is found from
# its @ (see ``_emails``), and an address of numbers begins where a number does.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = string.ascii_letters + string.digits + "._%+-"
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SIGN = "[0-9@]"  # none of the four kinds does without
# How the texts that may hold each kind are picked for training.
LIKELY = {"email": "@", "ip": r"[0-9]\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]", "card": "[0-9]([ -]?[0-9]){15}", "phone": r"\+[0-9]"}
CORE = 48        # characters that a window decides on
EDGE = 24        # characters that it sees on either side of them
RUN = 64         # windows decoded together, at most
SPANS = "array<struct<kind:string,start:int,end:int,learned:boolean>>"

# Characters as the tagger sees them: what matters is their kind, and a few signs.
_SIGNS = " \n@.+-()_%:/=\"',#|"


def _symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(codes, 128)]


def _table() -> np.ndarray:
    table = np.full(129, 1, np.int8)
    table[128] = 2
    for first, last, symbol in (("a", "z", 3), ("A", "Z", 4), ("0", "9", 5)):
        table[ord(first):ord(last) + 1] = symbol
    for i, sign in enumerate(_SIGNS):
        table[ord(sign)] = 6 + i
    return table


_TABLE = _table()
SYMBOLS = 6 + len(_SIGNS)  # 0 is outside the text


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        parts = [p.lstrip("0") for p in found.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses that don't overlap: LOCAL characters, an @ and a DOMAIN."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        # The next address begins after this one, or after an @ that belongs to none.
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """Well-formed spans by kind and start, and places where a pattern matched but its check failed."""
    good, failed = [("email", *span) for span in _emails(text)], []
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if _holds(kind, match.group()):
                good.append((kind, *match.span()))
            else:
                failed.append(match.span())
    return good, failed


def _sign_windows(text: str) -> np.ndarray:
    """Numbers of the windows that hold an @ or a number; one of more than CORE digits is no personal data."""
    found = [range(m.start() // CORE, (m.end() - 1) // CORE + 1) for m in re.finditer("@|[0-9]++", text)
             if m.end() - m.start() <= CORE]
    return np.unique(np.fromiter((at for places in found for at in places), np.int64))


def _tags(spans: list[tuple[str, int, int]], length: int) -> np.ndarray:
    """Tag 0 outside; each kind has one for its first character and one for the others."""
    tags = np.zeros(length, np.int8)
    for kind, start, end in reversed(spans):
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def _padded(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(EDGE, np.int8), _symbols(text), np.zeros(CORE + EDGE, np.int8)])


def _windows(padded: np.ndarray, cores: np.ndarray) -> np.ndarray:
    return padded[cores[:, None] * CORE + np.arange(CORE + 2 * EDGE)]


@dataclass
class PersonalDataFinder:
    """Patterns, and the tagger that adds to them (None: patterns only)."""

    tagger: Tagger | None
    least: float = 6.0  # how much likelier an added span must be than none, as a log ratio

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Spans of each text by kind and start, learned ones marked; ends are exclusive."""
        out, runs = [], []
        for number, text in enumerate(texts):
            out.append([(*s, False) for s in pattern_spans(text)[0]])
            if self.tagger is None:
                continue
            # Only windows with a sign can hold a span; their neighbours may hold its ends.
            signs = _sign_windows(text)
            cores = np.unique(np.concatenate([signs - 1, signs, signs + 1]))
            cores = cores[(cores >= 0) & (cores * CORE < len(text))]
            if len(cores):
                for run in np.split(cores, np.flatnonzero(np.diff(cores) > 1) + 1):
                    # Parts of a long run overlap by a window on either side, and keep what begins in their own.
                    runs += [(number, run[max(0, at - 1):at + RUN + 1], run[at] * CORE, (run[min(at + RUN, len(run)) - 1] + 1) * CORE)
                             for at in range(0, len(run), RUN)]
        if runs:
            self._add(texts, runs, out)
        order = {k: i for i, k in enumerate(KINDS)}
        return [sorted(s, key=lambda x: (order[x[0]], x[1])) for s in out]

    def _add(self, texts, runs, out) -> None:
        """Scores windows, joins their cores into runs, and decodes each run as a whole."""
        padded = {number: _padded(texts[number]) for number in {run[0] for run in runs}}
        taken = {number: bytearray(len(texts[number])) for number in padded}
        for number, covered in taken.items():
            for _, start, end, _ in out[number]:
                covered[start:end] = b"x" * (end - start)
        windows = np.concatenate([_windows(padded[number], cores) for number, cores, *_ in runs])
        scores = np.concatenate([self.tagger.emissions(windows[i:i + 1024])[:, EDGE:EDGE + CORE]
                                 for i in range(0, len(windows), 1024)])
        sizes = np.array([len(cores) for _, cores, *_ in runs])
        first = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for part in np.array_split(same, -(-len(same) * size // 2048)):
                own = scores[first[part][:, None] + np.arange(size)].reshape(len(part), size * CORE, -1)
                for run, path, score in zip(part, self.tagger.decode(own), own):
                    if path.any():
                        number, cores, begin, end = runs[run]
                        for span in self._likely(texts[number], int(cores[0]) * CORE, path, score):
                            _, a, b, _ = span
                            if begin <= a < end and not any(taken[number][a:b]):
                                taken[number][a:b] = b"x" * (b - a)
                                out[number].append(span)

    def _likely(self, text: str, offset: int, path: np.ndarray, score: np.ndarray) -> Iterator[tuple[str, int, int, bool]]:
        """The decoded spans that are likely enough."""
        step = self.tagger.parts["step"]
        kinds = (path + 1) // 2
        edges = np.flatnonzero(np.diff(np.concatenate([[0], kinds, [0]])) != 0)
        for a, b in zip(edges[:-1], edges[1:]):
            if not kinds[a]:
                continue
            tags = np.concatenate([[0], path[a:b], [0]])
            gain = score[np.arange(a, b), path[a:b]].sum() - score[a:b, 0].sum() + step[tags[:-1], tags[1:]].sum() - step[0, 0] * (b - a + 1)
            start, end = offset + int(a), min(offset + int(b), len(text))
            first, last = start - CORE, end + CORE  # a longer number is no personal data
            while start > max(first, 0) and text[start - 1].isdigit() and text[start].isdigit():
                start -= 1
            while end < min(last, len(text)) and text[end - 1].isdigit() and text[end].isdigit():
                end += 1
            if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum():
                continue  # a part of a longer word or code
            if gain >= self.least and re.search(SIGN, text[start:end]):
                yield KINDS[kinds[a] - 1], start, end, True

    def spans(self, text: Column) -> Column:
        """Array of (kind, start, end, learned) in code points; empty for NULL and clean texts."""
        @F.arrow_udf(SPANS)
        def personal_spans(texts: pa.Array) -> pa.Array:
            held = np.flatnonzero(pc.match_substring_regex(texts, SIGN).fill_null(False).to_numpy(zero_copy_only=False))
            out: list[list] = [[] for _ in range(len(texts))]
            for at in range(0, len(held), 200):
                part = held[at:at + 200]
                for i, found in zip(part.tolist(), self.find(texts.take(pa.array(part)).to_pylist())):
                    out[i] = [dict(zip(("kind", "start", "end", "learned"), s)) for s in found]
            return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                     ("learned", pa.bool_())])))

        return personal_spans(text)

    def redact(self, text: Column) -> Column:
        """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
        @F.arrow_udf("string")
        def redacted(texts: pa.Array) -> pa.Array:
            held = pc.match_substring_regex(texts, SIGN).fill_null(False)
            if not pc.any(held).as_py():
                return texts
            out = texts.to_pylist()
            places = np.flatnonzero(held.to_numpy(zero_copy_only=False)).tolist()
            for at in range(0, len(places), 200):
                part = places[at:at + 200]
                for i, found in zip(part, self.find([out[i] for i in part])):
                    out[i] = replace_spans(out[i], found)
            return pa.array(out, pa.string())

        return redacted(text)


def replace_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def train(texts: list[str], most_windows: int = 4000, steps: int = 160, seed: int = 3) -> PersonalDataFinder:
    """Trains the tagger on windows around the patterns' spans and on others with digits.

    A text gives at most 50 windows, picked at random.  Windows where a pattern matched
    but its check failed are left out: they are what the tagger is to judge for itself.
    Without any well-formed span there is nothing to learn, which a warning tells.
    """
    rng, marked, plain = np.random.default_rng(seed), [], []
    for text in texts:
        good, failed = pattern_spans(text)
        tags = np.concatenate([np.zeros(EDGE, np.int8), _tags(good, len(text)), np.zeros(CORE + EDGE, np.int8)])
        unsure = np.zeros(len(tags), bool)
        for start, end in failed:
            if end - start > 6 and not tags[EDGE + start:EDGE + end].any():
                unsure[EDGE + start:EDGE + end] = True
        cores = rng.permutation(_sign_windows(text))[:50]
        cores = np.unique(np.append(cores, rng.integers(0, len(text) // CORE + 1)))
        for window, at in zip(_windows(_padded(text), cores), cores * CORE):
            own = tags[at:at + CORE + 2 * EDGE]
            if not unsure[at:at + CORE + 2 * EDGE].any():
                (marked if own.any() else plain).append((window, own))
    if not marked:
        warnings.warn("no text to learn from holds well-formed personal data: only the patterns apply")
        return PersonalDataFinder(None)
    chosen = [group[i] for group in (marked, plain) for i in rng.permutation(len(group))[:most_windows // 2]]
    tagger = Tagger(SYMBOLS, 2 * len(KINDS) + 1)
    tagger.train(np.stack([w for w, _ in chosen]), np.stack([t for _, t in chosen]), steps)
    return PersonalDataFinder(tagger)


def fit(documents: DataFrame, most_documents: int = 3000, most_chars: int = 20_000) -> PersonalDataFinder:
    """Trains on at most ``most_documents`` texts of ``documents`` (doc_id, text), of at most ``most_chars`` characters.

    A fifth of them each may hold an e-mail address, an IP address, a card and a phone
    number, so that no kind is missed where others are frequent; the rest have some digit or @.
    """
    # Only ids are ranked; the texts of the chosen ones follow.
    short = documents.where(F.col("text").rlike(SIGN) & (F.length("text") <= most_chars))
    likely = materialize(short.select("doc_id", *[F.col("text").rlike(sign).alias(kind) for kind, sign in LIKELY.items()]))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = likely.orderBy(*order).limit(most_documents // 5).select("doc_id")
    for kind in KINDS:
        chosen = chosen.union(likely.where(kind).orderBy(*order).limit(most_documents // 5).select("doc_id"))
    rows = short.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").orderBy("doc_id", "text").collect()
    return train([r["text"] or "" for r in rows])
