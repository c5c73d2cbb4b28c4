"""Personal data in texts, by weak supervision.

1. Patterns find candidate spans.  Strict ones (email, ip, card, phone) always
   count; loose ones (numbers that may be cards or phones, assigned credentials) are
   doubtful.
2. Labelers vote on each candidate: its format, a gazetteer of words that announce
   such data, the text just before it, and its shape.  Each votes yes, no or abstains.
3. The vote patterns are counted over all documents.  Expectation-maximisation on
   these counts estimates each labeler's reliability without any labelled row.
4. A logistic span classifier is trained on the resulting probabilities and decides
   on the doubtful candidates.

Positions are code points, ends exclusive.  NULL and empty texts have no spans.
Repeated rows are handled each; rows without an id keep a NULL id.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.staging import stored
from flowscope.llm.words import texts

KINDS = ("email", "ip", "card", "phone", "credential")
BASE_KINDS = KINDS[:4]
LABELERS = ("format", "announced", "context", "shape")
#: Votes: 0 abstains, 1 no, 2 yes.
ABSTAINS, NO, YES = 0, 1, 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts inside a run of digits would need a failed start earlier in that run, so the look-behind changes no match.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"\(?(?<![0-9+])[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_CREDENTIAL = re.compile(r"\b(?:password|passwd|pwd|secret|token|api_?key)\b\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{6,})", re.IGNORECASE)
_CREDENTIAL_SIGN = re.compile(r"[=:]")
#: Words that announce personal data, in the languages of the corpus.
ANNOUNCING = frozenset("""
call phone tel telephone mobile fax contact card visa credit account mail email password secret token key
telefon anruf handy karte konto kennwort passwort appeler mobile carte compte courriel
llamar tarjeta cuenta correo contraseña teléfono téléphone
""".split())
#: Words after which a number is an amount or a reference, not personal data.
COUNTING = frozenset("page pages version chapter figure table total usd eur price seite preis prix precio".split())


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
            at = text.find("@", done)
        else:
            done, at = at + 1, text.find("@", at + 1)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all emails, IPv4 addresses, card numbers and international phone numbers, sorted."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def doubtful_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that no strict span touches: cards with a wrong check digit, national phone numbers, credentials."""
    found = []
    for m in _CARD.finditer(text):
        if 13 <= len(m[0]) <= 23 and 13 <= sum(map(str.isdigit, m[0])) <= 16:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _LOOSE_PHONE.finditer(text)]
    if _CREDENTIAL_SIGN.search(text):
        found += [(m.start(1), 4, m.end(1)) for m in _CREDENTIAL.finditer(text)]
    kept: list[tuple[int, int, int]] = []
    taken = sorted((a, b) for a, _, b in strict)
    edges = np.maximum.accumulate([b for _, b in taken]) if taken else taken
    for a, kind, b in sorted(found):
        k = int(np.searchsorted(edges, a, "right")) if taken else 0
        if (k == len(taken) or taken[k][0] >= b) and (not kept or kept[-1][2] <= a):
            kept.append((a, kind, b))
    return kept


def votes(text: str, start: int, kind: int, end: int) -> int:
    """The labelers' votes on a span, as digits to base 3 in the order of ``LABELERS``."""
    span = text[start:end]
    digits = "".join(c for c in span if "0" <= c <= "9")
    before = re.findall(r"\w+", text[max(0, start - 40):start].lower())[-3:]
    if kind == 4:
        regular = YES if digits and not span.isdigit() else NO
    elif kind == 2:
        regular = YES if _luhn(digits) else NO
    else:
        regular = YES if kind < 2 or 9 <= len(digits) <= 15 else ABSTAINS
    announced = YES if ANNOUNCING & set(before) else ABSTAINS
    context = NO if COUNTING & set(before) or text[max(0, start - 1):start] in ("$", "€", "#", "/") else YES if text[max(0, start - 2):start].strip() in ("", ":", "=", '="', ",", ".") else ABSTAINS
    spread = len(set(digits))
    shape = (YES if len(set(span)) >= 6 else NO) if kind in (0, 4) else NO if spread <= 2 else YES if spread >= 4 else ABSTAINS
    return sum(v * 3**k for k, v in enumerate((regular, announced, context, shape)))


def _votes_of(pattern: int) -> list[int]:
    return [pattern // 3**k % 3 for k in range(len(LABELERS))]


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span with each vote pattern is personal data.

    ``patterns``: rows of votes; ``counts``: spans with these votes.  Starts from the
    majority vote and alternates between reliabilities and probabilities.
    """
    belief = np.clip(0.5 + 0.25 * ((patterns == YES).sum(1) - (patterns == NO).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        yes, no = counts * belief, counts * (1 - belief)
        share = np.clip((yes.sum() + 1) / (counts.sum() + 2), 0.01, 0.99)
        odds = np.full(len(patterns), np.log(share / (1 - share)))
        for k in range(patterns.shape[1]):
            for vote in (NO, YES):
                said = patterns[:, k] == vote
                # Two added votes say that a labeler is right more often than wrong.
                right, wrong = (3, 1) if vote == YES else (1, 3)
                odds += said * np.log(((yes[said].sum() + right) / (yes.sum() + 6)) / ((no[said].sum() + wrong) / (no.sum() + 6)))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _vote_features(patterns: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    return np.column_stack([patterns == YES, patterns == NO, kinds[:, None] == np.arange(len(KINDS)), np.ones(len(kinds))]).astype(float)


def train_span_classifier(patterns: np.ndarray, kinds: np.ndarray, counts: np.ndarray, belief: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic classifier fitted to the estimated probabilities, each pattern weighted by its count."""
    x = _vote_features(patterns, kinds)
    weights, mass = np.zeros(x.shape[1]), counts / max(1, counts.sum())
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (mass * (belief - p)) - 1e-3 * weights
        curve = (x * (mass * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


_CANDIDATE = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("strict", pa.bool_()), ("votes", pa.int32())])


def _candidates(batches):
    for batch in batches:
        found = []
        for text in texts(batch.column("text")):
            strict = strict_spans(text)
            spans = [(s, True) for s in strict] + [(s, False) for s in doubtful_spans(text, strict)]
            found.append([{"start": a, "kind": k, "end": b, "strict": sure, "votes": votes(text, a, k, b)} for (a, k, b), sure in sorted(spans)])
        yield pa.RecordBatch.from_arrays([*(c for c, n in zip(batch.columns, batch.schema.names) if n != "text"), pa.array(found, pa.list_(_CANDIDATE))],
                                         [*(n for n in batch.schema.names if n != "text"), "found"])


def accepted_votes(candidates: DataFrame) -> Column:
    """Condition on a candidate ``x``: strict, or accepted by the classifier trained on all ``candidates``."""
    counted = candidates.select(F.explode("found").alias("x")).groupBy("x.kind", "x.votes").count().collect()
    accepted = []
    if counted:
        kinds, counts = np.array([r["kind"] for r in counted]), np.array([r["count"] for r in counted], float)
        patterns = np.array([_votes_of(r["votes"]) for r in counted])
        weights = train_span_classifier(patterns, kinds, counts, estimate_reliability(patterns, counts))
        accepted = [r["kind"] * 3**len(LABELERS) + r["votes"] for r, z in zip(counted, _vote_features(patterns, kinds) @ weights) if z >= 0]
    return F.array(*map(F.lit, accepted)).cast("array<int>")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end, strict; sorted) of every document.

    The candidates of all documents are stored once; texts are read a single time.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "array<struct<start:long,kind:int,end:long,strict:boolean,votes:int>>"
    candidates = stored(rows.mapInArrow(_candidates, f"doc_id long, found {kind}"), "candidates")
    good = accepted_votes(candidates)
    return candidates.select("doc_id", F.filter("found", lambda x: x["strict"] | F.array_contains(good, x["kind"] * 3**len(LABELERS) + x["votes"])).alias("spans"))


def span_digest(spans: DataFrame) -> DataFrame:
    """Counts of each strict kind, a hash of the strict spans and all spans as text."""

    def digest(batches):
        for batch in batches:
            counts, hashes, joined = [], [], []
            for spans in batch.column("spans").to_pylist():
                told = [(x["strict"], x["kind"], f"{KINDS[x['kind']]}:{x['start']}:{x['end']}") for x in spans]
                counts.append([sum(sure and k == kind for sure, k, _ in told) for kind in range(len(BASE_KINDS))])
                hashes.append(hashlib.sha256(",".join(t for sure, _, t in told if sure).encode()).hexdigest())
                joined.append(",".join(t for _, _, t in told))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(len(BASE_KINDS))),
                                              pa.array(hashes, pa.string()), pa.array(joined, pa.string())],
                                             ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    return spans.mapInArrow(digest, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns with all personal data in ``text`` replaced by its kind.

    Classifier decisions need the votes of all documents first, so texts are read twice.
    """
    rows = documents.select(F.col("text").cast("string").alias("text"))
    good = rows.mapInArrow(_candidates, "found array<struct<start:long,kind:int,end:long,strict:boolean,votes:int>>")
    accepted = set(good.sparkSession.range(1).select(accepted_votes(good)).first()[0])
    place = documents.columns.index("text")

    def clean(batches):
        for batch in batches:
            out = []
            for text in batch.column(place).to_pylist():
                strict = strict_spans(text or "")
                doubtful = [(a, k, b) for a, k, b in doubtful_spans(text or "", strict) if k * 3**len(LABELERS) + votes(text, a, k, b) in accepted]
                out.append(redact(text, sorted(strict + doubtful)) if strict or doubtful else text)
            yield batch.set_column(place, "text", pa.array(out, batch.column(place).type))

    return documents.mapInArrow(clean, documents.schema)
