"""Finding personal data in texts by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.  Looser
patterns propose further candidates.  No one labels them by hand: regex, gazetteer and
context labelers vote on every candidate, or abstain.  Expectation-maximisation
estimates from their agreement how reliable each labeler is, and the resulting
probabilities train a classifier of spans, which decides on the loose candidates.
Both are fitted on counts of equal votes and features over the whole corpus, whose
number does not grow with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import written
from playmart.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LOOSE_EMAIL = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63}){1,4}", re.I)
HIDDEN_AT = re.compile(r"[\[(]at[\])]", re.I)
LOOSE_PHONE = re.compile(r"(?<![0-9A-Za-z.+(-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,5}(?![0-9A-Za-z])")
#: Words that announce an address or a number, and words that announce another kind of number.
CUES = re.compile(r"\b(?:e-?mail|mail|contact|write|phone|tel|telephone|call|mobile|cell|fax|dial|telefon|teléfono|téléphone|appelez|anruf)\b[^\n]{0,20}$", re.I)
OTHER = re.compile(r"(?:\b(?:order|invoice|isbn|issn|id|no|version|part|ref|page|art|code|date|number|nr)\b[.: #]*|[$€£#=/:])$", re.I)
#: Common top-level domains.
DOMAINS = frozenset("com org net edu gov info io de fr es uk eu us ca it nl ch at".split())
VOTES, FEATURES = 5, 5
ACCEPT = 0.9
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def emails(text: str) -> Iterator[Span]:
    """From each @ back over the characters of a name and on over a domain, so long words cost no more than short ones."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap within it; matches that fail their check are dropped."""
    found = list(emails(text))
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = only_digits(m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(only_digits(m[0])) <= 15]
    return found


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Further candidates that touch no strict span."""
    hidden = HIDDEN_AT.search(text)
    if not hidden and not DIGIT.search(text):
        return []
    found = [(kind, *m.span()) for kind, pattern in (("email", LOOSE_EMAIL), ("phone", LOOSE_PHONE)) if kind == "phone" or hidden for m in pattern.finditer(text)]
    taken = sorted((a, b) for _, a, b in strict)
    starts = [a for a, _ in taken]
    free = []
    for kind, a, b in found:
        i = int(np.searchsorted(starts, b))
        if all(y <= a for _, y in taken[max(0, i - len(KINDS)) : i]):
            free.append((kind, a, b))
    return free


def vote(text: str, span: Span, strict: bool) -> list[int]:
    """Votes (1 yes, 0 no, 2 abstain) of the labelers, then small numbers that describe the span."""
    kind, a, b = span
    inside, before, digits = text[a:b], text[max(0, a - 30) : a], only_digits(text[a:b])
    known = inside.rsplit(".", 1)[-1].strip(" )]").lower() in DOMAINS if kind == "email" else len(digits) in range(9, 16)
    grouped = len(re.findall(r"[0-9]+", inside))
    votes = [
        1 if strict else 2,
        int(known) if kind in ("email", "phone") else 2,
        1 if CUES.search(before) else 2,
        0 if OTHER.search(before) else 2,
        2 if kind == "email" else int(grouped >= 3 and not re.search(r"\b(?:19|20)[0-9]{2}\b", inside)),
    ]
    return [*votes, int(kind == "email"), min(4, len(digits) // 4), min(4, grouped), int(before[-1:].isalnum()), int(bool(CUES.search(before)))]


def reliabilities(votes: np.ndarray, weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that each candidate is personal data, by expectation-maximisation over labelers that err independently."""
    truth = (0.5 + (votes == 1).sum(1)) / (1 + (votes != 2).sum(1))
    for _ in range(steps):
        log_odds = np.full(len(votes), np.log((weight @ truth + 1) / (weight @ (1 - truth) + 1)))
        for k in range(votes.shape[1]):
            for answer in range(3):
                said = votes[:, k] == answer
                # Labelers start out trusted: a yes is more likely for personal data, a no for anything else.
                trust = {1: (4, 1), 0: (1, 4), 2: (2, 2)}[answer]
                yes = (weight[said] @ truth[said] + trust[0]) / (weight @ truth + 7)
                no = (weight[said] @ (1 - truth[said]) + trust[1]) / (weight @ (1 - truth) + 7)
                log_odds[said] += np.log(yes / no)
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def one_hot(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([*(rows[:, k] == v for k in range(rows.shape[1]) for v in range(5)), np.ones(len(rows))]).astype(float)


def train(groups: list) -> dict[tuple[int, ...], float]:
    """Probability for each combination of votes and features: a logistic model of the estimated truth."""
    rows = np.array([r.votes for r in groups])
    weight = np.array([r["count"] for r in groups], float)
    truth = reliabilities(rows[:, :VOTES], weight)
    x, w = one_hot(rows), np.zeros(rows.shape[1] * 5 + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (truth - p)) - 0.1 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return dict(zip(map(tuple, rows.tolist()), 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), strict=True))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, rank of the kind, kind, end, strict) in order.

    Offsets count characters, ends exclusive.  Strict spans always stay; loose ones are added where the classifier is
    sure.  A null text counts as empty.  An empty table gives no rows.
    """
    span = "start: int, rank: int, kind: string, end: int, strict: boolean"
    schema = f"doc_id long, found array<struct<{span}, votes: array<int>>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.list_(pa.int32()))]))
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                strict = strict_spans(text)
                both = [(s, True) for s in strict] + [(s, False) for s in loose_spans(text, strict)]
                rows.append([{"start": s[1], "rank": KINDS.index(s[0]), "kind": s[0], "end": s[2], "strict": sure, "votes": vote(text, s, sure)} for s, sure in both])
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])

    found = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema), "personal-candidates")
    groups = found.select(F.explode("found.votes").alias("votes")).groupBy("votes").count().collect()
    sure = [list(votes) for votes, p in train(groups).items() if p >= ACCEPT] if groups else []
    accepted = F.array(*[F.array(*map(F.lit, votes)) for votes in sure]) if sure else F.array().cast("array<array<int>>")
    stay = F.filter("found", lambda x: x["strict"] | F.array_contains(accepted, x["votes"]))
    return found.select("doc_id", F.array_sort(F.transform(stay, lambda x: F.struct(*[x[c].alias(c) for c in ("start", "rank", "kind", "end", "strict")]))).alias("spans"))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts of the strict matches by kind."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda x: x["strict"])
    return found.select("doc_id", *[count_kind(strict, kind) for kind in KINDS], F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
