"""Find personal data by weak supervision: simple labelers vote, no hand labels.

Four patterns define certain spans: e-mail addresses, IP addresses, card and
phone numbers. Wider patterns propose further candidates. Labelers of three
kinds vote on each candidate: the regex labelers (shape, checksum), gazetteers
(card issuers, top-level domains, area codes) and the words just before it.
Expectation-maximisation over the counted vote patterns of all texts estimates
how reliable each labeler is, and the resulting probabilities train a logistic
classifier over the features of a span, which decides on the candidates.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")

# The patterns keep each search linear in the text's length: a run of digits
# or address characters is entered only at its beginning.
DIGIT = re.compile("[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Wider shapes: a spelled-out address, and phone numbers in groups of three and four.
SPELLED = re.compile(r"(?<![\w.])[A-Za-z0-9._-]{2,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,64}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z]{2,10})+")
NATIONAL = re.compile(r"(?<![0-9+.-])(?:\+[0-9]{1,3}[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])")

# First digits of the large card issuers, common top-level domains, and words
# that announce a kind of data.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
TOP_LEVEL = frozenset("com org net edu gov io de fr es uk info eu".split())
HINTS = {
    "email": frozenset("email mail contact write correo courriel".split()),
    "ip": frozenset("ip address host server adresse".split()),
    "card": frozenset("card visa mastercard credit karte carte tarjeta payment".split()),
    "phone": frozenset("phone tel telephone call mobile fax telefon fono".split()),
}
AGAINST = frozenset("id order isbn version no number ref serial invoice hash".split())
LABELERS = ("shape", "check", "gazetteer", "context")

Span = tuple[int, int, str]  # begin, end (exclusive), kind


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL:
            begin -= 1
        if begin < at and (domain := DOMAIN.match(text, at + 1)):
            yield begin, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _small(number: str) -> bool:
    return len(number := number.lstrip("0")) < 4 and int(number or 0) <= 255


def certain_spans(text: str) -> list[Span]:
    """The spans the four patterns define, in order of begin, then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    if not DIGIT.search(text):
        return found
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(map(_small, m.group().split(".")))]
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def candidates(text: str, certain: list[Span]) -> list[Span]:
    """Further spans that may be personal data, none touching a certain one or each other."""
    found = [(*m.span(), "email") for m in SPELLED.finditer(text)] if "(at" in text or "[at" in text else []
    if DIGIT.search(text):
        found += [(*m.span(), "phone") for m in NATIONAL.finditer(text)]
        found += [(*m.span(), "card") for m in CARD.finditer(text) if 13 <= len(_digits(m.group())) <= 19]
    kept, taken = [], sorted((a, b) for a, b, _ in certain)
    i = end = 0
    for span in in_order(found):
        while i < len(taken) and taken[i][1] <= span[0]:
            i += 1
        if span[0] >= end and (i == len(taken) or taken[i][0] >= span[1]):
            kept.append(span)
            end = span[1]
    return kept


def votes(text: str, span: Span) -> tuple[int, ...]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for no opinion."""
    begin, end, kind = span
    value, digits = text[begin:end], _digits(text[begin:end])
    before = re.findall(r"[a-z]+", text[max(0, begin - 30) : begin].lower())[-3:]
    joined = (begin > 0 and text[begin - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    if kind == "email":
        check, known = 1 if "@" in value else 0, value.rsplit(".", 1)[-1].lower() in TOP_LEVEL
    elif kind == "ip":
        check, known = 1, not value.startswith(("0.", "127."))
    elif kind == "card":
        check, known = 1 if luhn(digits) else -1, digits.startswith(ISSUERS)
    else:
        check, known = 1 if 9 <= len(digits) <= 15 else -1, value[0] == "+" or digits[0] not in "01"
    hint = 1 if HINTS[kind].intersection(before) else -1 if AGAINST.intersection(before) else 0
    return -1 if joined else 1, check, 1 if known else -1, hint


def features(text: str, span: Span) -> tuple[str, ...]:
    """What the classifier sees of a span; few distinct sets exist."""
    begin, end, kind = span
    value, n = text[begin:end], len(_digits(text[begin:end]))
    cast = votes(text, span)
    marks = "".join(c for c in " -.()+@" if c in value)
    return (kind, f"{kind} digits {n if kind != 'email' else 0}", f"{kind} marks {marks}") + tuple(
        f"{kind} {name} {vote}" for name, vote in zip(LABELERS, cast, strict=True)
    )


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The probability of personal data for each pattern of votes of one kind.

    Expectation-maximisation of a model in which labelers err independently:
    it starts from the majority vote, then estimates how often each labeler
    gives each vote on personal and on other data, with one vote of each kind
    added so that no estimate is certain.
    """
    patterns = np.array(list(counts), np.int64).reshape(len(counts), -1)
    weight = np.array(list(counts.values()), np.float64)
    belief = 1 / (1 + np.exp(-patterns.sum(axis=1).astype(float)))
    for _ in range(rounds):
        share = (weight @ belief + 1) / (weight.sum() + 2)
        odds = np.full(len(patterns), math.log(share / (1 - share)))
        for column in patterns.T:
            for vote in (-1, 0, 1):
                cast = column == vote
                yes = ((weight * belief)[cast].sum() + 1) / ((weight @ belief) + 3)
                no = ((weight * (1 - belief))[cast].sum() + 1) / (weight @ (1 - belief) + 3)
                odds[cast] += math.log(yes / no)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(counts, belief.tolist(), strict=True))


@dataclass(frozen=True)
class SpanClassifier:
    """A weight per feature on the log-odds scale."""

    weights: dict[str, float] = field(default_factory=dict)

    def probability(self, found: tuple[str, ...]) -> float:
        z = sum(self.weights.get(f, 0.0) for f in found)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

    def find(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Certain and added spans of a text."""
        certain = certain_spans(text or "")
        more = candidates(text or "", certain)
        return certain, [s for s in more if self.probability(features(text, s)) > 0.5]


def _train(counts: dict[tuple[tuple[str, ...], tuple[int, ...]], int], steps: int = 500) -> SpanClassifier:
    """Logistic regression on the beliefs of the vote patterns, weighted by count."""
    by_kind: dict[str, Counter] = {}
    for (found, cast), n in counts.items():
        by_kind.setdefault(found[0], Counter())[cast] += n
    beliefs = {kind: reliabilities(c) for kind, c in by_kind.items()}
    names = {f: i for i, f in enumerate(sorted({f for found, _ in counts for f in found}))}
    x = np.zeros((len(counts), len(names)))
    for row, (found, _) in enumerate(counts):
        x[row, [names[f] for f in found]] = 1
    y = np.array([beliefs[found[0]][cast] for found, cast in counts])
    n = np.array(list(counts.values()), np.float64)
    n = n / n.sum()
    w = np.zeros(len(names))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        # Newton steps; the small penalty keeps features that say the same in check.
        slope = x.T @ (n * (p - y)) + 1e-4 * w
        move = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 1e-4 * np.eye(len(w)), slope)
        w = w - move * min(1.0, 4 / max(np.abs(move).max(), 1e-12))
        if np.abs(move).max() < 1e-6:
            break
    return SpanClassifier(dict(zip(names, w.tolist(), strict=True)))


def train_spans(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learn from the spans of all texts.

    Only counts of features and votes reach the driver; both take few values.
    Without any span the classifier adds nothing.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: Counter = Counter()
            for text in frame["text"]:
                certain = certain_spans(text)
                for span in certain + candidates(text, certain):
                    seen[features(text, span), votes(text, span)] += 1
            rows = [(list(f), list(v), n) for (f, v), n in seen.items()]
            yield pd.DataFrame(rows, columns=["features", "votes", "n"])

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    seen = texts.mapInPandas(count, "features array<string>, votes array<int>, n long")
    total = seen.groupBy("features", "votes").agg(F.sum("n").alias("n")).orderBy("features", "votes").collect()
    counts = {(tuple(r["features"]), tuple(r["votes"])): r["n"] for r in total}
    return _train(counts) if counts else SpanClassifier({"": 0.0})


SPANS = "array<struct<kind: string, begin: int, end: int>>"


def personal_spans(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with columns ``certain_spans`` and ``added_spans`` (kind, begin and
    exclusive end in characters), found in the whole text. Null texts have none.
    Existing columns of those names are replaced."""

    @F.pandas_udf(f"certain {SPANS}, added {SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [[[(k, a, b) for a, b, k in part] for part in model.find(t)] for t in texts]
        return pd.DataFrame(found, columns=["certain", "added"])

    found = docs.drop("certain_spans", "added_spans").withColumn("found_spans", find(F.col(text_col)))
    both = (F.col("found_spans.certain").alias("certain_spans"), F.col("found_spans.added").alias("added_spans"))
    return found.select("*", *both).drop("found_spans")


def mask_personal_data(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal span of the text replaced by its kind in angle
    brackets; of overlapping spans, one mark covers all. Null texts stay null."""

    def mask(text: str) -> str:
        out, end = [], 0
        for a, b, kind in in_order([s for part in model.find(text) for s in part]):
            if a >= end:
                out += [text[end:a], f"<{kind}>"]
            end = max(end, b)
        return "".join([*out, text[end:]])

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn(text_col, masked(F.col(text_col)))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in ``documents``: counts of the certain spans, a digest of
    them, and all spans as kind:begin:end."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_spans(docs, train_spans(docs)).drop("text")

    def of_kind(kind):
        return lambda span: span["kind"] == kind

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    rank = {kind: i for i, kind in enumerate(KINDS)}

    def place(s):
        order = F.element_at(F.create_map(*[F.lit(x) for pair in rank.items() for x in pair]), s["kind"])
        return F.struct(s["begin"].alias("begin"), order.alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))

    every = F.array_sort(F.transform(F.concat("certain_spans", "added_spans"), place))
    return found.select(
        "doc_id",
        *[F.size(F.filter("certain_spans", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("certain_spans")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
        F.size("added_spans").cast("long").alias("n_added"),
    )
