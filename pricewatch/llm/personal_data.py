"""Personal data in texts: fixed formats, and candidates selected by boosted trees.

Four formats are certain enough to take as they are: e-mail and IP addresses, card
numbers and international phone numbers. For everything else, generous patterns
propose spans that may overlap. Boosted trees score each one by its format and by the
words before it, and a threshold per kind, set on held-out examples, selects spans.
The trees are trained on the made-up examples of :mod:`personal_data_examples`.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.boosted_trees import BoostedTrees
from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.personal_data_examples import examples

FORMATS = ("email", "ip", "card", "phone")
PROPOSED = {
    "secret": re.compile(r"(?<![A-Za-z0-9_/+=.-])(?=[A-Za-z_/+=.-]{0,60}[0-9])[A-Za-z0-9_/+=.-]{16,}"),
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?(?:[ /.-][0-9]{2,8}){1,4}(?![0-9])"),
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}(?![A-Za-z0-9])"),
    "identity": re.compile(r"(?<![0-9-])[0-9]{2,4}[ -][0-9]{2,4}[ -][0-9]{2,5}(?![0-9-])"),
    "spelled_email": re.compile(r"(?<![\w.])[\w.]{2,40} ?[\[(]? ?(?:at|AT) ?[\])]? ?[\w.]{2,40}? ?[\[(]? ?(?:dot|DOT|\.) ?[\])]? ?[a-z]{2,4}\b"),
}
KINDS = (*FORMATS, *PROPOSED)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CUES = {
    "secret": re.compile(r"token|key|secret|passw|bearer|credential|auth|schlüssel|kennwort|mot de passe|clé|contraseña|clave|jeton", re.I),
    "local_phone": re.compile(r"tel|phone|call|fax|mobil|ring|dial|ruf|handy|tél|appel|portable|llam", re.I),
    "account": re.compile(r"iban|account|konto|bank|transfer|überweis|compte|virement|cuenta", re.I),
    "identity": re.compile(r"ssn|social|passport|identity|tax id|insurance|steuer|ausweis|sécurité|pasaporte", re.I),
    "spelled_email": re.compile(r"mail|write|contact|reach|schreib|écri|correo|courriel", re.I),
}
OTHER_CUE = re.compile(r"commit|sha|isbn|order|sku|version|dat|ref|réf|page|seite|file|image|https?:|hash|digest|checksum|no\.|arti[ck]|bestell|pedido|jahr", re.I)
PRECISION = 0.98


def passes_luhn(digits: str) -> bool:
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(2 * n - 9 * (n > 4) for n in numbers[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@`` so that long words cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of e-mail and IP addresses, card numbers and phone numbers."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every span that a generous pattern proposes."""
    return [(m.start(), k, m.end()) for k, name in enumerate(KINDS) if name in PROPOSED
            for m in PROPOSED[name].finditer(text)]


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a candidate."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    name, groups = KINDS[kind], re.findall("[0-9]+", span)
    digits = "".join(groups)
    letters, upper = sum(map(str.isalpha, span)), sum(map(str.isupper, span))
    account = span.replace(" ", "")
    checked = int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 if name == "account" else False
    return [
        *(kind == k for k in range(len(FORMATS), len(KINDS))),
        len(span), len(digits) / len(span), letters / len(span), upper / len(span), len(set(span)) / len(span),
        len(groups), max(map(len, groups), default=0), len(digits), span.count(" "), span.count("-"), span.count("."),
        bool(re.fullmatch("[0-9a-fA-F]+", span)), "(" in span or "[" in span, checked,
        before.rstrip()[-1:] in tuple("\"'=:"), after in tuple("\"'"),
        bool(CUES[name].search(before)), bool(OTHER_CUE.search(before)),
    ]


class Selector:
    """Scores candidates, with one threshold per kind."""

    def __init__(self, seed: int = 7, size: int = 6000):
        """Train on ``size`` made-up examples, and set the thresholds on a third as many of other patterns."""
        x, y = self.labelled(seed, size, "train")
        held, right = self.labelled(seed + 1, size // 3, "tune")
        self.trees = BoostedTrees().fit(x, y)
        chance = self.trees.chance(held)
        self.threshold = np.ones(len(KINDS))
        for k in range(len(FORMATS), len(KINDS)):
            of_kind = held[:, k - len(FORMATS)] == 1
            for least in np.arange(0.95, 0.45, -0.05):  # the least threshold down to which precision holds
                taken = of_kind & (chance >= least)
                if taken.any() and right[taken].mean() < PRECISION:
                    break
                self.threshold[k] = least

    @staticmethod
    def labelled(seed: int, size: int, part: str) -> tuple[np.ndarray, np.ndarray]:
        """Features of every candidate in the examples of a part, and 1 where it is personal data."""
        rows = [(features(text, *span), (KINDS[span[1]], span[0], span[2]) in wanted)
                for text, wanted in examples(seed, size, part) for span in candidates(text)]
        return np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float)

    def __call__(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The selected candidates, best first, that overlap neither ``taken`` nor a better one."""
        spans = candidates(text)
        if not spans:
            return []
        chance = np.concatenate([self.trees.chance(np.array([features(text, *s) for s in spans[i:i + 1000]], float))
                                 for i in range(0, len(spans), 1000)])
        chosen, held = [], []  # ``held`` has the taken parts of the text in order; none overlaps another
        for start, _, end in sorted(taken):
            if held and start < held[-1][1]:
                held[-1] = (held[-1][0], max(end, held[-1][1]))
            else:
                held.append((start, end))
        for i in np.argsort(-chance, kind="stable").tolist():
            start, kind, end = spans[i]
            at = bisect_left(held, (end,))
            if chance[i] >= self.threshold[kind] and not (at and start < held[at - 1][1]):
                held.insert(at, (start, end))
                chosen.append(spans[i])
        return chosen


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text`` and ``spans`` of ``kind, start, end``.

    Places count code points; the end is exclusive. Spans are ordered by start, then kind.
    Formats may overlap each other; selected candidates overlap nothing. A null or empty
    text has no spans. Repeated rows are searched row by row; other columns are ignored; an
    empty table gives an empty result.
    """
    select = docs.sparkSession.sparkContext.broadcast(Selector())

    def rows(texts):
        for doc_id, text in texts:
            fixed = fixed_formats(text or "")
            spans = sorted(fixed + select.value(text or "", fixed))
            yield doc_id, text, [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), rows,
                    "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>")


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return text if not spans else "".join(parts) + text[done:]


def redacted(spark: SparkSession) -> Callable[[Column], Column]:
    """A column function that replaces the personal data in a text; null stays null."""
    select = spark.sparkContext.broadcast(Selector())

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            fixed = fixed_formats(text or "")
            out.append(redact(text, [(KINDS[k], a, b) for a, k, b in fixed + select.value(text or "", fixed)]))
        return pd.Series(out, dtype=object)

    return replace


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every stored document, without the data."""
    found = find_personal_data(read_documents(spark, tables_dir)).drop("text")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in FORMATS]
    return found.select("doc_id", *counts, F.sha2(_joined(of(*FORMATS)), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
