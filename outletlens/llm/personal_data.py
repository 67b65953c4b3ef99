"""Personal data in texts: certain forms by rule, others by weak supervision.

E-mail and IP addresses, payment cards and international phone numbers have forms that decide alone (``BASE``).
For the kinds in ``MORE`` a pattern only proposes spans. Labelers then vote on each span or abstain: by its
form, by word lists, by the words before it. Nobody has labelled these spans, so expectation-maximisation
estimates from agreement how reliable each labeler is and how likely each span is private, and a logistic
classifier trained on those estimates makes the decision. Spans with equal votes and features are alike, so the
driver sees only counts of such patterns, of which there are a few thousand at most.

Null and empty texts have no spans. Spans count code points and end before ``end``. Rows with equal ids or
texts are searched each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table

BASE = ["email", "ip", "card", "phone"]
MORE = ["local_phone", "national_id", "bank_account", "secret", "hidden_email", "name"]
KINDS = BASE + MORE

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

GIVEN_NAMES = ["Ahmed", "Anna", "Carlos", "Daniel", "David", "Elena", "Emma", "Fatima", "Hans", "James", "Jean", "John", "José", "Laura", "Li", "Maria", "Mary", "Michael", "Mohammed", "Olga", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sofia", "Thomas", "Wei", "William", "Yuki"]
TITLES = ["dr", "dear", "frau", "herr", "madame", "miss", "mr", "mrs", "ms", "name", "prof", "señor", "señora"]
MAIL_HOSTS = ["gmail", "gmx", "hotmail", "icloud", "outlook", "proton", "yahoo"]
#: Words that often stand before a span of each kind.
CUES = {
    "local_phone": ["call", "cell", "contact", "fax", "mobile", "phone", "tel", "telefon", "teléfono"],
    "national_id": ["id", "identity", "insurance", "security", "social", "ssn"],
    "bank_account": ["account", "bank", "iban", "konto", "transfer"],
    "secret": ["apikey", "auth", "bearer", "credential", "key", "passwd", "password", "pwd", "secret", "token"],
    "hidden_email": ["contact", "email", "mail", "reach", "write"],
    "name": TITLES,
}
#: Words before numbers and codes that are not private.
OTHER_CUES = ["article", "build", "chapter", "checksum", "commit", "doi", "figure", "invoice", "isbn", "order", "page", "section", "sha", "version"]

_PROPOSED = {
    "local_phone": re.compile(r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "bank_account": re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"),
    "secret": re.compile(r"(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{20,}"),
    "hidden_email": re.compile(r"(?<![\w.])[\w.]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,64})+"),
    "name": re.compile(rf"\b(?:{'|'.join(GIVEN_NAMES)}) [A-Z][a-zà-ÿ]+\b"),
}
_WITHOUT_DIGITS = {"hidden_email", "name"}


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Starts from each @, so that long texts without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield start, end
        end = max(end, at + 1)
        at = text.find("@", end)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(number of the kind, start, end) of all spans whose form decides."""
    spans = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in (part.lstrip("0") or "0" for part in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if 13 <= len(digits := [int(c) for c in m[0] if c not in " -"]) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _by_form(kind: str, span: str, before: list[str]) -> bool | None:
    digits = [c for c in span if "0" <= c <= "9"]
    if kind == "secret":
        return False if len(digits) < 3 or len(digits) == len(span) or "--" in span else True if len(set(span)) >= 10 else None
    if kind in ("local_phone", "national_id"):
        return False if len(set(digits)) < 3 or digits[0] == "0" else None
    if kind == "bank_account":
        account = span.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    return True if kind == "hidden_email" else None


def _by_list(kind: str, span: str, before: list[str]) -> bool | None:
    if kind == "name":
        return True if before[-1:] and before[-1] in TITLES else None
    return True if kind == "hidden_email" and any(host in span.lower() for host in MAIL_HOSTS) else None


def _by_cue(kind: str, span: str, before: list[str]) -> bool | None:
    return True if any(word in CUES[kind] for word in before) else None


def _by_other_cue(kind: str, span: str, before: list[str]) -> bool | None:
    return False if any(word in OTHER_CUES for word in before) else None


def _by_run(kind: str, span: str, before: list[str]) -> bool | None:
    """Numbers that count up or repeat are examples."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    return False if len(digits) > 6 and (digits in "01234567890123456789" or len(set(digits)) == 1) else None


LABELERS: list[Callable[[str, str, list[str]], bool | None]] = [_by_form, _by_list, _by_cue, _by_other_cue, _by_run]
_FEATURES = len(LABELERS) * 2 + 2 + len(MORE)


def _pattern(kind: str, span: str, before: list[str]) -> int:
    """Votes, two features of the span and its kind as the bits of one number."""
    bits = []
    for labeler in LABELERS:
        vote = labeler(kind, span, before)
        bits += [vote is True, vote is False]
    bits += [len(span) >= 24, span.upper() == span, *(kind == k for k in MORE)]
    return sum(bit << i for i, bit in enumerate(bits))


def proposed_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(number of the kind, start, end, pattern) of the spans to decide on; none meets another or one in ``taken``."""
    digits, found = _DIGIT.search(text), []
    if not digits and "at" not in text and not any(name in text for name in GIVEN_NAMES):
        return found
    used = sorted((start, end) for _, start, end in taken)
    for kind, pattern in _PROPOSED.items():
        if not digits and kind not in _WITHOUT_DIGITS or kind == "hidden_email" and "(at)" not in text and "[at]" not in text:
            continue
        own, i = [], 0
        for m in pattern.finditer(text):
            while i < len(used) and used[i][1] <= m.start():
                i += 1
            if i == len(used) or used[i][0] >= m.end():
                before = re.findall(r"\w+", text[max(0, m.start() - 40) : m.start()].lower())
                own.append((m.start(), m.end()))
                found.append((KINDS.index(kind), *own[-1], _pattern(kind, m[0], before)))
        used = sorted(used + own)
    return found


def estimate_private(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely spans of each pattern are private, by expectation-maximisation over the labelers' votes."""
    bits = (patterns[:, None] >> np.arange(_FEATURES)) & 1
    yes, no = bits[:, : 2 * len(LABELERS) : 2], bits[:, 1 : 2 * len(LABELERS) : 2]
    votes = np.stack([yes, no, 1 - yes - no], axis=2)
    private = (yes.sum(1) + 0.5) / (yes.sum(1) + no.sum(1) + 1)
    for _ in range(rounds):
        share = np.clip((counts @ private + 1) / (counts.sum() + 2), 0.01, 0.99)
        logs = np.zeros((len(patterns), 2))
        for side, weight in enumerate((counts * (1 - private), counts * private)):
            # The start of the counts says that labelers err less often than not.
            prior = np.array([4.0, 1.0, 5.0] if side else [1.0, 4.0, 5.0])
            seen = np.einsum("p,plv->lv", weight, votes) + prior
            logs[:, side] = np.einsum("plv,lv->p", votes, np.log(seen / seen.sum(1, keepdims=True)))
        private = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1] + np.log((1 - share) / share), -50, 50)))
    return private


def train_classifier(patterns: np.ndarray, counts: np.ndarray, private: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant) on the estimated labels, by Newton's method."""
    x = np.column_stack([(patterns[:, None] >> np.arange(_FEATURES)) & 1, np.ones(len(patterns))]).astype(float)
    weight, scale = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (scale * (p - private)) + 1e-3 * weight
        weight -= np.linalg.solve((x * (scale * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weight)), slope)
    return weight


def _accepted(found: DataFrame) -> list[int]:
    """The patterns that the trained classifier takes for private."""
    rows = found.select(F.explode("proposed.pattern").alias("pattern")).groupBy("pattern").count().collect()
    if not rows:
        return []
    patterns, counts = (np.array(x, np.int64) for x in zip(*rows, strict=True))
    weight = train_classifier(patterns, counts, estimate_private(patterns, counts))
    x = np.column_stack([(patterns[:, None] >> np.arange(_FEATURES)) & 1, np.ones(len(patterns))])
    return patterns[x @ weight > 0].tolist()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "first", "end")]))
    more_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "first", "end", "pattern")]))
    for batch in batches:
        base, more = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base.append(spans := base_spans(text))
            more.append(proposed_spans(text, spans))
        named = lambda rows, names: [[dict(zip(names, span, strict=True)) for span in row] for row in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(named(base, ("kind", "first", "end")), base_type), pa.array(named(more, ("kind", "first", "end", "pattern")), more_type)],
            names=["row", "doc_id", "base", "proposed"])


def find(docs: DataFrame) -> DataFrame:
    """row (a hash of id and text), doc_id, the base spans and all spans (kind, first, end) of each row of ``docs``."""
    texts = docs.select(F.xxhash64(docs.doc_id, docs.text).alias("row"), docs.doc_id.cast("long").alias("doc_id"), docs.text.alias("text"))
    span = "kind: int, first: int, end: int"
    found = scratch_table(texts.mapInArrow(_search, f"row long, doc_id long, base array<struct<{span}>>, proposed array<struct<{span}, pattern: int>>"), "personal_data")
    private = F.array(*[F.lit(p) for p in _accepted(found)]).cast("array<int>")
    chosen = F.filter("proposed", lambda s: F.array_contains(private, s["pattern"]))
    added = F.transform(chosen, lambda s: F.struct(s["kind"].alias("kind"), s["first"].alias("first"), s["end"].alias("end")))
    return found.select("row", "doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _listed(spans: str) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["first"], s["end"])), ",")


@F.pandas_udf(StringType())
def _masked(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with ``<kind>`` in place of each span; of spans that overlap, the first covers both."""
    def mask(text: str, spans: list) -> str:
        parts, at = [], 0
        for first, end, kind in sorted((s["first"], s["end"], s["kind"]) for s in spans):
            if first >= at:
                parts += [text[at:first], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return pd.Series([t if s is None else mask(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with placeholders for personal data; same rows and columns."""
    spans = find(docs).filter(F.size("spans") > 0).select(F.col("row").alias("at"), "spans").dropDuplicates(["at"])
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(docs.doc_id, docs.text).alias("row"))
    text = rows.join(spans, F.col("row") == F.col("at"), "left").withColumn("text", _masked("doc.text", "spans"))
    return text.select(*[
        F.col("text") if name == "text" else F.length("text").cast("long").alias(name) if name == "n_chars" else F.col("doc").getField(name).alias(name) for name in docs.columns])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, checksum and list of the spans in every document."""
    found = find(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == BASE.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
