"""Secrets in texts: known shapes, and strings whose characters look random.

Known shapes are assignments to password-like names, access keys and long hexadecimal
numbers. The entropy scan looks at every longer unbroken string: a window slides over each
run of one character class, character counts change by one in and one out, and a stretch
where the Shannon entropy stays at or above the class's limit is reported, unless the
allow-list knows the string as harmless. Known shapes are taken out first, so that a secret
right beside one is judged by itself.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import annotate, read_table

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_base64")

CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{20,}")
WINDOW = 20
#: Character classes of the entropy scan, with the bits per character that count as random.
CLASSES = {"entropy_hex": (re.compile("[0-9a-fA-F]{20,}"), 3.0),
           "entropy_base64": (re.compile("[A-Za-z0-9+/_=-]{20,}"), 3.9)}
#: Strings that are never secrets: no digit or no letter, UUIDs, dates and versions, and words
#: joined by signs.
ALLOWED = [re.compile(p) for p in (
    r"[^0-9]*", r"[^A-Za-z]*",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"([A-Za-z]+|[0-9]{1,4})([-_/.=+]+([A-Za-z]+|[0-9]{1,4}))+")]
#: Counted-up alphabets and placeholders. They make the letters and digits around them harmless,
#: up to the next sign, but not the rest of a path. One sample key of many manuals has signs.
PLACEHOLDERS = ("0123456789", "abcdefgh", "example", "placeholder", "xxxx")
ELEMENT = re.compile("wJalrXUtnFEMI/K7MDENG/bPxRfiCY[A-Za-z]*|[A-Za-z0-9]+")
WEIGHT = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretch(text: str, limit: float) -> tuple[int, int] | None:
    """Start and end of the part covered by windows with at least ``limit`` bits a character."""
    counts = dict.fromkeys(text, 0)
    total, first, last = 0.0, -1, -1
    for i, char in enumerate(text):
        n = counts[char]
        total += WEIGHT[n + 1] - WEIGHT[n]
        counts[char] = n + 1
        if i >= WINDOW - 1:
            if log2(WINDOW) - total / WINDOW >= limit:
                first, last = (i - WINDOW + 1 if first < 0 else first), i + 1
            n = counts[gone := text[i - WINDOW + 1]]
            total += WEIGHT[n - 1] - WEIGHT[n]
            counts[gone] = n - 1
    return None if first < 0 else (first, last)


def blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with spaces in place of the spans; all other characters keep their position."""
    out, done = [], 0
    for start, end in sorted(spans):
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join(out) + text[done:] if out else text


def harmless(string: str) -> bool:
    """Whether the allow-list knows the string, whatever signs stand around it."""
    return any(p.fullmatch(s) for s in {string, string.strip("-_/.=+")} for p in ALLOWED)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for at, run in [(m.start(), m[0]) for m in CANDIDATE.finditer(text)]:
        if "AKIA" in run:
            found += [("access", at + m.start(), at + m.end()) for m in ACCESS.finditer(run)]
        found += [("hex", at + m.start(), at + m.end()) for m in HEX.finditer(run)]
    samples = []
    if any(word in low for word in PLACEHOLDERS):
        samples = [m.span() for m in ELEMENT.finditer(text)
                   if any(word in m[0].lower() for word in PLACEHOLDERS)]
    for kind, (pattern, limit) in CLASSES.items():
        rest = blanked(text, samples + [s[1:] for s in found])
        for at, run in [(m.start(), m[0]) for m in CANDIDATE.finditer(rest)]:
            if harmless(run):
                continue
            for m in pattern.finditer(run):
                if not harmless(m[0]) and (hit := random_stretch(m[0], limit)):
                    found.append((kind, at + m.start() + hit[0], at + m.start() + hit[1]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: the kind, start and end (code points) of every secret in each text.

    Null and empty texts have none.
    """
    def start():
        return lambda texts: [[[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)]
                               for t in texts]]

    return annotate(docs, "secrets array<struct<kind:string,start:bigint,end:bigint>>", start, keep)


def masked(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping ones by a single mark."""
    out, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with the secrets in ``text`` replaced by a mark; null texts stay null."""
    clean = annotate(docs, "__masked string", lambda: lambda texts: [list(map(masked, texts))])
    return (clean.withColumn("text", F.when(F.col("text").isNotNull(), F.col("__masked")))
            .drop("__masked"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known kind, their digest, and all spans as text."""
    found = with_secrets(read_table(spark, folder, "documents"), keep=["doc_id"])
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
