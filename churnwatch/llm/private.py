"""Personal data in texts: patterns propose spans, checksums confirm them, context decides.

A kind of data has a pattern that finds all places where it might stand, and a
check of what stands there: the Luhn sum of card numbers, the remainder modulo 97
of bank accounts, ranges and lengths. What passes starts with the score of its
kind, which words nearby raise or lower. Kinds whose form alone says little, such
as dates, need such words to be reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("score", pa.float64())]))

#: Characters before and behind a span in which its context words count.
NEAR = 48
#: What words that support a kind, or speak against it, do to its score.
SUPPORT, DOUBT = 0.35, -0.35

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]++)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
                  r"|[0-3]?[0-9][./][01]?[0-9][./](?:19|20)[0-9]{2})(?![0-9])")
SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
SEPARATORS = str.maketrans("", "", " -().+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place & 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international account number leaves 1, letters counting from 10 on."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses: from each '@', back over the local part and on over the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_addresses(text: str) -> Iterator[tuple[int, int]]:
    """IPv4 addresses. A number that starts none is passed as a whole."""
    for match in ADDRESS.finditer(text):
        parts = match.groups()
        parts = [part.lstrip("0") for part in parts if part]
        if len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield match.span()


def find_cards(text: str) -> Iterator[tuple[int, int]]:
    for match in CARD.finditer(text):
        digits = match[0].translate(SEPARATORS)
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.span()


def find_phones(text: str) -> Iterator[tuple[int, int]]:
    for match in PHONE.finditer(text):
        if 10 <= len(match[0].translate(SEPARATORS)) <= 15:
            yield match.span()


def find_accounts(text: str) -> Iterator[tuple[int, int]]:
    """International bank account numbers, without words in capitals that follow them."""
    for match in ACCOUNT.finditer(text):
        end = match.end()
        while end - match.start() >= 15:
            if passes_mod97(text[match.start():end]):
                yield match.start(), end
                break
            end = text.rfind(" ", match.start(), end)


def find_dates(text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in DATE.finditer(text))


def find_social(text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in SOCIAL.finditer(text))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; spans with a score of ``least`` or more are reported."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    least: float = 0.0
    support: tuple[str, ...] = ()
    doubt: tuple[str, ...] = ()
    _words: tuple = field(init=False, repr=False, default=())

    def __post_init__(self):
        pattern = [re.compile(rf"\b(?:{'|'.join(map(re.escape, words))})\b", re.I) if words else None
                   for words in (self.support, self.doubt)]
        object.__setattr__(self, "_words", tuple(pattern))

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """(kind, start, end, score) of each reported span, leftmost first."""
        for start, end in self.find(text):
            score = self.score
            around = f"{text[max(0, start - NEAR):start]}\n{text[end:end + NEAR]}"
            for words, change in zip(self._words, (SUPPORT, DOUBT)):
                if words and words.search(around):
                    score += change
            if score >= self.least:
                yield self.name, start, end, round(min(1.0, max(0.0, score)), 2)


#: Kinds in the order in which spans with one start are listed. Context words are English,
#: French, German and Spanish.
KINDS = (
    Kind("email", find_emails, 0.9, support=("mail", "email", "e-mail", "contact", "correo")),
    Kind("ip", find_addresses, 0.6, support=("ip", "address", "host", "server", "client"),
         doubt=("version", "release", "section", "chapter")),
    Kind("card", find_cards, 0.65, support=("card", "credit", "visa", "mastercard", "carte", "karte",
                                            "kreditkarte", "tarjeta"),
         doubt=("order", "tracking", "isbn", "invoice")),
    Kind("phone", find_phones, 0.65, support=("phone", "call", "tel", "mobile", "fax", "telefon",
                                              "téléphone", "teléfono")),
    Kind("iban", find_accounts, 0.7, 0.5, support=("iban", "account", "bank", "konto", "compte",
                                                   "cuenta")),
    Kind("social_security", find_social, 0.3, 0.5, support=("ssn", "social security"),
         doubt=("order", "part", "invoice")),
    Kind("birth_date", find_dates, 0.2, 0.5, support=("born", "birth", "birthday", "dob", "geboren",
                                                      "geburtsdatum", "né le", "née le",
                                                      "fecha de nacimiento")),
)


def find_private(docs: DataFrame, keep: list[str] | None = None,
                 kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with ``spans``: (kind, start, end, score) of the personal data in ``text``.

    ``keep`` names the columns to return with them, all by default.

    Spans are sorted by start, then by the order of ``kinds``; positions count
    code points, ends are exclusive. Spans of one kind don't overlap, those of
    different kinds may. Null and empty texts have none. Other columns and
    repeated rows stay as they are, but for a column named ``spans``, which this
    one replaces. Each pattern passes a text once, however long it is.
    """
    order = {kind.name: place for place, kind in enumerate(kinds)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                text = text.as_py() or ""
                spans = [span for kind in kinds for span in kind.spans(text)]
                spans.sort(key=lambda span: (span[1], order[span[0]]))
                found.append([dict(zip(("kind", "start", "end", "score"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found, _SPANS)],
                names=[*(f"c{i}" for i in range(batch.num_columns - 1)), "spans"])

    kept = [c for c in (docs.columns if keep is None else keep) if c != "spans"]
    rows = docs.select(F.col("text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])
    types = [f"c{i} {rows.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(kept))]
    found = rows.mapInArrow(run, ", ".join([*types, f"spans {SPANS}"]))
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], "spans")
