"""Find personal data by expanding anchors that an Aho-Corasick automaton reports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

#: Order in which kinds are listed.  The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "login_url", "iban", "secret")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN_URL = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/@]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_VALUE = re.compile(r"\s*[=:]\s*(\S{8,})")
_KEY_ID = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")

_CUES = {"iban": "IBAN", "secret": ("password", "passwd", "api_key", "secret", "token")}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for cue in _CUES["secret"]:
        for letters in product(*({c, c.upper()} for c in cue)):
            found.add_word("".join(letters), "secret")
    for cue, kind in (("@", "email"), ("+", "phone"), ("://", "login_url"), (_CUES["iban"], "iban"), ("AKIA", "key_id")):
        found.add_word(cue, kind)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def passes_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _byte(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by kind as in KINDS, then by start.

    Within a kind spans don't overlap: an anchor inside the last match, valid
    or not, starts none.  Emails grow left over local-part characters and right
    over a dotted domain; addresses need four parts up to 255; cards 13 to 19
    digits and a right check digit; phones 9 to 15 digits.  Also found: URLs
    with a user's password, account numbers after their cue that pass their
    checksum, and values after cues of credentials in any case.
    """
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys((*KINDS, "card"), 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            spans[kind].append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= past["ip"] and (m := _IP.match(text, last)):
                take("ip", *m.span(), all(map(_byte, m.groups())))
            elif last >= past["ip"]:
                past["ip"] = _run_end(text, last)
            if last >= past["card"]:
                if m := _DIGITS.match(text, last):
                    digits = _only_digits(m[0]) if m.end() - last <= 40 else ""
                    take("card", *m.span(), 13 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "email":
            start = last
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                take("email", start, m.end())
        elif anchor == "phone":
            if m := _PHONE.match(text, last):
                take("phone", *m.span(), 9 <= len(_only_digits(m[0])) <= 15)
        elif anchor == "login_url":
            start = last - 2
            while start > past["login_url"] and text[start - 1].isalnum():
                start -= 1
            if m := _LOGIN_URL.match(text, last - 2):
                take("login_url", start, m.end())
        elif anchor == "iban":
            if m := _IBAN.match(text, last + 1 + len(text[last + 1:last + 4]) - len(text[last + 1:last + 4].lstrip(" :"))):
                take("iban", *m.span(), passes_iban(m[0]))
        elif anchor == "key_id":
            if last - 3 >= past["secret"] and (m := _KEY_ID.match(text, last - 3)):
                take("secret", *m.span())
        elif last >= past["secret"] and (m := _VALUE.match(text, last + 1)):
            take("secret", *m.span(1))
    return [span for kind in KINDS for span in spans[kind]]


def _run_end(text: str, start: int) -> int:
    """End of the run of digits at ``start``: no address begins inside one that starts none."""
    while start < len(text) and text[start] in "0123456789":
        start += 1
    return start


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end) of every row; a null text has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")]
                     for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def listed(spans):
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
