"""Personal data in texts: found from anchors, bounded by small local parsers.

One Aho-Corasick pass finds the characters and words that personal data cannot do without: at-signs,
plus signs, digits, schemes and identifier cues. From each anchor a parser that never backtracks over
what it has read finds the exact start and end and checks the value.

Kinds, in the order used for spans that start together:

* email: address with at least one dot in its host name
* ip: four numbers of at most 255
* card: 14 to 19 digits, single spaces or hyphens between them, with a valid Luhn digit
* phone: plus sign and 10 to 15 digits
* login: web address that carries a user name and password, up to its path
* account: identifier with four or more digits after a cue such as "account no." or "token ="; after "IBAN" only
  a number with its country's length and valid check digits
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.spans import slices

KINDS = ("email", "ip", "card", "phone", "login", "account")
CUES = (
    "token", "password", "passport", "account", "iban", "ssn", "social security", "routing", "api_key", "api key", "apikey", "api-key",
    "secret_key", "secret key", "access_key", "access key", "client_secret", "passwort", "kontonummer", "steuernummer", "mot de passe",
    "numéro de compte", "contraseña", "número de cuenta",
)
"""Words before an identifier, in English, German, French and Spanish; found in lower case, upper case and capitalised."""

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/\"'<>]+")
LEAD = re.compile(r"(?:[ \t_-]*+(?:number|num|no|nr|id)\b\.?+)?+[\"']?+[ \t]*+([:=#]|is\b)?+[ \t]*+[\"']?+", re.I)
"""What may stand between a cue and its value: a word such as "number" or "no.", a colon or the like, and quotes."""

VALUE = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]{7,}|[0-9]{2,7}(?: [0-9]{2,7})+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?![A-Za-z0-9_-])")
IBAN_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18
FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27
MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27
SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
""".split()
IBANS = {x[:2]: re.compile(rf"[A-Za-z]{{2}}[0-9]{{2}}(?:[ \u00a0-]?[A-Za-z0-9]){{{int(x[2:]) - 4}}}(?![A-Za-z0-9])") for x in IBAN_LENGTHS}


def anchors() -> ahocorasick.Automaton:
    """The automaton over all anchors; its values say which parser to call."""
    found = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *((str(d), "digit") for d in range(10))]:
        found.add_word(word, (kind, len(word)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title(), cue.replace("api", "API")}:
            found.add_word(form, ("iban" if cue == "iban" else "account", len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def check_iban(number: str) -> bool:
    """Whether the check digits of an account number, written without spaces, are right."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def find_account(text: str, at: int, iban: bool) -> tuple[int, int] | None:
    """Start and end of the identifier that belongs to a cue ending at `at`; `iban` allows no other kind of number."""
    lead = LEAD.match(text, at)
    start = lead.end()
    if text[start - 1].isalnum():
        return None
    shape = IBANS.get(text[start : start + 2].upper())
    if shape and (number := shape.match(text, start)) and check_iban(re.sub("[ \u00a0-]", "", number[0])):
        return number.span()
    if iban or not lead[1] and DATE.match(text, start):
        return None
    value = VALUE.match(text, start)
    return value.span() if value and len(value[0]) >= 8 and sum(map(str.isdigit, value[0])) >= 4 else None


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """All spans as (start, kind number, end), sorted. Spans of one kind do not overlap."""
    spans = []
    read = dict.fromkeys(KINDS, 0)  # how far each parser has read
    for last, (anchor, size) in automaton.iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= read["ip"]:
                start, parts = at, DOTTED.match(text, at)[0].split(".")
                for k in range(0, len(parts), 4):
                    end = start + len(".".join(parts[k : k + 4]))
                    if len(parts[k : k + 4]) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k : k + 4]):
                        spans.append((start, 1, end))
                    start = end + 1
                read["ip"] = start
            if at >= read["card"]:
                number = NUMBER.match(text, at)
                read["card"] = number.end() if number else at + 1
                if number and 14 <= len(digits := re.sub("[ -]", "", number[0])) <= 19 and luhn(digits):
                    spans.append((at, 2, number.end()))
        elif anchor == "email":
            start = at
            while start > read["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (host := HOST.match(text, at + 1)):
                spans.append((start, 0, host.end()))
                read["email"] = host.end()
        elif anchor == "phone":
            if (number := PHONE.match(text, at)) and 10 <= sum(map(str.isdigit, number[0])) <= 15:
                spans.append((at, 3, number.end()))
        elif anchor == "login":
            start = at
            while start > read["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (address := LOGIN.match(text, at)):
                spans.append((start, 4, address.end()))
                read["login"] = address.end()
        elif at >= read["account"] and (value := find_account(text, last + 1, anchor == "iban")):
            spans.append((value[0], 5, value[1]))
            read["account"] = value[1]
    return sorted(spans)


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Adds the spans of each whole text as array<struct<kind, start, end>>, in place of a column of that name.

    Positions count code points from 0 and ends are exclusive. A null or empty text has no spans. Every
    row is judged by itself, so repeated rows get equal spans.
    """
    kept = docs.drop(spans)
    each = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*kept.schema.fields, T.StructField(spans, T.ArrayType(each))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in slices(batches, text):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t or "", automaton)] for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, spans])

    return kept.mapInArrow(run, schema)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces personal data in the text by the name of its kind in brackets, such as [email].

    Of overlapping spans the one that starts first names the kind, and all of what they cover goes. A null
    text stays null.
    """
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in slices(batches, text):
            clean = []
            for whole in batch.column(text).to_pylist():
                parts, at = [], 0
                for start, kind, end in find_spans(whole or "", automaton):
                    if start >= at:
                        parts += [whole[at:start], f"[{KINDS[kind]}]"]
                    at = max(at, end)
                clean.append("".join([*parts, whole[at:]]) if parts else whole)
            yield batch.set_column(place, text, pa.array(clean, batch.schema.field(text).type))

    return docs.mapInArrow(run, docs.schema)


def joined(spans: str, kinds: tuple[str, ...]) -> Column:
    """The spans of these kinds as kind:start:end, joined by commas."""
    own = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(kind: str, spans: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
