"""Find personal data in texts, also where it is disguised, with offsets into the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import text_slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
_LOOKALIKES = str.maketrans("аеорсухіјѕԁһАВЕКМНОРСТУХІЈЅοαεικνρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ․。。∙＠",
                            "aeopcyxijsdhABEKMHOPCTYXIJSoaeiknptuxABEZHIKMNOPTYX....@")
_DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
#: Each of them, full-width signs and other scripts' digits as the one character that it stands for.
_PLAIN = ({c: unicodedata.normalize("NFKC", chr(c)) for c in range(ord("！"), ord("～") + 1)}
          | {ord(c): str(unicodedata.digit(c)) for c in "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९"} | _LOOKALIKES)
_FOREIGN = re.compile("[" + "".join(map(chr, _PLAIN)) + "]")
_DIGIT_WORD = rf"(?:{'|'.join(_DIGITS)}|oh)\b"
#: A spelled digit with the gap before the next one, or a "plus" before a number.
_SPOKEN = re.compile(rf"\b(?:({'|'.join(_DIGITS)}|oh)\b(?:[ -]+(?={_DIGIT_WORD}))?|plus[ -]+(?=[0-9]|{_DIGIT_WORD}))", re.I | re.A)
_SIGN = r"\s*[(\[{{<]\s*(?:{})\s*[)\]}}>]\s*"
_SIGN_AT, _SIGN_DOT = _SIGN.format("at|@"), _SIGN.format(r"dot|\.")
_AT = rf"(?:{_SIGN_AT}|\s+at\s+|\s*@\s*)"
_DOT = rf"(?:{_SIGN_DOT}|\s+dot\s+)"
_HOST = rf"[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+)*"
#: Ends of host names that tell an address in plain words from prose about dots. Signs in brackets need no such proof.
_ENDS = "com|org|net|edu|gov|info|biz|io|ai|app|dev|eu|uk|us|ca|de|fr|es|it|nl|ch|at|pl|ru|jp|cn|in|br|au"
_SPELLED_AT = re.compile(rf"(?<=[A-Za-z0-9])(?:{_SIGN_AT}(?=[A-Za-z0-9-]+(?:{_DOT}|\.)[A-Za-z0-9])"
                         rf"|{_AT}(?={_HOST}(?:{_SIGN_DOT}[A-Za-z]{{2}}|{_DOT}(?:{_ENDS})\b)))", re.I)
_SPELLED_DOT = re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.I)
#: Without one of these, or the word "dot", neither of the two patterns above can match.
_BRACKETED = re.compile(r"[(\[{<]\s*(?:at|@|dot|\.)\s*[)\]}>]", re.I)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Identifiers in their usual notation as (start, kind, end), leftmost first for each kind.

    An address is found from its "@" outwards, so that long runs of letters cost one look.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, 0, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _spoken_digits(text: str) -> list[tuple[int, int, str]]:
    """Spelled digits as (start, end, figure), in order; neighbours close up to one number."""
    low = text.lower()
    if not any(word in low for word in (*_DIGITS, "oh", "plus")):
        return []
    figure = lambda word: "+" if word is None else "0" if word.lower() == "oh" else str(_DIGITS.index(word.lower()))
    return [(m.start(), m.end(), figure(m[1])) for m in _SPOKEN.finditer(text)]


def _spelled_signs(text: str) -> list[tuple[int, int, str]]:
    """Written-out or bracketed "at" and "dot" as (start, end, sign), without overlaps, in order."""
    if "dot" not in text.lower() and not _BRACKETED.search(text):
        return []
    kept, free = [], 0
    for start, end, plain in sorted([(m.start(), m.end(), "@") for m in _SPELLED_AT.finditer(text)]
                                    + [(m.start(), m.end(), ".") for m in _SPELLED_DOT.finditer(text)]):
        if start >= free:
            kept.append((start, end, plain))
            free = end
    return kept


def _rewritten(text: str, steps: list[tuple[int, int, str]]) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """The text with each (start, end, plain form) put in, and a function that maps its spans back.

    A span maps to the characters that its first and last characters came from.
    """
    parts, origins, at = [], [], 0
    for start, end, plain in [*steps, (len(text), len(text), "")]:
        parts += [text[at:start], plain]
        origins += [(at, start, False), (start, end, True)]
        at = end
    begins = [0, *accumulate(map(len, parts))]

    def source(i: int, last: bool) -> int:
        k = bisect_right(begins, i) - 1
        start, end, changed = origins[k]
        return (end if last else start) if changed else start + i - begins[k] + last

    return "".join(parts), lambda start, end: (source(start, False), source(end - 1, True))


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Identifiers that only show once look-alike characters, then spelled digits, then written-out
    "at" and "dot" are rewritten, as spans of the source text.

    Each rewriting works on the result of the one before, so that disguises may be combined.
    """
    plain = text if text.isascii() or not _FOREIGN.search(text) else text.translate(_PLAIN)
    ways_back = []
    for find in (_spoken_digits, _spelled_signs):
        if steps := find(plain):
            plain, back = _rewritten(plain, steps)
            ways_back.append(back)
    out = []
    for start, kind, end in plain_spans(plain) if plain != text else ():
        a, b = start, end
        for back in reversed(ways_back):
            a, b = back(a, b)
        if text[a:b] != plain[start:end]:
            out.append((a, kind, b))
    return out


def find_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain spans, and disguised ones that do not overlap a plain span of their kind."""
    plain = plain_spans(text)
    held = [s for s in disguised_spans(text) if not any(p[1] == s[1] and p[0] < s[2] and s[0] < p[2] for p in plain)]
    return sorted(plain), held


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text, one row per input row.

    Returns (id, spans), spans being structs of start, kind, end and disguised, sorted; offsets
    count code points and the end is exclusive. Null and empty texts have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("disguised", pa.bool_())])
        for whole in batches:
            for batch in text_slices(whole, "text"):
                rows = []
                for text in batch.column("text").to_pylist():
                    plain, held = find_spans(text or "")
                    rows.append([{"start": s, "kind": KINDS[k], "end": e, "disguised": d}
                                 for s, k, e, d in sorted([(*p, False) for p in plain] + [(*h, True) for h in held])])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(span))], ["id", "spans"])

    schema = "id long, spans array<struct<start:bigint,kind:string,end:bigint,disguised:boolean>>"
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def mask_text(text: str) -> str:
    """The text with each identifier replaced by its kind in capitals and brackets."""
    plain, held = find_spans(text)
    parts, at = [], 0
    for start, kind, end in sorted(plain + held):
        if end > at:
            parts += [text[at:max(at, start)], f"[{KINDS[kind].upper()}]" if start >= at else ""]
            at = end
    return "".join([*parts, text[at:]])


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the texts; nulls stay null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text_col):
                texts = [t if t is None else mask_text(t) for t in batch.column(place).to_pylist()]
                yield batch.set_column(place, text_col, pa.array(texts, batch.column(place).type))

    return docs.mapInArrow(run, docs.schema)
