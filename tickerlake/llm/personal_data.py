"""Personal data in texts, with built-in expressions only.

Patterns propose spans, checksums confirm them (Luhn for payment cards, mod-97 for bank
accounts), and words nearby raise the score of those that look like many harmless numbers.
Every span has a kind and code-point positions. Texts are then masked span by span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns are written so that no text makes them slow: runs are matched possessively, and a
# match starts only where a run starts or the previous match ended (\\G).
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
NUMBER = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Countries by the length of their account numbers, so that text after a number never joins it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
        + "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
        + r")(?![A-Za-z0-9])")

# Words that make a number near them more likely to be a payment card.
CARD_WORDS = "card|credit|visa|amex|mastercard|kreditkarte|carte|tarjeta"
CONTEXT_CHARS = 40

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card")
SPAN = "array<struct<start: int, end: int, score: double>>"


def digits(text: Column) -> Column:
    """The text without anything but ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(number), ""),
                         lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international bank account number leaves remainder 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    step = lambda rest, c: F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _ip_parts(match: Column) -> Column:
    """Whether all parts of a dotted number are at most 255, leading zeros aside."""
    return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})$"))


def spans_of(text: Column, pattern: str, score: Callable[[Column, Column], Column], possible: Column) -> Column:
    """Spans of the pattern's leftmost matches for which ``score(nearby, match)`` is at least 0.5.

    ``nearby`` is the text just before and after the match, other matches included.
    ``possible`` is a cheap condition without which no match exists.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        nearby = F.concat_ws("\n", F.substr(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS))),
                             F.substr(text, end + 1, F.lit(CONTEXT_CHARS)))
        points = F.when(part["match"].isNotNull(), score(nearby, part["match"]))
        found = F.when(points >= 0.5, F.array_append(state["found"], F.struct(
            start.alias("start"), end.alias("end"), points.cast("double").alias("score")))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.when(possible, found).otherwise(none)


def personal_data(text: Column) -> Column:
    """A struct with the spans (``start``, ``end`` exclusive, ``score``) of each of :data:`KINDS`.

    A null text has no spans.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    sure = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    size = lambda match: F.length(digits(match))
    number = text.rlike("[0-9][ -]?[0-9]")
    near_card = lambda nearby: F.lower(nearby).rlike(rf"\b(?:{CARD_WORDS})\b")
    return F.struct(
        spans_of(text, EMAIL, lambda near, m: F.lit(1.0), F.contains(text, F.lit("@"))).alias("email"),
        spans_of(text, IP, lambda near, m: sure(_ip_parts(m)), text.rlike(r"[0-9]\.[0-9]")).alias("ip"),
        spans_of(text, NUMBER, lambda near, m: F.when(size(m).between(16, 19), sure(luhn(digits(m)))), number).alias("card"),
        spans_of(text, PHONE, lambda near, m: sure(size(m).between(8, 15)), F.contains(text, F.lit("+"))).alias("phone"),
        spans_of(text, IBAN, lambda near, m: sure(mod_97(m)), text.rlike("[A-Z]{2}[0-9]{2} ?[A-Z0-9]")).alias("iban"),
        spans_of(text, NUMBER, lambda near, m: F.when(size(m).between(13, 15), F.when(
            luhn(digits(m)), F.when(near_card(near), 0.8).otherwise(0.4))),
            number & F.lower(text).rlike(CARD_WORDS)).alias("short_card"))


def span_list(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by kind and then start."""
    def written(kind: str) -> Column:
        return F.transform(spans[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(written, kinds)), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, e.g. ``[email]``.

    Spans that overlap an earlier one extend its mask. A null text stays null.
    """
    def marked(kind: str) -> Column:
        return F.transform(spans[kind], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    found = F.array_sort(F.concat(*map(marked, KINDS)))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(
            gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    changed = F.aggregate(found, start, step,
                          lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1)))
    return F.when(F.size(found) > 0, changed).otherwise(text)
