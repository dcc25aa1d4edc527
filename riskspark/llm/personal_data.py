"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Everything is a built-in expression.  The patterns use possessive loops and
start only where a run of characters starts, so a text costs time in proportion
to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "A-Za-z0-9._%+-"

#: Kind: pattern, character that a text must hold for the pattern to be tried
#: (or None), score of a confirmed span, and words before it that raise the score.
KINDS = {
    "email": (rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.8,
              r"mail|contact|write"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, r"\bip\b|address|server|host"),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+", None, 0.7, r"card|visa|master|credit|pay"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.6, r"phone|tel|call|mobile|fax"),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}(?![A-Za-z0-9])"
             r"|(?: [A-Z0-9]{4}(?![A-Za-z0-9])){2,}+(?: [A-Z0-9]{1,3}(?![A-Za-z0-9]))?+)", None, 0.8, r"iban|account|bank|transfer"),
}
#: Numbers side by side match as one run, which no checksum confirms.  Kind: how a
#: number is printed inside such a run, and of how many groups, at least and at most.
PRINTED = {
    "card": (r"^(?:[0-9]{14,19}|[0-9]{4}(?: [0-9]{4}){3}(?: [0-9]{3})?|[0-9]{4} [0-9]{6} [0-9]{4,5})$", 1, 5),
    "iban": (r"^[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?$", 4, 9),
}
#: A phone number at the start of a longer run: up to a card number or IP address, or else
#: as many whole groups as a phone number can have.
PHONE_FIRST = (r"^\+(?:(?:[ ().-]*+[0-9]){10,15}?(?=[ -](?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))"
               r"|(?:[ ().-]*+[0-9]){10,15}(?![0-9]))")
SPANS = "array<struct<start:int,order:int,end:int,kind:string,score:double,added:boolean>>"
#: Characters before a span in which context words count, and what they add.
CONTEXT = 40
CONTEXT_SCORE = 0.2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, digits of the products summed, divisible by ten."""
    def add(total, i):
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _mod97(iban: Column) -> Column:
    """The first four characters moved to the end, letters as 10 to 35, remainder one."""
    moved = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def add(rest, i):
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        whole = F.replace(value, F.lit(" "), F.lit(""))
        return F.when(F.length(whole).between(15, 34), _mod97(whole)).otherwise(False)
    return F.lit(True)


def _inside(kind: str, run: Column) -> Column:
    """Where confirmed numbers lie inside a run that is none: array<struct<first, last>>, from 0, the last exclusive."""
    if kind == "phone":
        size = F.length(F.regexp_extract(run, PHONE_FIRST, 0))
        return F.filter(F.array(F.struct(F.lit(0).alias("first"), size.alias("last"))), lambda x: x["last"] > 0)
    shape, least, most = PRINTED[kind]

    def from_group(groups, state, i):
        some = [F.array_join(F.slice(groups, i, F.lit(n)), " ") for n in range(least, most + 1)]
        # Near the end of the run, slices of several sizes are the same.
        good = F.filter(F.array_distinct(F.array(*some)), lambda x: F.when(x.rlike(shape), _confirmed(kind, x)).otherwise(False))
        found = F.transform(good, lambda x: F.struct(state["at"].alias("first"), (state["at"] + F.length(x)).alias("last")))
        return F.struct((state["at"] + F.length(F.element_at(groups, i)) + 1).alias("at"), F.concat(state["found"], found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("found"))
    # One separator stands between groups.  The array of one holds them, so that the run is split once.
    return F.flatten(F.transform(F.array(F.split(run, "[ -]")), lambda groups: F.aggregate(
        F.sequence(F.lit(1), F.size(groups)), start, lambda state, i: from_group(groups, state, i))["found"]))


def _found(kind: str, order: int, text: Column) -> Column:
    """Confirmed spans of one kind, as SPANS."""
    pattern, needs, score, context = KINDS[kind]
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT))).rlike(context)
        sure = F.lit(score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        span = lambda first, last, added: F.struct(
            first.alias("start"), F.lit(order).alias("order"), last.alias("end"), F.lit(kind).alias("kind"),
            sure.alias("score"), F.lit(added).alias("added"))
        others = state["spans"]
        if kind in PRINTED or kind == "phone":
            others = F.concat(others, F.transform(
                _inside(kind, pair["value"]), lambda x: span(start + x["first"], start + x["last"], True)))
        kept = F.when(_confirmed(kind, pair["value"]), F.array_append(state["spans"], span(start, end, False))).otherwise(others)
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.coalesce(F.lit(None).cast(SPANS), F.array().cast(SPANS))
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(values)), values,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    tried = text.contains(needs) if needs else text.rlike("[0-9]")
    return F.when(tried & text.rlike(pattern), spans).otherwise(none)


def with_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add the personal data of each text: array of (start, order, end, kind, score, added).

    Positions count characters from 0, the end is exclusive; spans are sorted by
    start, then by kind in the order of KINDS.  Spans marked as added are numbers
    inside a longer run of numbers, and may overlap any other.  Else spans of one
    kind never overlap, those of different kinds may.  The score is from 0 to 1 and higher after a
    word that announces such data.  Null and empty texts have an empty array.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(spans_col, F.array_sort(F.concat(*(_found(k, i, text) for i, k in enumerate(KINDS)))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that
    overlap an earlier one only widen it.  Null stays null."""
    def add(state, span):
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(fresh, F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]")))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.otherwise(state["parts"]).alias("parts"))

    def join(state):
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, join)).otherwise(text)
