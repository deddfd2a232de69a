"""Personal data in texts: patterns propose, checksums confirm, context decides.

Regular expressions propose spans. A span whose digits must carry a checksum
is dropped unless it does: payment cards by Luhn, bank accounts (IBAN) by
mod 97. E-mail addresses, IP addresses, cards and phone numbers are always
reported when their form is valid. Kinds whose form alone says little (national
identity numbers) or a little (bank accounts) start with a lower score, and
words such as "account" near the span, on either side, raise it,
and count for a whole list of such spans; only spans that reach
``LEAST_SCORE`` are reported.

Everything is a column expression, so it runs inside Spark's own engine. The
patterns are written so that a text is scanned once, however long its words
are: quantifiers are possessive where giving back cannot help, and a match can
only begin where a run of its characters begins or the last match ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.6
#: Characters before and after a span in which context words count.
CONTEXT = 40
#: So many matches of a kind with context words are longer than CONTEXT.
NEAR = 4
#: Matches whose positions are worked out together.
RUN = 256
#: What a context word adds to a span's score.
CONTEXT_GAIN = 0.4


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a check of each match, and how its score is made up."""

    name: str
    pattern: str
    check: str
    base_score: float = 1.0
    context: str = ""


# Local part, then a domain of two or more labels.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
# A whole run of 12 to 19 digits with single separators; longer and shorter runs are no cards.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

KINDS = (
    Kind("email", EMAIL, "none"),
    Kind("ip", IP, "octets"),
    Kind("card", CARD, "luhn"),
    Kind("phone", PHONE, "phone"),
    Kind("iban", IBAN, "mod97", 0.7, r"iban|account|konto|compte|cuenta|bank"),
    Kind("national_id", NATIONAL_ID, "none", 0.3, r"ssn|social security|identity|passport|\bid\b"),
)
BASE = ("email", "ip", "card", "phone")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(match)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0)))
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def _mod97(match: Column) -> Column:
    """An IBAN's remainder is one after its first four characters move to the end."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(
        (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


CHECKS = {
    "none": lambda m: F.lit(True),
    "octets": lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)(?:\.|$)){4}$"),
    "luhn": _luhn,
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
    "mod97": _mod97,
}


def _with_context(between: Column, matches: Column) -> Column:
    """Array of (between, match, near): each match, the text since the one before, and CONTEXT characters on both sides.

    What is near may hold other matches, so it is put together from the next few on either side.
    """
    def near(parts: Column, i: Column) -> Column:
        part = lambda name, at: F.coalesce(F.get(parts[name], at), F.lit(""))
        before = [x for k in range(NEAR, 0, -1) for x in (part("matches", i - k), F.right(part("between", i - k + 1), F.lit(CONTEXT)))]
        after = [x for k in range(1, NEAR + 1) for x in (F.left(part("between", i + k), F.lit(CONTEXT)), part("matches", i + k))]
        return F.concat(F.right(F.concat(*before), F.lit(CONTEXT)), F.lit("\n"), F.left(F.concat(*after), F.lit(CONTEXT)))

    # As the only element of an array, the parts are made once and not for every match.
    parts = F.array(F.struct(between.alias("between"), matches.alias("matches")))
    return F.get(F.transform(parts, lambda p: F.transform(p["matches"], lambda m, i: F.struct(
        F.get(p["between"], i).alias("between"), m.alias("match"), near(p, i).alias("near")))), F.lit(0))


def _spans(text: Column, kind: Kind) -> Column:
    """Array of (kind, order, start, end, score) of the confirmed matches, left to right.

    Positions follow from the lengths of the matches and of the text between
    them, because a text is its parts and matches in turn.
    """
    matches = F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(1))
    between = F.split(text, kind.pattern, -1)
    order = [k.name for k in KINDS].index(kind.name)
    none = F.array().cast("array<struct<start:int,end:int,match:string,near:boolean>>").alias("spans")

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        near = F.lit(False)
        if kind.context:  # only separators since the last match: a list, which its first context words describe
            listed = (F.length(pair["between"]) <= CONTEXT) & ~pair["between"].rlike(r"[\p{L}\p{N}]")
            near = F.lower(pair["near"]).rlike(kind.context) | (acc["near"] & listed)
        return F.struct(end.alias("at"), near.alias("near"), F.concat(acc["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["match"].alias("match"),
            near.alias("near")))).alias("spans"))

    pairs = _with_context(between, matches) if kind.context else F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("between"), matches.alias("match"))

    def place(pairs: Column) -> Column:
        """All matches with their positions. Appending copies an array, so spans are gathered RUN by RUN."""
        return F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(RUN)),
            F.struct(F.lit(0).alias("at"), F.lit(False).alias("near"), none),
            lambda acc, first: F.aggregate(
                F.slice(pairs, first, F.lit(RUN)), F.struct(acc["at"].alias("at"), acc["near"].alias("near"), none), step,
                lambda run: F.struct(run["at"].alias("at"), run["near"].alias("near"),
                                     F.concat(acc["spans"], run["spans"]).alias("spans"))),
            lambda acc: acc["spans"])

    placed = F.get(F.transform(F.array(pairs), place), F.lit(0))
    score = lambda s: (F.lit(kind.base_score) + F.when(s["near"], CONTEXT_GAIN).otherwise(0.0)
                       if kind.context else F.lit(kind.base_score))
    confirmed = F.filter(placed, lambda s: CHECKS[kind.check](s["match"]) & (score(s) >= LEAST_SCORE))
    return F.transform(confirmed, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
        F.lit(kind.name).alias("kind"), F.least(score(s), F.lit(1.0)).alias("score")))


def _none() -> Column:
    return F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")


#: A text without a match of this cannot hold the kind; most texts stop here.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"(?:[0-9][\x20-]?){12}", "phone": r"\+[0-9]",
         "iban": r"[A-Z]{2}[0-9]{2}", "national_id": r"[0-9]-[0-9]"}


def find_spans(text: str | Column) -> Column:
    """All confirmed spans of a text by start, then kind: structs of start, order, end, kind and score.

    Positions count code points and ends are exclusive. Matches of one kind
    never overlap; a NULL text has none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    found = [F.when(text.rlike(HINTS[k.name]), _spans(text, k)).otherwise(_none()) for k in KINDS]
    return F.array_sort(F.concat(*found))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data``, the array that ``find_spans`` gives for each text."""
    return docs.withColumn("personal_data", find_spans(text))


def digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: how many spans of each always-reported kind, their SHA-256, and all spans as text."""
    found = personal_data(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE))
    count = lambda k: F.size(F.filter("personal_data", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *[count(k) for k in BASE],
                        F.sha2(F.encode(joined(base), "UTF-8"), 256).alias("base_sha256"),
                        joined(F.col("personal_data")).alias("spans"))
