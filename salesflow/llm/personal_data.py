"""Personal data in documents: e-mail and network addresses, card and phone numbers.

Fixed patterns with their checks (octets, digit counts, check digits) find the plain cases, and these
always count.  A looser pattern proposes further spans: hidden e-mail addresses, long-form network
addresses, numbers that run into others, phone numbers without a country code.  Whether a proposal is
personal data is decided by weak supervision:

1. labelers vote for, against or not at all on every span: its shape (regular expressions), lists of
   known prefixes and endings (gazetteers) and the words and characters around it (context);
2. expectation-maximisation estimates how reliable each labeler is, from the votes alone;
3. a logistic classifier learns the resulting probabilities from the votes and the span's own traits.

The second and third step only need how often each combination of votes and traits occurs, a table
whose size depends on the number of labelers and not on the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.shared import materialised

KINDS = ("email", "ip", "card", "phone")
#: Patterns of the plain cases.  They give the leftmost matches of
#:   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+      ip [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#:   card  [0-9]([ -]?[0-9])+ with 13 to 19 digits                phone \+[0-9][ ().0-9-]+[0-9]
#: but never scan a long run of characters once for each place in it.
PLAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Further spans that may be personal data.
LOOSE = {
    "hidden_email": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[\w-]{1,63}+(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[\w-]{1,63}+)++",
    "long_ip": r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
    # Cards between other digits, and phone numbers in usual groups, with or without a country code.
    "number": r"(?<![0-9])[0-9]{4}(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})(?![0-9])"
    r"|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9]|\.[0-9])"
    r"|(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
}
PATTERNS = PLAIN | LOOSE
#: What a text must hold for a pattern to be looked for; patterns not named here need a digit.
NEEDED = {"email": ("@",), "phone": ("+",), "hidden_email": ("[at]", "(at)", "[AT]", "(AT)"), "long_ip": (":",)}
#: Characters of context that labelers see on either side of a span.
CONTEXT = 40
#: Gazetteers: what a span of each kind usually has at its beginning or end.
KNOWN = {
    # Country-code endings in general, and the common generic ones.
    "email": r"(?i)(?:\.|dot[\])] ?)(?:[a-z]{2}|com|org|net|edu|gov|info|biz|name|example|test)$",
    # Addresses that can belong to a host: no reserved or multicast first part.
    "ip": r"(?i)^(?!0+\.|127\.|22[4-9]\.|2[3-5][0-9]\.)[0-9a-f]+[.:]",
    # Issuer prefixes: Visa, Mastercard, American Express, Discover, Diners Club, JCB, UnionPay, Maestro.
    "card": r"^(?:4|5[0-8]|2[2-7]|3[0-9]|6)",
    # Country calling codes begin with one of these; without a plus sign an area code doesn't begin with 0 or 1.
    "phone": r"^(?:\+(?:1|2[0-9]|3[0-9]|4[013-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-58])|\(?[2-9])",
}
#: Words before a span that tell what it is, in the languages of Western Europe.
CUES = {
    "email": r"(?i)(?:e-?mail|contact|write|reach|correo|courriel|adresse|kontakt)\W*(?:\w+\W+){0,3}$",
    "ip": r"(?i)\b(?:ip|ipv[46]|host|server|address|client|login|from)\W*(?:\w+\W+){0,3}$",
    "card": r"(?i)(?:card|visa|mastercard|amex|tarjeta|carte|karte|credit)\W*(?:\w+\W+){0,3}$",
    "phone": r"(?i)(?:phone|tel|call|mobile|cell|fax|whatsapp|m[oó]vil|appele[rz]|anruf\w*)\W*(?:\w+\W+){0,3}$",
}
#: Words before a number that name something else.
OTHER_NUMBERS = r"(?i)\b(?:version|v|release|build|isbn|issn|order|invoice|serial|sku|part|page|section|token|key|hash|id)\W*$"
LABELERS = ("shape", "known", "cue", "other", "apart")
TRAITS = ("grouped", "long")
#: What expectation-maximisation starts from: chance of a vote for and against, by class.
_START = {True: (0.6, 0.1), False: (0.2, 0.5)}
_ROUNDS = 50


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``id_col``, spans) per row of ``docs``; spans are ordered by kind as in KINDS, then by start.

    A span has its kind, start and end (in code points, end excluded), ``plain`` for one that a fixed
    pattern found, and the classifier's probability.  Null and empty texts have no spans.  Repeated rows
    and rows without an id are answered one by one; other columns play no part.
    """
    spans = materialised(_spans(docs, id_col, text_col))
    votes = [*LABELERS, *TRAITS]
    patterns = spans.filter("kind is not null").groupBy("kind", *votes).count().collect()
    found = spans.withColumn("probability", _probability(fit_classifier([r.asDict() for r in patterns])))
    span = F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "start", "end", "kind", "plain", "probability"
    )
    counts = F.col("plain") | (F.col("probability") >= 0.5)
    listed = found.groupBy("row").agg(F.first("id").alias(id_col), F.array_sort(F.collect_list(F.when(counts, span))).alias("spans"))
    return listed.select(
        id_col,
        F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                s["plain"].alias("plain"), s["probability"].alias("probability"))).alias("spans"),
    )


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every valid span with its votes and traits, and one row without a kind for each document."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("digits", F.col("text").rlike("[0-9]"))
    rows = rows.select("*", *(_matches(name, pattern).alias(name) for name, pattern in PATTERNS.items()))
    between = (F.when(F.size(name) > 0, F.split("text", pattern, -1)).alias(f"{name}_gaps") for name, pattern in PATTERNS.items())
    rows = rows.select("row", "id", *PATTERNS, *between)
    marks = F.concat(F.array(_mark(F.lit("none"), F.lit(0), F.lit(""), F.lit(""), F.lit(""))), *map(_marks, PATTERNS))
    marked = rows.select("row", "id", F.explode(marks).alias("mark")).select("row", "id", "mark.*").repartition("row")
    upto = Window.partitionBy("row", "pattern").orderBy("place")
    placed = marked.withColumn("end", F.sum(F.col("gap") + F.length("said")).over(upto)).withColumn("start", F.col("end") - F.length("said"))
    placed = placed.withColumn("kind", _kind()).filter((F.col("pattern") == "none") | _valid())
    return _apart_from_plain(placed).select("row", "id", "kind", "start", "end", "plain", *_votes())


def _matches(name: str, pattern: str) -> Column:
    needed = [F.col("text").contains(part) for part in NEEDED.get(name, ())] or [F.col("digits")]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return F.when(reduce(Column.__or__, needed), found).otherwise(F.array().cast("array<string>"))


def _mark(pattern: Column, place: Column, said: Column, before: Column, after: Column) -> Column:
    return F.struct(
        pattern.alias("pattern"), place.cast("int").alias("place"), said.alias("said"), F.length(before).cast("long").alias("gap"),
        F.substring(before, -CONTEXT, CONTEXT).alias("before"), F.substring(after, 1, 1).alias("after"),
    )


def _marks(name: str) -> Column:
    """The matches of a pattern, each with the text around it; gaps[i] stands before match i."""
    gaps = F.col(f"{name}_gaps")
    return F.transform(name, lambda said, i: _mark(F.lit(name), i, said, F.get(gaps, i), F.get(gaps, i + 1)))


def _digits() -> Column:
    return F.regexp_replace("said", "[^0-9]", "")


def _kind() -> Column:
    """The kind that a pattern finds; of numbers, the one that their first groups give away."""
    pattern = F.col("pattern")
    number = F.when(F.col("said").rlike("^[0-9]{4}[ -]?[0-9]{4}"), "card").otherwise("phone")
    return (
        F.when(pattern == "number", number).when(pattern == "hidden_email", "email").when(pattern == "long_ip", "ip")
        .when(pattern != "none", pattern)
    )


def _valid() -> Column:
    """Octets of 255 at most, check digits of cards, 9 to 15 digits of phone numbers."""
    octet = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(F.col("kind") == "ip", F.col("said").contains(":") | F.col("said").rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(F.col("kind") == "card", F.call_function("luhn_check", _digits()))
        .when(F.col("kind") == "phone", F.length(_digits()).between(9, 15))
        .otherwise(True)
    )


def _apart_from_plain(spans: DataFrame) -> DataFrame:
    """``spans`` without the loose ones that overlap a plain one."""
    plain, loose = F.col("pattern").isin(*PLAIN), F.col("pattern").isin(*LOOSE)
    order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max(F.when(plain, F.col("end"))).over(order)
    after = F.min(F.when(plain, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")))
    free = F.coalesce(F.col("ended") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("begun") >= F.col("end"), F.lit(True))
    return spans.select("*", plain.alias("plain"), before.alias("ended"), after.alias("begun")).filter(~loose | free)


def _votes() -> list[Column]:
    """Votes of the labelers (1 for, -1 against, 0 none) and traits (0 or 1) of a span."""
    by_kind = lambda patterns, text: F.coalesce(*(F.when(F.col("kind") == kind, text.rlike(p)) for kind, p in patterns.items()), F.lit(False))
    said, before = F.col("said"), F.col("before")
    vote = lambda found, for_, against: F.when(found, for_).otherwise(against).cast("int")
    shapes = {
        "email": r"^[\w.%+-]{2,64}\W", "ip": r"^[0-9]{1,3}\.|:", "card": r"^[0-9]{13,19}$|^[0-9]{4}([ -])[0-9]{4}\1",
        "phone": r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}$|^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    }
    glued = before.rlike(r"[\p{L}\p{N}_/=#]$") | F.col("after").rlike(r"^[\p{L}\p{N}_/=]")
    return [
        vote(by_kind(shapes, said), 1, -1).alias("shape"), vote(by_kind(KNOWN, said), 1, -1).alias("known"),
        vote(by_kind(CUES, before), 1, 0).alias("cue"), vote(before.rlike(OTHER_NUMBERS), -1, 0).alias("other"),
        vote(glued, -1, 1).alias("apart"),
        vote(said.rlike("[ ()-]"), 1, 0).alias("grouped"), vote(F.length("said") > 16, 1, 0).alias("long"),
    ]


def fit_classifier(patterns: list[dict]) -> dict[str, list[float]]:
    """Weights per kind (a constant, then LABELERS, then TRAITS) from how often each pattern of votes occurs."""
    return {kind: _logistic(*_estimated([p for p in patterns if p["kind"] == kind])) for kind in KINDS}


def _estimated(patterns: list[dict]) -> tuple[list[dict], list[float]]:
    """The patterns and, by expectation-maximisation over the labelers' votes, the chance that each is personal data."""
    chance = {c: {name: {1: pro, -1: con, 0: 1 - pro - con} for name in LABELERS} for c, (pro, con) in _START.items()}
    share, posterior = 0.5, []
    for _ in range(_ROUNDS):
        posterior = []
        for p in patterns:
            yes, no = (math.prod(chance[c][name][p[name]] for name in LABELERS) for c in (True, False))
            posterior.append(share * yes / (share * yes + (1 - share) * no))
        total = sum(p["count"] for p in patterns)
        # The start counts like ten spans more, so that a few odd ones can't turn the classes round.
        share = (5 + sum(q * p["count"] for p, q in zip(patterns, posterior))) / (10 + total)
        for c, (pro, con) in _START.items():
            weights = [p["count"] * (q if c else 1 - q) for p, q in zip(patterns, posterior)]
            for name in LABELERS:
                for v, start in ((1, pro), (-1, con), (0, 1 - pro - con)):
                    seen = sum(w for w, p in zip(weights, patterns) if p[name] == v)
                    chance[c][name][v] = (10 * start + seen) / (10 + sum(weights))
    return patterns, posterior


def _logistic(patterns: list[dict], wanted: list[float], steps: int = 500, rate: float = 0.5) -> list[float]:
    """Weights of a logistic regression on the patterns, each weighing as much as it occurs, pulled towards equal trust."""
    start = [0.0, *[1.0] * len(LABELERS), *[0.0] * len(TRAITS)]
    weights, total = list(start), sum(p["count"] for p in patterns) + 10
    rows = [[1.0, *(float(p[name]) for name in (*LABELERS, *TRAITS))] for p in patterns]
    for _ in range(steps):
        slope = [10 * 0.1 * (w - s) for w, s in zip(weights, start)]
        for p, x, q in zip(patterns, rows, wanted):
            miss = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - q
            slope = [s + p["count"] * miss * v for s, v in zip(slope, x)]
        weights = [w - rate * s / total for w, s in zip(weights, slope)]
    return weights


def _probability(weights: dict[str, list[float]]) -> Column:
    """The classifier as a column."""
    sums = [
        F.when(F.col("kind") == kind, sum((F.col(name) * w for name, w in zip((*LABELERS, *TRAITS), own[1:])), F.lit(own[0])))
        for kind, own in weights.items()
    ]
    return 1 / (1 + F.exp(-F.coalesce(*sums)))
