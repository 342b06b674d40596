"""Personal data in texts, found by weak supervision; DataFrame functions only.

``find_candidates`` scans each text once and keeps, for every run of characters that could be an
e-mail address, an IP address, a payment card or a phone number, the votes of six labelers:
regular expressions with check digits and ranges, gazetteers of known prefixes and endings, and
cue words in the context.  ``estimate_reliability`` lets expectation-maximisation judge the
labelers by how they agree, and so gives each combination of votes a probability.  With these as
soft labels ``train_classifier`` learns a naive Bayes span classifier over the votes, the form of
the span and the words beside it.  ``find_personal_data`` adds the spans that it accepts to those
that the plain rules find.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
#: Each pattern consumes what it can't give back (``++``), and starts only where a run of its first
#: characters starts or the last match ended; so the time for a text grows with its length alone.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Further forms: addresses written out; numbers in groups beside other digits, phone numbers without a plus.
WRITTEN = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?[\[(]dot[\])]\x20?[A-Za-z0-9-]{1,63}|\.[A-Za-z0-9-]{1,63}){1,4}"
)
LOOSE = (
    r"(?<![0-9-])[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9-])"
    r"|(?<![0-9+])(?:\+[0-9]{1,3}[\x20.-]?)?\([0-9]{3}\)[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
    r"|(?<![0-9+.-])[0-9]{3}([-.])[0-9]{3}\2[0-9]{4}(?![0-9])"
)
#: Common endings of host names.
ENDINGS = "com org net edu gov info io de fr es uk eu ch at be it nl us ca au".split()
#: First digits of the large card issuers.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|3[068])"
#: First digits of the country calling codes in use, shortened.
CALLING = r"^(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"
#: Cue words in English, German, French and Spanish.
CUES = {
    "email": "mail contact kontakt courriel correo write",
    "ip": "ip host server address adresse login dirección",
    "card": "card visa mastercard karte carte tarjeta payment zahlung paiement pago",
    "phone": "phone tel call mobile fax telefon téléphone appel teléfono llamar anruf",
}
LABELERS = ("valid", "known", "cue", "alone", "grouped", "varied")
CONTEXT = 40
WORD_BUCKETS = 512
ROUNDS = 30
ACCEPT = 0.9


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the card check sum."""
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, 2 * value(i) - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + doubled(i)) % 10 == 0


def _valid(kind: str, x: Column) -> Column:
    """The plain rule on top of each pattern."""
    size = F.length(_digits(x))
    if kind == "ip":
        return F.forall(F.split(x, r"\."), lambda p: F.regexp_like(p, F.lit(r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})$")))
    if kind == "card":
        return F.when(size.between(13, 19), _luhn(_digits(x))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _placed(found: str, between: str) -> Column:
    """Matches of a pattern with start, end (code points, end exclusive) and the characters on both sides.

    ``found`` names a column of all matches and ``between`` one of the texts before, between and after them.
    """

    def step(state: Column, i: Column) -> Column:
        x, gap = F.get(found, i), F.get(between, i)
        start = state["at"] + F.length(gap)
        one = F.struct(x.alias("x"), start.alias("start"), (start + F.length(x)).alias("end"), F.right(gap, F.lit(CONTEXT)).alias("left"), F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("right"))
        return F.struct((start + F.length(x)).alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    empty = F.array().cast("array<struct<x:string,start:int,end:int,left:string,right:string>>")
    walk = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])
    return F.when(F.size(found) > 0, walk).otherwise(empty)


def _kind(x: Column) -> Column:
    """Kind of a loose match, by its characters."""
    return F.when(F.regexp_like(x, F.lit("[A-Za-z]")), "email").when(F.length(_digits(x)) == 16, "card").otherwise("phone")


def _votes(kind: Column, m: Column, valid: Column) -> Column:
    """1 for, 0 against, 2 for an abstention; in the order of ``LABELERS``."""
    x, digits = m["x"], _digits(m["x"])
    by_kind = lambda email, ip, card, phone: F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).otherwise(phone)
    match = lambda of, pattern: F.regexp_like(of, F.lit(pattern))
    known = by_kind(match(F.lower(x), rf"(?:\.|dot[\])] ?)(?:{'|'.join(ENDINGS)})$"), match(x, r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])\."), match(digits, ISSUERS), match(digits, CALLING))
    around = F.lower(F.concat_ws(" ", m["left"], m["right"]))
    cue = by_kind(*(match(around, r"(?<!\pL)(?:" + "|".join(CUES[k].split()) + r")") for k in KINDS))
    alone = ~match(m["left"], r"[\pL0-9.]$") & ~match(m["right"], r"^(?:[\pL0-9]|[.-][0-9])")
    grouped = by_kind(match(x, r"^[A-Za-z]"), ~match(x, r"(?:^|\.)0[0-9]"), match(x, r"^(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4,6}(?:\1[0-9]{1,5})?)$"), match(x, r"[ ().-]"))
    varied = F.size(F.array_distinct(F.split(F.when(kind == "email", F.lower(x)).otherwise(digits), ""))) > 3
    vote = lambda c: F.when(c, "1").otherwise("0")
    return F.concat(vote(valid), vote(known), F.when(cue, "1").otherwise("2"), vote(alone), vote(grouped), vote(varied))


def _features(kind: Column, m: Column, votes: Column) -> Column:
    """Votes, form and neighbouring words as small integers."""
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.left(m["x"], F.lit(32)), r"[0-9]+", "9"), r"[A-Za-z]+", "a"), "(?:9a|a9)+", "a")
    beside = (F.regexp_extract(F.lower(m["left"]), r"(\pL+)\PL*$", 1), F.regexp_extract(F.lower(m["right"]), r"^\PL*(\pL+)", 1))
    parts = [F.concat(F.lit(f"{name}="), F.substring(votes, i + 1, 1)) for i, name in enumerate(LABELERS)]
    parts += [F.concat(F.lit("form="), form), F.concat(F.lit("left="), beside[0]), F.concat(F.lit("right="), beside[1])]
    return F.array(*(F.pmod(F.xxhash64(kind, p), F.lit(WORD_BUCKETS)).cast("int") for p in parts))


def find_candidates(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row``, a struct of the ``keep`` columns, and ``spans`` for every row.

    A span has its kind, start, end, whether plain rules accept it (``base``), votes and features.
    """
    scan = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = PATTERNS | {"written": WRITTEN, "loose": LOOSE}
    # Cheap tests spare most texts most of the patterns.
    has = lambda *parts: F.greatest(*(F.contains("text", F.lit(p)) for p in (*parts, parts[0])))
    needs = {"email": has("@"), "phone": has("+"), "written": has("at)", "at]")}
    matches = [F.when(needs.get(k, F.col("digits")), F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(f"{k}_found") for k, p in patterns.items()]
    rest = [F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1)).alias(f"{k}_between") for k, p in patterns.items()]
    found = (
        scan.withColumn("digits", F.regexp_like("text", F.lit("[0-9]"))).select("row", "text", *matches).select("row", *(f"{k}_found" for k in patterns), *rest)
        .select("row", *(_placed(f"{k}_found", f"{k}_between").alias(k) for k in patterns))
    )

    def row(kind: Column, m: Column, base: Column, valid: Column) -> Column:
        votes = _votes(kind, m, valid)
        return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), base.alias("base"), votes.alias("votes"), _features(kind, m, votes).alias("features"))

    def plain(kind: str) -> Column:
        return F.transform(kind, lambda m: row(F.lit(kind), m, _valid(kind, m["x"]), _valid(kind, m["x"])))

    passes = lambda m: F.when(_kind(m["x"]) == "card", _luhn(_digits(m["x"]))).otherwise(True)
    loose = F.transform(F.concat("written", "loose"), lambda m: row(_kind(m["x"]), m, F.lit(False), passes(m)))
    # exploded from an array of one, the spans are computed once, however often they are used
    return found.select("row", F.explode(F.array(F.concat(*map(plain, KINDS), loose))).alias("spans"))


def estimate_reliability(counts: dict[tuple[str, str], int]) -> dict[tuple[str, str], float]:
    """Probability that a candidate is personal data, for each kind and combination of votes.

    ``counts`` holds how often each occurs; there are at most a few hundred.  Expectation takes the
    labelers as independent given the truth; maximisation counts how each votes on true and on
    false candidates, over all kinds, and how many of each kind are true.  It starts from the
    share of votes in favour.
    """
    share = lambda votes: (votes.count("1") + 0.5) / (votes.count("1") + votes.count("0") + 1)
    belief = {k: share(k[1]) for k in counts}
    for _ in range(ROUNDS):
        total, vote = defaultdict(lambda: [1.0, 1.0]), defaultdict(lambda: [1.0, 1.0])
        for (kind, votes), n in counts.items():
            for truth, p in enumerate((1 - belief[kind, votes], belief[kind, votes])):
                total[kind][truth] += n * p
                for i, v in enumerate(votes):
                    vote[i, v][truth] += n * p
        for kind, votes in counts:
            odds = math.log(total[kind][1] / total[kind][0])
            for i, v in enumerate(votes):
                yes, no = (sum(vote[i, o][t] for o in "012" if (i, o) in vote) for t in (1, 0))
                odds += math.log(vote[i, v][1] / yes) - math.log(vote[i, v][0] / no)
            belief[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train_classifier(candidates: DataFrame) -> tuple[list[float], dict[str, float]]:
    """Log-odds of each feature bucket, and of each kind, from the candidates' estimated labels.

    Only counts of vote combinations and ``WORD_BUCKETS`` sums come to the driver.
    """
    each = candidates.select(F.explode("spans").alias("s")).select("s.*")
    counts = {(r["kind"], r["votes"]): r["n"] for r in each.groupBy("kind", "votes").agg(F.count("*").alias("n")).collect()}
    belief = estimate_reliability(counts)
    if not belief:
        return [0.0] * WORD_BUCKETS, {}
    p = F.element_at(F.create_map(*(F.lit(x) for (kind, votes), b in belief.items() for x in (kind + votes, b))), F.concat("kind", "votes"))
    sums = [[1.0] * WORD_BUCKETS, [1.0] * WORD_BUCKETS]
    uses = each.select("kind", "votes", F.explode("features").alias("f")).groupBy("kind", "votes", "f").agg(F.count("*").alias("n"))
    for r in uses.groupBy("f").agg(F.sum(F.col("n") * p).alias("yes"), F.sum(F.col("n") * (1 - p)).alias("no")).collect():
        sums[1][r["f"]] += r["yes"]
        sums[0][r["f"]] += r["no"]
    totals = {k: [1 + sum(n * abs(1 - t - belief[x]) for x, n in counts.items() if x[0] == k) for t in (0, 1)] for k in KINDS}
    yes, no = (sum(t[i] for t in totals.values()) for i in (1, 0))
    return [math.log(a / yes) - math.log(b / no) for a, b in zip(sums[1], sums[0], strict=True)], {k: math.log(t[1] / t[0]) for k, t in totals.items()}


def _accepted(candidates: DataFrame, examples: DataFrame, accept: float) -> DataFrame:
    """``row`` and the accepted ``spans``, by kind and start; the classifier learns from ``examples``."""
    weights, priors = train_classifier(examples)
    table = F.array(*map(F.lit, weights))
    prior = lambda s: F.coalesce(*(F.when(s["kind"] == k, v) for k, v in priors.items()), F.lit(0.0))
    odds = lambda s: F.aggregate(s["features"], prior(s), lambda t, f: t + F.get(table, f))
    free = lambda s: ~F.exists("plain", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    added = F.filter("spans", lambda s: ~s["base"] & s["votes"].startswith("1") & (odds(s) >= math.log(accept / (1 - accept))) & free(s))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(F.concat("plain", added), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"))))
    spans = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return candidates.withColumn("plain", F.filter("spans", lambda s: s["base"])).select("row", spans.alias("spans"))


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id", accept: float = ACCEPT) -> DataFrame:
    """``key`` and ``spans`` of every row: ``kind``, ``start``, ``end`` and ``base``, by kind and start.

    ``start`` and ``end`` count code points, end exclusive.  Spans that the plain rules find
    (``base``) always stay.  The classifier adds candidates with a probability of at least
    ``accept`` that no such span of any kind overlaps and that their own labeler calls valid.  A
    null text has no spans, and rows that repeat a key are each returned.
    """
    candidates = stored(find_candidates(docs, text, (key,)), "candidates")
    return _accepted(candidates, candidates, accept).select(F.col("row")[key].alias(key), "spans")


def mask_personal_data(docs: DataFrame, text: str = "text", accept: float = ACCEPT) -> DataFrame:
    """All columns of every row, with each span of personal data in ``text`` replaced by its kind: ``[email]``.

    Of spans that overlap, the first counts.  A null text stays null.  Only the spans are stored to learn
    from; they are found a second time beside the texts, which costs less than another copy of these.
    """
    candidates = find_candidates(docs, text, tuple(docs.columns))
    found = _accepted(candidates, stored(candidates.select("spans").where(F.size("spans") > 0), "candidates"), accept)
    whole = F.col("row")[text]

    def step(state: Column, s: Column) -> Column:
        before = F.substring(whole, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(before, F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("parts")))

    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(in_order, first, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(whole, s["at"] + 1, F.length(whole))))
    return found.select(*(F.when(F.size("spans") > 0, masked).otherwise(whole).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
