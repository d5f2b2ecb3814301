"""Personal data and secrets in texts, by patterns and by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers have patterns and checks of
their own. Keys and passwords don't: tokens with a digit are candidates, and a pattern, a
gazetteer and the context each vote on them or abstain. Expectation maximisation over the
votes of the whole corpus estimates how reliable each labeler is, and its labels train a
naive Bayes classifier on the candidates' form, which decides. All of it is built-in SQL
functions: one pass over the texts, then sums over a table of distinct votes and forms.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.plans.workspace import materialize

# Possessive quantifiers match the same texts without keeping a way back for every character.
# A match can only start where a run of its first characters does, or where the last one ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A token with a digit, after the name it is assigned to, if any.
CANDIDATE = r"""(?<![A-Za-z0-9_-])(?:[A-Za-z_]++ ?[=:] ?["']?)?(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]++"""

SECRET_NAMES = ["password", "passwd", "pwd", "pass", "token", "secret", "key", "apikey", "api_key", "auth", "credential"]
KEY_PREFIXES = r"^(AKIA|ASIA|AIza|ghp_|gho_|sk-|sk_|pk_|xox[abp]-|glpat-)"

ROUNDS = 10
_LABELERS = 4
_FORMS = 4
_SPAN = "struct<start:int,end:int,value:string>"
_BLOCK = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), lambda known: use(known))[0]


def _scan(items: Column, carry: Column, out_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Collect what ``step`` makes of each item and of what the items before it left.

    ``step`` takes (carry, item) and returns the next carry and an array of results. Appending
    copies an array, so items are taken in blocks: a first pass finds what each block starts
    with, and only the results of one block are appended to each other.
    """
    empty = F.array().cast(f"array<{out_type}>")

    def one(sofar: Column, item: Column) -> Column:
        left, result = step(sofar["carry"], item)
        return F.struct(left.alias("carry"), F.concat(sofar["out"], result).alias("out"))

    def starts(blocks: Column) -> Column:
        left = lambda sofar, part: F.aggregate(part, F.element_at(sofar, -1), lambda c, item: step(c, item)[0])
        return F.aggregate(blocks, F.array(carry), lambda sofar, part: F.concat(sofar, F.array(left(sofar, part))))

    def results(blocks: Column, carries: Column) -> Column:
        begin = lambda i: F.struct(F.get(carries, i).alias("carry"), empty.alias("out"))
        return F.flatten(F.transform(blocks, lambda part, i: F.aggregate(part, begin(i), one)["out"]))

    def cut(known: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(known), F.lit(1)), F.lit(_BLOCK))
        return F.transform(firsts, lambda first: F.slice(known, first, F.lit(_BLOCK)))

    blocks = _once(items, cut)
    return _once(blocks, lambda known: _once(starts(known), lambda carries: results(known, carries)))


def _spans(text: str, pattern: str, hint: Column) -> Column:
    """All matches as (start, end, value), in code points; ``hint`` is true if there can be one."""
    found = F.when(hint, F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
    between = F.split(F.col(text), pattern, -1)

    def add(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["0"])
        end = start + F.length(pair["1"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), pair["1"].alias("value")))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("0"), found.alias("1"))
    return F.when(F.size(found) > 0, _scan(pairs, F.lit(0), _SPAN, add)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _outside(candidates: Column, spans: Column) -> Column:
    """The candidates that don't lie within one of the spans.

    In the order of their starts, a candidate lies within a span if any so far ends as late.
    """

    def mark(found: Column, own: int) -> Column:
        fields = lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s["value"].alias("value"))
        return F.transform(found, fields)

    def check(furthest: Column, item: Column) -> tuple[Column, Column]:
        free = (item["own"] == 1) & (item["end"] > furthest)
        kept = F.when(free, F.array(F.struct(*[item[c].alias(c) for c in ("start", "end", "value")])))
        return F.when(item["own"] == 0, F.greatest(furthest, item["end"])).otherwise(furthest), F.coalesce(kept, F.array().cast(f"array<{_SPAN}>"))

    mixed = F.array_sort(F.concat(mark(spans, 0), mark(candidates, 1)))
    return F.when((F.size(spans) == 0) | (F.size(candidates) == 0), candidates).otherwise(_scan(mixed, F.lit(-1), _SPAN, check))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
    return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), luhn % 10 == 0).otherwise(F.lit(False))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _vote(yes: Column, no: Column) -> Column:
    """1 or 0, or -1 to abstain."""
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _judge(found: Column) -> Column:
    """A candidate's place, the labelers' votes and its form."""
    value = F.regexp_extract(found["value"], "[A-Za-z0-9_-]+$", 0)
    name = F.lower(F.regexp_extract(found["value"], "^([A-Za-z_]+) ?[=:]", 1))
    size, digits = F.length(value), F.length(_digits(value))
    votes = [
        _vote(value.rlike("^([0-9a-f]{16,}|[0-9A-Z]{20})$"), value.rlike("^[0-9]{1,6}$")),
        _vote(name.isin(SECRET_NAMES) | value.rlike(KEY_PREFIXES), (name != "") & ~name.isin(SECRET_NAMES)),
        _vote(found["value"].rlike("[=:] ?[\"']?[^ ]{8,}$"), (name == "") & (size < 8)),
        _vote((size >= 12) & (digits >= 3) & (size - digits >= 3), (size < 8) | (digits == size)),
    ]
    charset = F.when(digits == size, 0).when(value.rlike("^[0-9a-f]+$"), 1).when(value.rlike("^[0-9A-Z]+$"), 2).otherwise(3)
    forms = [
        F.when(size < 8, 0).when(size < 12, 1).when(size < 16, 2).when(size < 24, 3).otherwise(4),
        F.floor(3 * digits / F.greatest(size, F.lit(1))).cast("int"),
        charset,
        (name != "").cast("int"),
    ]
    return F.struct(
        (found["end"] - size).alias("start"), found["end"].alias("end"), F.array(*votes).alias("votes"), F.array(*forms).alias("forms")
    )


def _passing(kind: str, check: Callable[[Column], Column]) -> Column:
    return F.filter(kind, lambda s: check(s["value"]))


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id with the spans of each base kind, and the judged candidates outside them."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    digit = F.col("text").rlike("[0-9]")
    has = {"email": F.col("text").contains("@"), "ip": digit, "card": digit, "phone": F.col("text").contains("+")}
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    found = texts.select(
        "doc_id", *(_spans("text", p, has[k]).alias(k) for k, p in patterns.items()), _spans("text", CANDIDATE, digit).alias("candidates")
    )
    # Stored, as what follows uses each list of matches many times, and would search again.
    found = materialize(docs.sparkSession, found, "personal-data")
    checks = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}
    for kind, check in checks.items():
        found = found.withColumn(kind, _passing(kind, check))
    places = {k: F.transform(k, lambda s: F.struct(s["start"], s["end"])).alias(k) for k in patterns}
    base = F.concat(*patterns)
    found = found.withColumn("candidates", _outside(F.col("candidates"), base))
    return found.select("doc_id", *places.values(), F.transform("candidates", _judge).alias("candidates"))


def _sum(terms: list[Column]) -> Column:
    return sum(terms[1:], terms[0])


def _log_odds(votes: Column, prior: float, right: list[float]) -> Column:
    """Log-odds that a candidate is a secret, from votes of labelers that are right so often."""
    weights = [math.log(r / (1 - r)) for r in right]
    said = [F.when(votes[i] == 1, w).when(votes[i] == 0, -w).otherwise(0.0) for i, w in enumerate(weights)]
    return _sum(said) + math.log(prior / (1 - prior))


def train_classifier(candidates: DataFrame, rounds: int = ROUNDS) -> list[dict[int, float]]:
    """Naive Bayes weights of every form, from labels that the votes agree on best.

    ``candidates`` has votes, forms and n, one row for each distinct pair. The last entry
    holds the prior log-odds. Without candidates all weights are zero.
    """
    prior, right = 0.5, [0.8] * _LABELERS
    clip = lambda x: min(max(x, 0.01), 0.99)
    for _ in range(rounds):
        secret = 1 / (1 + F.exp(-_log_odds(F.col("votes"), prior, right)))
        n = F.col("n")
        agree = [
            F.sum(n * F.when(F.col("votes")[i] == 1, secret).when(F.col("votes")[i] == 0, 1 - secret).otherwise(0.0)).alias(f"a{i}")
            for i in range(_LABELERS)
        ]
        spoke = [F.sum(F.when(F.col("votes")[i] >= 0, n).otherwise(0)).alias(f"s{i}") for i in range(_LABELERS)]
        now = candidates.agg(F.sum(n).alias("n"), F.sum(n * secret).alias("secrets"), *agree, *spoke).first()
        if not now["n"]:
            return [{} for _ in range(_FORMS)] + [{0: 0.0}]
        prior = clip(now["secrets"] / now["n"])
        right = [clip((now[f"a{i}"] + 8) / (now[f"s{i}"] + 10)) for i in range(_LABELERS)]
    labelled = candidates.withColumn("secret", 1 / (1 + F.exp(-_log_odds(F.col("votes"), prior, right))))
    yes, no = F.sum(F.col("n") * F.col("secret")).alias("yes"), F.sum(F.col("n") * (1 - F.col("secret"))).alias("no")
    total = labelled.agg(yes, no).first()
    rows = labelled.select("n", "secret", F.posexplode("forms").alias("form", "value")).groupBy("form", "value").agg(yes, no).collect()
    weights: list[dict[int, float]] = [{} for _ in range(_FORMS)]
    for r in rows:  # as many as the forms have values
        weights[r["form"]][r["value"]] = math.log((r.yes + 1) / (total.yes + 5)) - math.log((r.no + 1) / (total.no + 5))
    return [*weights, {0: math.log((total.yes + 1) / (total.no + 1))}]


def _is_secret(forms: Column, weights: list[dict[int, float]]) -> Column:
    score = F.lit(weights[-1][0])
    for i, values in enumerate(weights[:-1]):
        for value, weight in values.items():
            score = score + F.when(forms[i] == value, weight).otherwise(0.0)
    return score > 0


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id and the spans (start, end; code points, end exclusive) of each kind: email, ip,
    card, phone and secret.

    A null text is empty and has none. Kinds may overlap, but a secret never lies within
    another span. Repeated rows are searched each; other columns are ignored.
    """
    found = materialize(spark, find_spans(docs), "personal-data")
    candidates = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.forms").agg(F.count("*").alias("n"))
    weights = train_classifier(materialize(spark, candidates, "personal-data"))
    secrets = F.filter("candidates", lambda c: _is_secret(c["forms"], weights))
    secrets = F.transform(secrets, lambda c: F.struct(c["start"], c["end"]))
    return found.select("doc_id", "email", "ip", "card", "phone", secrets.alias("secret"))


def _named(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def _listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.concat(*map(_named, kinds)), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    base = ["email", "ip", "card", "phone"]
    found = find_personal_data(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed([*base, "secret"]).alias("spans"))
