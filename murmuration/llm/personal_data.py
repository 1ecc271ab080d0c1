"""Personal data: strict patterns, plus looser finds judged by weakly supervised labelers.

Strict matches (e-mail, IP address, payment card, phone) always count. Looser patterns
propose further spans: spelled-out addresses, national phone numbers, card numbers with a
wrong check digit and access tokens. For these nobody has labels, so four labelers vote on
every span: its format, a gazetteer, the words before it and its digits. Expectation
maximisation over the vote patterns estimates how reliable each labeler is; its soft
labels train the classifier that decides. Text is only handled by Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, replace_columns

KINDS = ["email", "ip", "card", "phone", "secret"]
STRICT = KINDS[:4]

# Possessive quantifiers never change a match here; they keep long runs linear and off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # The whole run of digits, of the right length, so that shorter and longer runs cost nothing.
    "card": r"(?<![0-9]|[0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Tokens whose issuers give them a fixed beginning, at their real lengths.
_ISSUED = (
    r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_[A-Za-z0-9_]{40,}+|glpat-[A-Za-z0-9_-]{20,}+"
    r"|sk-[A-Za-z0-9_-]{20,}+|xox[abeprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])"
)
_ISSUED_SIGN = "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|sk-|xox|AIza"
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{32,}+|(?<![A-Za-z0-9])" + _ISSUED,
}

# Words that announce each kind of span.
CONTEXT = {
    "email": r"mail|contact|write to|reach",
    "ip": r"\bip\b|host|server|address",
    "card": r"card|visa|mastercard|amex|credit|debit",
    "phone": r"phone|\btel\b|call|mobile|fax",
    "secret": r"token|secret|password|passwd|api.?key|credential",
}
# Common top-level domains, leading digits of card issuers, and prefixes of issued tokens.
GAZETTEER = {
    "email": r"(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^\(?[2-9]",
    "secret": rf"^(?:[0-9a-f]{{32}}|[0-9a-f]{{40}}|[0-9a-f]{{64}}|{_ISSUED})$",
}
VOTES = ["format", "gazetteer", "context", "digits"]
ACCEPT = 0.9


def _located(text: Column, values: Column, pattern: str, block: int = 64) -> Column:
    """``start``, ``end`` and ``value`` of each match in ``values``, in code points.

    The pieces between the matches come from splitting the text at the same pattern. Spans
    are gathered in blocks, as adding each to one long array would copy it every time.
    """
    spans = "array<struct<start:int,end:int,value:string>>"
    matches = F.size(values)

    def add(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(state["gaps"], i))
        end = start + F.length(F.get(values, i))
        span = F.struct(start.alias("start"), end.alias("end"), F.get(values, i).alias("value"))
        return F.struct(end.alias("at"), state["gaps"].alias("gaps"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, first: Column) -> Column:
        last = state["last"]
        start = F.struct(last["at"].alias("at"), last["gaps"].alias("gaps"), F.array().cast(spans).alias("spans"))
        numbers = F.sequence(first, F.least(first + block, matches) - 1)
        return F.struct(
            F.aggregate(numbers, start, add).alias("last"), F.concat(state["blocks"], F.array(last["spans"])).alias("blocks")
        )

    start = F.struct(
        F.struct(F.lit(0).alias("at"), F.split(text, pattern, -1).alias("gaps"), F.array().cast(spans).alias("spans")).alias("last"),
        F.array().cast(f"array<{spans}>").alias("blocks"),
    )
    found = F.aggregate(
        F.sequence(F.lit(0), matches - 1, F.lit(block)), start, add_block,
        lambda s: F.flatten(F.concat(s["blocks"], F.array(s["last"]["spans"]))),
    )
    return F.when(matches > 0, found).otherwise(F.array().cast(spans))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _formed(kind: str, value: Column) -> Column:
    """Whether a loose span is built like the real thing."""
    if kind == "email":
        return value.rlike(r"(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,}$")
    if kind == "phone":
        return value.rlike(r"^\(?[2-9][0-9]{2}\)?[ .-][2-9]")
    mixed = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    return value.rlike(GAZETTEER[kind]) | mixed


def _vote(yes: Column, no: Column | None = None) -> Column:
    """2 for yes, 0 for no, 1 for no opinion."""
    return F.when(yes, 2).when(F.lit(True) if no is None else no, 0).otherwise(1)


def _with_votes(text: Column, kind: str, span: Column, strict: Column, formed: Column) -> Column:
    value, before = span["value"], F.lower(F.substring(text, F.greatest(span["start"] - 29, F.lit(1)), F.least(span["start"], F.lit(30))))
    votes = [
        _vote(formed),
        _vote(value.rlike(GAZETTEER[kind])),
        _vote(before.rlike(CONTEXT[kind]), before.rlike(r"isbn|order|version|[$€£]\s*$")),
        _vote(F.size(F.array_distinct(F.split(_digits(value), ""))) >= 4, F.lit(kind not in ("email", "secret"))),
    ]
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), strict.alias("strict"),
        F.concat(*[v.cast("string") for v in votes]).alias("votes"),
    )


def _judge(text: Column, kind: str, strict: bool) -> Callable[[Column], Column]:
    def judge(span: Column) -> Column:
        formed = (_valid if strict else _formed)(kind, span["value"])
        return _with_votes(text, kind, span, formed if strict else F.lit(False), formed)

    return judge


def _candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_found``: all strict and loose spans with their votes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = [(k, PATTERNS[k], True) for k in STRICT] + [(k, p, False) for k, p in LOOSE.items()]
    # A plain search for a sign that every match holds spares most texts the slower pattern.
    digit = text.rlike("[0-9]")
    signs = [F.contains(text, F.lit("@")), digit, digit, F.contains(text, F.lit("+"))]
    signs += [F.contains(text, F.lit("at]")) | F.contains(text, F.lit("at)")), digit, digit | text.rlike(_ISSUED_SIGN)]
    values = {
        f"_v{i}": F.when(sign, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
        for i, ((_, pattern, _), sign) in enumerate(zip(patterns, signs, strict=True))
    }
    docs = docs.withColumns(values)
    parts = []
    for i, (kind, pattern, strict) in enumerate(patterns):
        spans = _located(text, F.col(f"_v{i}"), pattern)
        parts.append(F.transform(spans, _judge(text, kind, strict)))
    some = F.greatest(*[F.size(c) for c in values]) > 0
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int,strict:boolean,votes:string>>")
    return docs.withColumn("_found", F.when(some, F.concat(*parts)).otherwise(nothing)).drop(*values)


def _vote_counts(docs: DataFrame) -> DataFrame:
    """How many spans in ``_found`` have each kind and votes.

    Texts without spans pass ``explode_outer`` and go afterwards. For ``explode``, Spark would
    filter them out before, and search every text several times more to do so.
    """
    return docs.select(F.explode_outer("_found").alias("f")).where("f is not null").groupBy("f.kind", "f.votes").count()


def estimate_reliability(counts: dict[tuple[int, str], float], rounds: int = 100) -> dict[tuple[int, str], float]:
    """For each (kind, votes), the probability that the span is personal data.

    Each kind has its own share of true spans; each labeler has its own chance of every
    vote for true and for false spans, whatever the kind. At the start a labeler is taken
    to be right four times in five.
    """
    share = dict.fromkeys(range(len(KINDS)), 0.5)
    chance = [[[0.6, 0.2, 0.2], [0.15, 0.25, 0.6]] for _ in VOTES]  # [labeler][is true][vote]
    belief: dict[tuple[int, str], float] = {}
    for _ in range(rounds):
        for kind, votes in counts:
            yes, no = math.log(share[kind]), math.log(1 - share[kind])
            for labeler, vote in enumerate(votes):
                yes += math.log(chance[labeler][1][int(vote)])
                no += math.log(chance[labeler][0][int(vote)])
            belief[kind, votes] = 1 / (1 + math.exp(min(no - yes, 700)))
        for kind in share:
            rows = [(n, belief[key]) for key, n in counts.items() if key[0] == kind]
            share[kind] = (1 + sum(n * b for n, b in rows)) / (2 + sum(n for n, _ in rows))
        for labeler in range(len(VOTES)):
            for true in (0, 1):
                seen = [chance_start * 10 for chance_start in ([0.6, 0.2, 0.2], [0.15, 0.25, 0.6])[true]]
                for key, n in counts.items():
                    seen[int(key[1][labeler])] += n * (belief[key] if true else 1 - belief[key])
                chance[labeler][true] = [s / sum(seen) for s in seen]
    return belief


def train_classifier(counts: dict[tuple[int, str], float], rounds: int = 500, rate: float = 2.0) -> dict[tuple[int, str], float]:
    """Score of each (kind, votes) by a logistic regression on the soft labels of the vote patterns.

    Its inputs are the kind and every single vote, so it also scores rare patterns by what
    their parts say in others. A small penalty keeps weights of unseen inputs at 0.
    """
    belief = estimate_reliability(counts)
    total = sum(counts.values()) or 1.0
    inputs = {key: [("kind", key[0]), *enumerate(key[1])] for key in counts}
    weights: dict = {x: 0.0 for xs in inputs.values() for x in xs}
    score = dict.fromkeys(counts, 0.5)
    for _ in range(rounds):
        slope = {x: 1e-4 * w for x, w in weights.items()}
        for key, n in counts.items():
            for x in inputs[key]:
                slope[x] += (score[key] - belief[key]) * n / total
        weights = {x: w - rate * slope[x] for x, w in weights.items()}
        score = {key: 1 / (1 + math.exp(-sum(weights[x] for x in xs))) for key, xs in inputs.items()}
    return score


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: an array of ``(kind, start, end, strict)`` by kind and start.

    Positions count code points, the end is exclusive. Loose spans are kept only where the
    classifier accepts them and no strict span overlaps. A NULL text has no spans; repeated
    rows get the same spans. An existing ``spans`` column is replaced.
    """
    docs = replace_columns(docs, ["spans"])
    # All columns travel in one, so that none can clash with the working columns.
    docs = _candidates(docs.select("text", F.struct(*docs.columns).alias("row")))
    # One row for each kind and vote pattern: a few hundred at most.
    score = train_classifier({(r["kind"], r["votes"]): float(r["count"]) for r in _vote_counts(docs).collect()})
    accepted = F.array(*[F.lit(f"{kind}{votes}") for (kind, votes), s in sorted(score.items()) if s >= ACCEPT]).cast("array<string>")

    def keep(s: Column) -> Column:
        clear = ~F.exists("_found", lambda b: b["strict"] & (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return s["strict"] | (F.array_contains(accepted, F.concat(s["kind"].cast("string"), s["votes"])) & clear)

    spans = F.transform(
        F.array_sort(F.filter("_found", keep)),
        lambda s: F.struct(F.get(F.array(*map(F.lit, KINDS)), s["kind"]).alias("kind"), s["start"], s["end"], s["strict"]),
    )
    return docs.select("row.*", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of the text replaced by its kind in brackets.

    Overlapping spans become one, named after the first. Texts without spans stay as they are.
    """
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when((F.size(done) > 0) & (s["start"] < last["end"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(s))
        )

    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    merged = F.aggregate(by_start, F.array().cast("array<struct<start:int,end:int,kind:string>>"), merge)
    found = found.withColumn("_merged", F.when(F.size("spans") > 0, merged))

    def piece(s: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("_merged", i - 1)["end"]).otherwise(0)
        return F.concat(F.substring("text", before + 1, s["start"] - before), F.lit("["), s["kind"], F.lit("]"))

    rest = F.substring("text", F.get("_merged", F.size("_merged") - 1)["end"] + 1, F.length("text"))
    text = F.concat(F.array_join(F.transform("_merged", piece), ""), rest)
    clean = F.when(F.col("_merged").isNotNull(), text).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c.lower() == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in STRICT],
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
