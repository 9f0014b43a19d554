"""Personal data in texts, found by labelers whose votes are weighed without labelled data.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; looser ones find further candidates, and secrets such as access tokens. Three labelers vote on every
span: a format labeler (which pattern matched), a gazetteer labeler (known
domains, number ranges and card issuers) and a context labeler (cue words
nearby). Expectation-maximisation estimates from their agreement how reliable
each one is; its posteriors train a logistic span classifier, which decides
on the loose candidates. Spans of the strict patterns always stay.

Everything that touches texts is built from SQL functions. Only the counts of
vote combinations, a few hundred at most, reach the driver. A null or empty
text has no spans. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
YES, ABSTAIN, NO = 1, 0, -1
LABELERS = ("format", "gazetteer", "context")
FEATURES = (*LABELERS, "attached")


@dataclass(frozen=True)
class Pattern:
    kind: str
    regex: str
    strict: bool


#: Possessive quantifiers keep the search linear in the length of the text.
PATTERNS = (
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", True),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    Pattern("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", False),
    Pattern("phone", r"(?<![0-9+().-])(?<!\+[0-9 ().-]{1,24})\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", False),
    Pattern("secret", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", False),
)

BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: What the gazetteer labeler knows of each kind, and words that announce it.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|ca|au|jp|br|in)$",
    "ip": r"^(?!0|127\.|2[4-5][0-9]\.)",
    "card": r"^[3-6]",
    "phone": r"^\+?[0-9(]{1,4}.*[2-9][0-9]{2}[ .-]?[0-9]{4}$",
    "secret": r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}|AKIA[0-9A-Z]{16}|gh[a-z]_[A-Za-z0-9]{36}|sk[_-][A-Za-z0-9_-]{20,}|xox[a-z]-[A-Za-z0-9-]+)$",
}
CUES = {
    "email": "mail|contact|write|address|schreib|courriel|correo",
    "ip": r"\bip\b|server|host|address|login|adresse",
    "card": "card|visa|master|credit|pay|karte|carte|tarjeta",
    "phone": r"phone|call|\btel|mobile|fax|telefon|llama|appel",
    "secret": r"token|secret|passw|api.?key|access.?key|private.?key|credential|bearer|jeton|kennwort|contrase",
}
CONTEXT_CHARS = 40
RUN_BLOCK = 1024
TEXT_BLOCK = 4096


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "secret":
        return (F.length(digits) >= 4) & hit.rlike("[A-Za-z]")
    return F.lit(True)


def _running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of longs under ``add``, block by block, so that long arrays are not copied for every element."""
    block = lambda b: F.slice(numbers, b * RUN_BLOCK + 1, F.lit(RUN_BLOCK))
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), add)
    blocks = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / RUN_BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: total(block(b)))
    within = lambda b: F.aggregate(block(b), F.array(total(F.slice(sums, F.lit(1), b))), lambda out, x: F.concat(out, F.array(add(F.element_at(out, -1), x))))
    return F.flatten(F.transform(blocks, lambda b: F.slice(within(b), F.lit(2), F.lit(RUN_BLOCK))))


def _spans(p: Pattern, hits: Column, gaps: Column, ends: Column) -> Column:
    """The valid hits of one pattern with the labelers' votes."""
    vote = lambda yes, otherwise: F.when(yes, YES).otherwise(otherwise)

    def span(hit: Column, i: Column) -> Column:
        before, after = F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))
        return F.struct(
            F.lit(KINDS.index(p.kind)).alias("kind"),
            (F.get(ends, i) - F.length(hit)).alias("start"),
            F.get(ends, i).alias("end"),
            F.lit(p.strict).alias("strict"),
            _valid(p.kind, hit).alias("valid"),
            F.lit(YES if p.strict else ABSTAIN).alias("format"),
            vote(hit.rlike(KNOWN[p.kind]), NO).alias("gazetteer"),
            vote(F.lower(F.concat(before, F.lit(" "), after)).rlike(CUES[p.kind]), ABSTAIN).alias("context"),
            vote(before.rlike(r"[\p{L}0-9]$") | after.rlike(r"^[\p{L}0-9]"), NO).alias("attached"),
        )

    return F.filter(F.transform(hits, span), lambda s: s["valid"])


def with_candidates(documents: DataFrame, name: str) -> DataFrame:
    """Adds array ``name``: all valid spans of all patterns, with votes."""
    own = lambda part, k: f"{name}_{part}{k}"
    text, numbered = F.coalesce(F.col("text"), F.lit("")), list(enumerate(PATTERNS))
    found = documents.withColumns({own("hits", k): F.regexp_extract_all(text, F.lit(p.regex), 0) for k, p in numbered})
    found = found.withColumns({own("gaps", k): F.when(F.size(own("hits", k)) > 0, F.split(text, p.regex, -1)) for k, p in numbered})
    steps = lambda k: F.transform(F.col(own("hits", k)), lambda hit, i: (F.length(hit) + F.length(F.get(F.col(own("gaps", k)), i))).cast("long"))
    found = found.withColumns({own("steps", k): F.when(F.size(own("hits", k)) > 0, steps(k)) for k, _ in numbered})
    found = found.withColumns({own("ends", k): F.when(F.size(own("hits", k)) > 0, _running(F.col(own("steps", k)), lambda a, x: a + x)) for k, _ in numbered})
    spans = F.concat(*(_spans(p, F.col(own("hits", k)), F.col(own("gaps", k)), F.col(own("ends", k))) for k, p in numbered))
    return found.withColumn(name, spans).drop(*(own(part, k) for part in ("hits", "gaps", "steps", "ends") for k, _ in numbered))


@dataclass(frozen=True)
class SpanModel:
    """``reliability[kind][labeler]``: how often the labeler's votes agree with the truth; and the classifier's weights."""

    reliability: dict[str, dict[str, float]]
    bias: float
    weights: dict[tuple[str, str, int], float]

    def log_odds(self, span: Column) -> Column:
        total = F.lit(self.bias)
        for (kind, feature, value), weight in self.weights.items():
            total = total + F.when((span["kind"] == KINDS.index(kind)) & (span[feature] == value), weight).otherwise(0.0)
        return total


def estimate(counts: list[tuple[str, dict[str, int], int]], rounds: int = 30) -> SpanModel:
    """Weigh the labelers from counts of (kind, votes and features, number of spans).

    Each round takes the current reliabilities to judge every combination of
    votes, then the judgements to estimate the reliabilities anew.
    """
    reliability = {kind: dict.fromkeys(LABELERS, 0.7) for kind in KINDS}
    prior = dict.fromkeys(KINDS, 0.5)
    posterior = [0.5] * len(counts)
    for _ in range(rounds):
        for k, (kind, votes, _) in enumerate(counts):
            odds = math.log(prior[kind] / (1 - prior[kind]))
            odds += sum(votes[name] * math.log(r / (1 - r)) for name, r in reliability[kind].items())
            posterior[k] = 1 / (1 + math.exp(-odds))
        for kind in KINDS:
            rows = [(votes, n, p) for (of, votes, n), p in zip(counts, posterior, strict=True) if of == kind]
            prior[kind] = (1 + sum(n * p for _, n, p in rows)) / (2 + sum(n for _, n, _ in rows))
            for name in LABELERS:
                cast = [(n, p if votes[name] == YES else 1 - p) for votes, n, p in rows if votes[name] != ABSTAIN]
                share = (7 + sum(n * agree for n, agree in cast)) / (10 + sum(n for n, _ in cast))
                reliability[kind][name] = min(max(share, 0.55), 0.99)
    weights = {(kind, name, votes[name]): 0.0 for kind, votes, _ in counts for name in FEATURES}
    bias, total = 0.0, max(sum(n for _, _, n in counts), 1)
    for _ in range(300):
        slope, steps = 0.0, dict.fromkeys(weights, 0.0)
        for (kind, votes, n), p in zip(counts, posterior, strict=True):
            keys = [(kind, name, votes[name]) for name in FEATURES]
            error = n / total * (p - 1 / (1 + math.exp(-bias - sum(weights[k] for k in keys))))
            slope += error
            for key in keys:
                steps[key] += error
        bias += slope
        weights = {key: w + steps[key] - 1e-4 * w for key, w in weights.items()}
    return SpanModel(reliability, bias, weights)


def fit_spans(documents: DataFrame) -> SpanModel:
    """Count the vote combinations over all documents and weigh the labelers."""
    # An inner explode would push a filter on the spans below them, and so search every text again for each span.
    spans = with_candidates(documents.select("text"), "spans").select(F.explode_outer("spans").alias("s")).where("s IS NOT NULL")
    rows = spans.groupBy("s.kind", *(F.col(f"s.{name}").alias(name) for name in FEATURES)).count().collect()
    return estimate(sorted(((KINDS[r["kind"]], {name: r[name] for name in FEATURES}, r["count"]) for r in rows), key=str))


def find_personal_data(documents: DataFrame, model: SpanModel, name: str = "personal_data") -> DataFrame:
    """Adds array ``name`` of spans (``kind``, ``start``, ``end``, ``strict``), by kind and start; replaces a column of that name."""
    accepted = F.filter(name, lambda s: s["strict"] | (model.log_odds(s) > 0))
    spans = F.transform(accepted, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict")))
    return with_candidates(documents, name).withColumn(name, F.array_sort(spans))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """The documents with each personal span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first. All
    columns stay; a null text stays null.
    """
    name, reach, blocks = (_free_name(documents, own) for own in ("_personal_data", "_personal_reach", "_personal_blocks"))
    tags = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    in_order = F.array_sort(F.transform(name, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = find_personal_data(documents, model, name).withColumn(name, in_order)
    # How far the spans up to each one reach, and the text in blocks: both keep the work in proportion to the text.
    ends = found.withColumn(reach, F.col(name)["end"])
    found = ends.withColumn(reach, F.when(F.size(reach) > 0, _running(F.col(reach), lambda a, x: F.greatest(a, x))))
    starts = F.sequence(F.lit(0), F.floor(F.length("text") / TEXT_BLOCK).cast("int"))
    found = found.withColumn(blocks, F.when(F.size(name) > 0, F.transform(starts, lambda b: F.substring(F.col("text"), b * TEXT_BLOCK + 1, F.lit(TEXT_BLOCK)))))

    def between(start: Column, end: Column) -> Column:
        first, last = (F.floor(at / TEXT_BLOCK).cast("int") for at in (start, end))
        near = F.array_join(F.slice(F.col(blocks), first + 1, last - first + 1), "")
        return F.substring(near, (start - first * TEXT_BLOCK + 1).cast("int"), (end - start).cast("int"))

    def piece(s: Column, i: Column) -> Column:
        done = F.coalesce(F.get(F.col(reach), i - 1), F.lit(0).cast("long"))
        return F.when(done <= s["start"], F.concat(between(done, s["start"]), F.get(tags, s["kind"]))).otherwise("")

    rest = between(F.element_at(F.col(reach), -1), F.length("text").cast("long"))
    clean = F.when(F.size(name) > 0, F.concat(F.array_join(F.transform(name, piece), ""), rest)).otherwise(F.col("text"))
    return found.withColumn("text", clean).drop(name, reach, blocks)


def _free_name(documents: DataFrame, name: str) -> str:
    while name in documents.columns:
        name += "_"
    return name
