"""Find personal data and access secrets in texts with DataFrame functions alone.

E-mail addresses, IP addresses, card and phone numbers have shapes that a
pattern decides. Secrets don't: whether a long run of letters and digits is an
access token depends on its context. Three labelers vote on each such run (its
shape, a list of cue words, its punctuation). Expectation maximisation
estimates from all votes how reliable each labeler is, without any labelled
text, and the resulting probabilities train a classifier over the run's
features, which takes the final decision.

Account and identity numbers, local phone numbers, short passwords and postal
addresses are rarer. Three labelers vote on each candidate of these kinds, and
two of them decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns by kind, in the order in which spans that start together are listed.
#: Possessive repeats and the look-behinds keep long runs of letters or digits from being scanned again from each
#: of their characters; they exclude no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A plain test that a text must pass to have any match of a pattern.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Runs that may be secrets.
SECRET = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Characters before such a run that labelers look at.
CONTEXT = 24
#: Words that announce a secret.
CUES = r"(?i)(?:token|secret|passw(?:or)?d|api[ _-]?key|access[ _-]?key|private[ _-]?key|bearer|credential)"


#: Candidates of rarer kinds. None of them starts inside a word or number.
CANDIDATES = {
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]{4}){2,7}(?:[ -]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "identity": r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
    "local_phone": r"(?<![\w+.,/-])(?:\(0?[0-9]{2,4}\) ?|0?[0-9]{2,4}[ ./-])[0-9]{3,4}(?:[ ./-]?[0-9]{2,4}){1,3}(?![\w-])|(?<![\w+.,/-])0[0-9]{9,10}(?!\w)",
    "password": r"""(?<=(?i:password|passwd|passphrase|passcode|pwd)(?: is| was| ?[:=]) ?["']?)[^\s"'<>:=][^\s"'<>]{5,}""",
    "address": r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][A-Za-z'-]{1,20}+){1,4}\b(?:, [A-Z][A-Za-z'-]{1,20}+(?: [A-Z][a-z'-]{1,20}+)?){0,2}(?:,? (?:[A-Z]{2} )?[0-9]{5}\b|,? [A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}\b)?",
}
#: Countries whose account numbers start with their code.
COUNTRIES = "AD AE AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IL IS IT LI LT LU LV MC MT NL NO PL PT RO SA SE SI SK SM TR UA"
STREETS = r"\b(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Close|Crescent|Terrace|Way|Square)\b"


def _matches(text: Column, pattern: str, kind: str, valid: Callable[[Column, Column], Column]) -> Column:
    """Spans of a pattern's leftmost matches for which ``valid`` holds, given the match and the text since the last one.

    Positions are sums of the lengths of all matches and of the text between
    them, in code points.
    """
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(pair["hit"].isNotNull() & valid(pair["hit"], pair["gap"]), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(empty)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_ip(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(text: Column) -> Column:
    """14 to 19 digits whose Luhn sum ends in zero."""
    digits = F.split(F.reverse(_digits(text)), "")
    twice = F.transform(digits, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int")))
    total = F.aggregate(twice, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.length(_digits(text)).between(14, 19) & (total % 10 == 0)


def _is_phone(text: Column) -> Column:
    return F.length(_digits(text)).between(10, 15)


CHECKS = {"email": lambda hit, _: F.lit(True), "ip": lambda hit, _: _is_ip(hit), "card": lambda hit, _: _is_card(hit), "phone": lambda hit, _: _is_phone(hit)}


def base_spans(text: Column) -> Column:
    """Spans of the kinds in ``PATTERNS``, by kind."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = _matches(text, pattern, kind, CHECKS[kind])
        none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
        found.append(F.when(F.contains(text, F.lit(HINTS[kind])), spans).otherwise(none) if HINTS[kind] else spans)
    return F.concat(*found)


def _has_account_checksum(text: Column) -> Column:
    """The remainder by 97 is 1, with the first four characters last and letters as 10 to 35."""
    own = F.regexp_replace(text, "[ -]", "")
    values = F.transform(F.split(F.concat(F.substring(own, 5, 40), F.substring(own, 1, 4)), ""), lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, v: F.when(v.isNull(), a).otherwise((a * F.when(v > 9, 100).otherwise(10) + v) % 97)) == 1


def _candidate_votes(kind: str, own: Column, before: Column) -> list[Column]:
    """What shape, word list and context say of a candidate of a rarer kind."""
    if kind == "iban":
        return [_has_account_checksum(own), own.rlike(f"^(?:{COUNTRIES.replace(' ', '|')})"), before.rlike(r"(?i)\b(?:iban|account|bank|konto)")]
    if kind == "identity":
        return [~own.rlike("^(?:000|666|9)|[ -]00[ -]|0000$"), own.contains("-"), before.rlike(r"(?i)\b(?:ssn|social security|identity|national|tax|insurance)")]
    if kind == "local_phone":
        shape = own.rlike(r"^(?:\(?0[1-9]|\(?[2-9][0-9]{2}\)?[ .-]{1,2}[2-9][0-9]{2}[ .-][0-9]{4}$)")
        return [shape, F.length(_digits(own)).between(10, 11), before.rlike(r"(?i)\b(?:phone|tel|call|mobile|cell|fax|ring|whatsapp)")]
    if kind == "password":
        return [own.rlike("[0-9]") & own.rlike("[A-Za-z]"), ~own.rlike("^[A-Za-z]?[a-z]+[.,;!?)]*$"), before.rlike(r"""[:=] ?["']?$""")]
    return [own.rlike(" (?:[A-Z]{2} )?[0-9]{5}$| [0-9][A-Z]{2}$"), own.rlike(STREETS), before.rlike(r"(?i)\b(?:address|live[sd]?|home|resid|deliver|ship|send|mail)")]


def candidate_spans(text: Column) -> Column:
    """Spans of the kinds in ``CANDIDATES`` for which two of three labelers vote."""

    def agreed(kind: str) -> Callable[[Column, Column], Column]:
        return lambda hit, gap: sum((v.cast("int") for v in _candidate_votes(kind, hit, F.right(gap, F.lit(CONTEXT)))), F.lit(0)) >= 2

    return F.concat(*[_matches(text, pattern, kind, agreed(kind)) for kind, pattern in CANDIDATES.items()])


def _votes(own: Column, before: Column) -> list[Column]:
    """What each labeler says of a possible secret and the text before it: true or false."""
    shape = own.rlike("[0-9]") & own.rlike("[A-Za-z]") & (F.length(F.regexp_replace(own, "[^0-9]", "")) * 8 >= F.length(own))
    return [shape, before.rlike(CUES), before.rlike(r"""[=:]\s*["']?$""")]


def _features(own: Column, before: Column) -> list[Column]:
    """Small numbers that describe a possible secret: digits, capitals, length, the character before it, and a cue word."""
    return [
        (F.length(F.regexp_replace(own, "[^0-9]", "")) * 8 / F.length(own)).cast("int"),
        (own.rlike("[a-z]").cast("int") + 2 * own.rlike("[A-Z]").cast("int")),
        F.least(F.lit(4), (F.length(own) / 16).cast("int")),
        F.when(before.rlike("[\"'=:]$"), 1).otherwise(0),
        before.rlike(CUES).cast("int"),
    ]


def estimate_reliability(votes: Sequence[tuple[tuple[bool, ...], int]], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The probability that a case with given votes is positive, from how often each pattern of votes occurs.

    Expectation maximisation for labelers that err independently; it starts
    from the belief that each is right in eight of ten cases.
    """
    total = sum(n for _, n in votes)
    if not total:
        return {}
    width = len(votes[0][0])
    prior, hit, false = 0.5, [0.8] * width, [0.2] * width
    belief: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for pattern, _ in votes:
            yes = prior * math.prod(h if v else 1 - h for v, h in zip(pattern, hit, strict=True))
            no = (1 - prior) * math.prod(f if v else 1 - f for v, f in zip(pattern, false, strict=True))
            belief[pattern] = yes / (yes + no)
        positive = sum(belief[p] * n for p, n in votes)
        prior = (positive + 1) / (total + 2)
        hit = [(sum(belief[p] * n for p, n in votes if p[k]) + 0.8) / (positive + 1) for k in range(width)]
        false = [(sum((1 - belief[p]) * n for p, n in votes if p[k]) + 0.2) / (total - positive + 1) for k in range(width)]
    return belief


@dataclass
class SecretModel:
    """Log odds of a secret: a constant, and a weight for each value of each feature."""

    constant: float
    weights: list[dict[int, float]]

    def decides(self, run: Column, gap: Column) -> Column:
        score = F.lit(self.constant)
        for feature, weights in zip(_features(run, F.right(gap, F.lit(CONTEXT))), self.weights, strict=True):
            if weights:
                table = F.create_map(*[F.lit(x) for pair in sorted(weights.items()) for x in pair])
                score = score + F.coalesce(F.element_at(table, feature), F.lit(0.0))
        return score > 0


def train_secrets(documents: DataFrame) -> SecretModel:
    """Learn from all texts which runs are secrets; only counts of votes and features leave the executors."""
    text = F.col("text")
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(SECRET), F.lit(0)).alias("run"), F.split(text, SECRET, -1).alias("gap"))
    runs = documents.where(F.rlike(text, F.lit(SECRET))).select(F.inline(pairs)).where("run is not null")
    own, before = F.col("run"), F.right("gap", F.lit(CONTEXT))
    named = runs.select(F.array(*_votes(own, before)).alias("votes"), F.array(*_features(own, before)).alias("features"))
    cases = [(tuple(v), tuple(f), n) for v, f, n in named.groupBy("votes", "features").count().collect()]
    patterns: dict[tuple[bool, ...], int] = {}
    for votes, _, n in cases:
        patterns[votes] = patterns.get(votes, 0) + n
    belief = estimate_reliability(list(patterns.items()))
    positive = sum(belief[v] * n for v, _, n in cases)
    negative = sum(n for _, _, n in cases) - positive
    weights: list[dict[int, float]] = [{} for _ in range(5)]
    for k, table in enumerate(weights):
        for value in {f[k] for _, f, _ in cases}:
            yes = sum(belief[v] * n for v, f, n in cases if f[k] == value)
            no = sum((1 - belief[v]) * n for v, f, n in cases if f[k] == value)
            table[value] = math.log((yes + 0.5) / (positive + 1)) - math.log((no + 0.5) / (negative + 1))
    return SecretModel(math.log((positive + 1) / (negative + 1)), weights)


def find_personal_data(documents: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of kind, start and end (exclusive), in code points.

    ``spans`` holds the base spans, those of secrets, and those of rarer kinds
    that overlap none of them, by start. A null or
    empty text has none. Columns of these names are replaced. ``model`` is
    trained on the documents themselves unless it is given.
    """
    model = model or train_secrets(documents)
    text = F.coalesce(F.col("text"), F.lit(""))
    rank = {k: n for n, k in enumerate([*PATTERNS, "secret", *CANDIDATES])}
    order = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])

    def by_start(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.element_at(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    secrets = _matches(text, SECRET, "secret", model.decides)
    found = documents.withColumn("base_spans", by_start(base_spans(text))).withColumn("spans", F.concat("base_spans", secrets))
    rarer = F.filter(candidate_spans(text), lambda c: ~F.exists("spans", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    return found.withColumn("spans", by_start(F.concat("spans", rarer)))


def redact(documents: DataFrame) -> DataFrame:
    """Put the kind in brackets in place of each span of personal data in ``text``; other columns stay."""
    found = find_personal_data(documents.select("text", F.struct("*").alias("row")))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), s["at"] + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        mark = F.when(span["start"] >= s["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.concat(s["out"], kept, mark).alias("out"))

    clean = F.aggregate("spans", state, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data of every document, with counts for each kind."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
