"""Find personal data and secrets in documents, with labelers that learn whom to trust.

E-mail and IP addresses, card and phone numbers have fixed forms and are always reported.
Long tokens are harder: a token may be a password or a harmless name. Several labelers vote on
each: regular expressions on its form, a gazetteer of words before it, and its context.
Expectation-maximisation estimates from the votes alone how reliable each labeler is. Its
probabilities then train the final classifier, which also weighs a token's length and digits.
All steps are column expressions; only counts of equal votes reach the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.session import cut_lineage

KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+",
}
"""Patterns in the order in which spans with equal starts are listed. Their possessive forms find
the same matches as plain ones, in time linear in the text."""

RUN = 32
"""Matches of a text that are added up together."""

_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_DIGITS = "regexp_replace(m.text, '[^0-9]', '')"
_LUHN = f"""aggregate(transform(sequence(1, length({_DIGITS})),
    i -> cast(substring({_DIGITS}, length({_DIGITS}) - i + 1, 1) as int) * (2 - i % 2)),
    0, (sum, x) -> sum + if(x > 9, x - 9, x)) % 10 = 0"""
CHECKS = {
    "email": "true",
    "ip": rf"m.text rlike r'^{_BYTE}(?:\.{_BYTE}){{3}}$'",
    "card": f"if(length({_DIGITS}) between 12 and 19, {_LUHN}, false)",
    "phone": f"length({_DIGITS}) between 9 and 15",
    "secret": "true",
}

LABELERS = {
    "hexadecimal": "m.text rlike '^[0-9a-fA-F]+$'",
    "mixed": "m.text rlike '[0-9].*[A-Za-z].*[0-9]'",
    "named": "lower(m.before) rlike '(token|secret|passw(or)?d|api.?key|private.?key|access.?key|auth|bearer|credential)[^a-z]*$'",
    "assigned": """m.before rlike '[=:]\\\\s*["\\']?$'""",
    "quoted": """m.before rlike '["\\']$' and m.after rlike '^["\\']'""",
}
"""Votes on whether a long token is a secret: form, gazetteer of words before it, context."""
FEATURES = {
    "long": "length(m.text) >= 24",
    "very_long": "length(m.text) >= 32",
    "digits": "3 * length(regexp_replace(m.text, '[^0-9]', '')) >= length(m.text)",
}


def _matches(kind: str) -> Column:
    """All matches of a kind: start and end (in code points), text, and what stands around it."""
    pattern = F.lit(KINDS[kind])
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    return F.when(F.size(found) > 0, F.struct(found.alias("found"), F.split("text", KINDS[kind]).alias("gaps"))).alias(kind)


def _lengths(kind: str) -> Column:
    """How far each match's end is from the end of the match before."""
    return F.expr(f"transform({kind}.found, (x, i) -> length({kind}.gaps[i]) + length(x))")


def _run(kind: str) -> str:
    """The matches of one run."""
    return f"filter(sequence(run * {RUN}, run * {RUN} + {RUN - 1}), i -> i < size({kind}_lengths))"


def _run_starts(kind: str) -> str:
    """Where every run of RUN matches begins: a text's matches are added up in runs, so that no sum is long."""
    return f"""
        aggregate(sequence(0, int((size({kind}_lengths) - 1) div {RUN})), array(0), (starts, run) -> array_append(
            starts, element_at(starts, -1) + aggregate({_run(kind)}, 0, (sum, i) -> sum + {kind}_lengths[i])))
    """


def _spans(kind: str, *more: str) -> Column:
    """Spans of the matches that pass the kind's check, with further columns.

    The runs are walked through, not looked up by match: Spark would add them up again each time.
    """
    number = list(KINDS).index(kind)
    fields = "".join(f", {x}" for x in more)
    return F.expr(f"""
        transform(filter(coalesce(flatten(transform({_run_starts(kind)}, (start, run) -> transform({_run(kind)}, i -> named_struct(
            'end', start + aggregate(sequence(run * {RUN}, i), 0, (sum, k) -> sum + {kind}_lengths[k]),
            'text', {kind}.found[i], 'before', right({kind}.gaps[i], 32), 'after', left({kind}.gaps[i + 1], 1)
        )))), array()), m -> {CHECKS[kind]}),
        m -> named_struct('start', m.end - length(m.text), 'kind', {number}, 'end', m.end{fields}))
    """)


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, ``sure`` spans and ``tokens`` with their votes and features, for every row."""
    marks = [f"'{name}', cast({test} as int)" for name, test in (LABELERS | FEATURES).items()]
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    matched = (
        docs.select("doc_id", text).select("doc_id", *map(_matches, KINDS))
        .withColumns({f"{kind}_lengths": _lengths(kind) for kind in KINDS})
    )
    sure = F.array_sort(F.concat(*(_spans(kind) for kind in KINDS if kind != "secret")))
    return matched.select("doc_id", sure.alias("sure"), _spans("secret", *marks).alias("tokens"))


def estimate_reliability(votes: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """Probability of a secret for each distinct set of votes, from (votes, count) alone.

    Expectation-maximisation for labelers that err independently. It starts from the share of
    votes in favour, which also decides which of the two classes is meant.
    """
    likely = [(sum(v) + 0.5) / (len(v) + 1) for v, _ in votes]
    total = sum(n for _, n in votes)
    for _ in range(rounds if total else 0):
        secret = sum(p * n for p, (_, n) in zip(likely, votes, strict=True))
        prior = (secret + 1) / (total + 2)
        yes = [(sum(p * n * v[k] for p, (v, n) in zip(likely, votes, strict=True)) + 1) / (secret + 2) for k in range(len(votes[0][0]))]
        no = [(sum((1 - p) * n * v[k] for p, (v, n) in zip(likely, votes, strict=True)) + 1) / (total - secret + 2) for k in range(len(votes[0][0]))]
        odds = [
            log(prior / (1 - prior)) + sum(log(a / b) if x else log((1 - a) / (1 - b)) for x, a, b in zip(v, yes, no, strict=True))
            for v, _ in votes
        ]
        likely = [1 / (1 + exp(-max(-30.0, min(30.0, x)))) for x in odds]
    return likely


def train_classifier(rows: list[tuple[tuple[int, ...], float, int]], width: int, rounds: int = 500) -> list[float]:
    """Logistic weights, the constant first, from (features, probability, count)."""
    weights, total = [0.0] * (width + 1), sum(n for *_, n in rows)
    for _ in range(rounds if total else 0):
        slope = [0.001 * w for w in weights]
        for x, p, n in rows:
            miss = n / total * (1 / (1 + exp(-sum(w * v for w, v in zip(weights, (1, *x), strict=True)))) - p)
            slope = [s + miss * v for s, v in zip(slope, (1, *x), strict=True)]
        weights = [w - 2 / (1 + width) * 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_private(docs: DataFrame) -> DataFrame:
    """doc_id, ``sure`` and ``spans`` (start, kind, end) for every row of ``docs``.

    ``sure`` holds the spans of fixed form, ``spans`` these and the secrets found by the trained
    classifier, by start. Positions count code points, ends are exclusive. ``kind`` is a place in
    KINDS. Null and empty texts have no spans; repeated rows are all returned. Matches of one kind
    never overlap; those of different kinds may.
    """
    found = cut_lineage(find_candidates(docs))
    names = [*LABELERS, *FEATURES]
    counted = found.select(F.explode("tokens").alias("t")).groupBy(*(F.col(f"t.{n}").alias(n) for n in names)).count().collect()
    counted = sorted((tuple(r)[:-1], r["count"]) for r in counted)
    votes: dict[tuple[int, ...], int] = {}
    for marks, n in counted:
        votes[marks[:len(LABELERS)]] = votes.get(marks[:len(LABELERS)], 0) + n
    likely = dict(zip(votes, estimate_reliability(list(votes.items())), strict=True))
    weights = train_classifier([(marks, likely[marks[:len(LABELERS)]], n) for marks, n in counted], len(names))
    margin = " + ".join([f"{weights[0]!r}D", *(f"{w!r}D * t.{n}" for w, n in zip(weights[1:], names, strict=True))])
    secrets = F.expr(f"transform(filter(tokens, t -> {margin} >= 0), t -> named_struct('start', t.start, 'kind', t.kind, 'end', t.end))")
    return found.select("doc_id", "sure", F.array_sort(F.concat("sure", secrets)).alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({kinds})[s.kind], s.start, s.end)), ',')")


def find_private_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    found = find_private(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [
        F.expr(f"cast(size(filter(sure, s -> s.kind = {k})) as long)").alias(f"n_{name}")
        for k, name in enumerate(KINDS) if name != "secret"
    ]
    return found.select("doc_id", *counts, F.sha2(span_text("sure"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
