"""Personal data in texts: candidate spans, voting labelers, a span classifier.

Exact patterns give the base spans (e-mail and IP addresses, card and phone
numbers), which always count. Matches that fail a pattern's check, and long
tokens that may be credentials, are further candidates. Three labelers vote on
every candidate: one by its shape, one by listed words before it, one by the
punctuation around it. Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is. Its posteriors train a
logistic classifier on features of the spans, which decides on the further
candidates.

Everything is DataFrame code. Learning works on one row with the counts of
the patterns of votes and features, at most 2 ** 8 for each kind.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers match the same text as greedy ones here, in linear
# time and without recursion. A span starts at the start of a run of its
# characters, or where the previous match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+-]{20,}+",
}
# Words that announce personal data or credentials.
ANNOUNCING_WORDS = {
    "email": ("email", "e-mail", "mail", "contact"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "iban", "account"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "contact"),
    "secret": ("token", "secret", "password", "passwd", "key", "apikey", "bearer", "credential"),
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPAN = "struct<start:bigint,end:bigint,value:string,before:string,after:string>"
_CONTEXT = 40
_BLOCK = 256
_CHUNK = 4096


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(kind == "email")


def _let(value: Column, use) -> Column:
    """Use a value several times but compute it once."""
    return F.transform(F.array(value), use)[0]


def _in_order(items: Column, kind: str, step, finish) -> Column:
    """Walk through an array with a state of the position reached (`at`) and the
    results so far (`new`, an array of `kind`). As adding to an array copies it,
    results are gathered in blocks, so long arrays take linear time."""
    def walk(items: Column) -> Column:
        def block(state: Column, first: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("new"))
            return F.aggregate(F.slice(items, first, F.lit(_BLOCK)), start, step, lambda end: F.struct(
                end["at"].alias("at"), F.concat(state["new"], F.array(end["new"])).alias("new")))

        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{kind}>>").alias("new"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK))
        return F.aggregate(firsts, start, block, lambda end: finish(end["at"], F.flatten(end["new"])))

    return _let(items, walk)


def _matches(text: Column, pieces: Column, pattern: str) -> Column:
    """All matches with their positions in code points (end exclusive) and the
    text around them; `pieces` is the text between them."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["pieces"])
        return F.struct((start + F.length(pair["values"])).alias("at"), F.concat(state["new"], F.array(start)).alias("new"))

    def span(x: Column) -> Column:
        return F.struct(x["starts"].alias("start"), (x["starts"] + F.length(x["values"])).alias("end"), x["values"].alias("value"),
                        F.substring(x["pieces"], -_CONTEXT, _CONTEXT).alias("before"), F.substring(x["next"], 1, 1).alias("after"))

    before = F.slice(pieces, 1, F.size(pieces) - 1)
    starts = _in_order(F.arrays_zip(before.alias("pieces"), values.alias("values")), "bigint", step, lambda at, starts: starts)
    spans = F.transform(F.arrays_zip(starts.alias("starts"), values.alias("values"), before.alias("pieces"),
                                     F.slice(pieces, 2, F.size(pieces)).alias("next")), span)
    return F.when(F.size(pieces) > 1, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _describe(kind: str, order: int, span: Column) -> Column:
    """A candidate with its check, the labelers' votes and its features."""
    value, before, after = span["value"], F.lower(span["before"]), span["after"]
    valid = _is_valid(kind, value)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    shape = mixed & value.rlike("^(?:[0-9a-f]{24,}+$|[0-9A-F]{24,}+$|[^0-9]*+[0-9][^A-Za-z]*+[A-Za-z][^0-9]*+[0-9])") if kind == "secret" else valid
    words = before.rlike(r"(?<![a-z])(?:" + "|".join(ANNOUNCING_WORDS[kind]) + r")s?(?![a-z])")
    assigned = before.rlike(r"[:=][\x20]*[\"'(<]?$")
    votes = [shape, words, assigned]
    features = [F.lit(True), F.lit(kind == "secret"), shape, words, assigned | after.isin("\"", "'", ">")]
    as_numbers = [F.array(*[x.cast("double") for x in xs]) for xs in (votes, features)]
    return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind).alias("kind"),
                    valid.alias("valid"), as_numbers[0].alias("votes"), as_numbers[1].alias("features"))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add `candidates`: all candidate spans of each whole text, by start and
    then kind. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    pieces = {f"_pieces_{kind}": F.split(text, pattern, -1) for kind, pattern in PATTERNS.items()}
    found = {f"_found_{kind}": _matches(text, F.col(f"_pieces_{kind}"), pattern) for kind, pattern in PATTERNS.items()}
    described = [F.transform(f"_found_{kind}", partial(_describe, kind, order))
                 for order, kind in enumerate(PATTERNS)]
    return (docs.withColumns(pieces).withColumns(found).drop(*pieces)
            .withColumn("candidates", F.array_sort(F.concat(*described))).drop(*found))


def learn_classifier(found: DataFrame, em_rounds: int = 25, steps: int = 150, rate: float = 2.0) -> list[float] | None:
    """Weights of the span classifier, from the candidates of all documents;
    None if there are no candidates."""
    patterns = (found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.sort_array(F.collect_list(F.struct("votes", "features", F.col("n").cast("double").alias("n")))).alias("patterns")))
    labelers = range(3)

    def add_up(items: Column | str, width: int, values) -> Column:
        zeros = F.array(*[F.lit(0.0)] * width)
        return F.aggregate(items, zeros, lambda sums, x: F.zip_with(sums, values(x), lambda a, b: a + b))

    # The state of expectation-maximisation: how often a span is personal
    # data, then how often each labeler says so of true and of false ones.
    def posterior(state: Column, votes: Column) -> Column:
        def likelihood(first: int) -> Column:
            return reduce(lambda a, b: a * b, [
                F.when(votes[i] > 0, state[first + i]).otherwise(1 - state[first + i]) for i in labelers])

        true = state[0] * likelihood(1)
        return _let(true, lambda true: true / (true + (1 - state[0]) * likelihood(4)))

    def em_round(state: Column, _: Column) -> Column:
        sums = add_up("patterns", 8, lambda x: _let(x["n"] * posterior(state, x["votes"]), lambda true: F.array(
            x["n"], true, *[true * x["votes"][i] for i in labelers], *[(x["n"] - true) * x["votes"][i] for i in labelers])))
        # One imagined vote each way keeps all rates inside 0 and 1.
        return _let(sums, lambda s: F.array(
            (s[1] + 1) / (s[0] + 2), *[(s[2 + i] + 1) / (s[1] + 2) for i in labelers],
            *[(s[5 + i] + 1) / (s[0] - s[1] + 2) for i in labelers]))

    start = F.array(*[F.lit(x) for x in (0.5, 0.7, 0.7, 0.7, 0.2, 0.2, 0.2)])
    reliability = F.aggregate(F.sequence(F.lit(1), F.lit(em_rounds)), start, em_round)
    labels = _let(reliability, lambda state: F.transform("patterns", lambda x: posterior(state, x["votes"])))

    def gradient_step(weights: Column, _: Column) -> Column:
        slope = add_up(F.arrays_zip("patterns", "labels"), 5, lambda x: _let(
            x["patterns"]["n"] * (x["labels"] - probability(weights, x["patterns"]["features"])),
            lambda error: F.transform(x["patterns"]["features"], lambda f: f * error)))
        return F.zip_with(weights, slope, lambda w, g: w + rate * g / F.col("n"))

    zeros = F.array(*[F.lit(0.0)] * 5)
    # One row with a bounded count of patterns.
    row = (patterns.where(F.size("patterns") > 0)
           .withColumns({"labels": labels, "n": F.aggregate("patterns", F.lit(0.0), lambda n, x: n + x["n"])})
           .select(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), zeros, gradient_step)).first())
    return row[0] if row else None


def probability(weights: Column, features: Column) -> Column:
    """The classifier's probability that a span is personal data."""
    score = F.aggregate(F.zip_with(weights, features, lambda w, x: w * x), F.lit(0.0), lambda a, b: a + b)
    return 1 / (1 + F.exp(-score))


def with_spans(found: DataFrame, weights: list[float] | None, least: float = 0.5) -> DataFrame:
    """Replace `candidates` by `spans`: the base spans and those candidates
    that the classifier accepts."""
    model = None if weights is None else F.array(*[F.lit(float(w)) for w in weights])

    def accepted(span: Column) -> Column:
        return span["valid"] if model is None else span["valid"] | (probability(model, span["features"]) >= least)

    kept = F.transform(F.filter("candidates", accepted), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["valid"].alias("base")))
    return found.withColumn("spans", kept).drop("candidates")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span in the texts by its kind in angle brackets, and
    renew n_chars if there is such a column. Overlapping spans are replaced
    as one, under the kind that starts first."""
    found = with_candidates(docs)
    marked = with_spans(found, learn_classifier(found))

    def mask(chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _CHUNK)
            near = F.slice(chunks, (first + 1).cast("int"), (F.floor(end / _CHUNK) - first + 1).cast("int"))
            return F.substring(F.array_join(near, ""), (start - first * _CHUNK + 1).cast("int"), (end - start).cast("int"))

        def step(state: Column, span: Column) -> Column:
            new = F.array(between(state["at"], span["start"]), F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                            F.when(span["start"] >= state["at"], F.concat(state["new"], new)).otherwise(state["new"]).alias("new"))

        return _in_order(F.col("spans"), "string", step, lambda at, parts: F.concat(
            F.array_join(parts, ""), F.substring(F.col("text"), (at + 1).cast("int"), F.length("text"))))

    # Finding a position in a long text takes as long as reading up to it, so it is cut into chunks first.
    masked = _let(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0)), mask)
    result = marked.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).drop("spans")
    return result.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else result
