"""Keep documents by weak supervision: rules vote or abstain, and their accuracies are learned.

No rule decides alone.  Expectation-maximisation over the counts of all vote
patterns in the corpus estimates how often each rule votes either way on good
and on bad documents; a document stays when it is more likely good than bad.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

WHITE = " \t\n\x0b\x0c\r"
SENTENCE_END = r"\p{Ll}[.?!](?=\s|$)"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words in repeated windows

# Each rule: a measure, at most what it may be to vote good (None: never), and from where it votes bad.
RULES: dict[str, tuple[str, float | None, float]] = {
    "prose": ("n_words / (1 + n_sentences)", 40, 100),
    "symbols": ("n_symbols / n_words", None, 0.05),
    "capitals": ("n_upper / word_chars", None, 0.3),
    "exclamations": ("n_exclaim / n_words", None, 0.2),
    "repeated_words": ("n_repeat_words / n_words", None, 0.4),
    "word_length": ("abs(word_chars / n_words - 6)", None, 4),
}


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_bits: int = 64) -> DataFrame:
    """Counts of words, characters, symbols, lines and repeats of every whole text; null is empty.

    ``hash_bits`` of a window's hash bring equal windows together; their words decide.
    """
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("bigint")
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    counted = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .select("doc_id", F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "").alias("words"),
                       (F.length("text") - count(r"[ \t-\r]")).alias("word_chars"),
                       count(r"[#*$%&|<>]").alias("n_symbols"), count("[A-Z]").alias("n_upper"),
                       count("!").alias("n_exclaim"), count(SENTENCE_END).alias("n_sentences"), lines.alias("lines"))
               .withColumn("n_words", F.size("words").cast("bigint"))
               .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")))
    # A window's number holds the hash of its three words above its place, so that
    # sorting brings equal windows together; places take only the bits they need.
    bits = "cast(ceil(log2(n_words + 1)) as int)"
    mask = -1 if hash_bits == 64 else (1 << hash_bits) - 1
    windows = F.expr(f"""if(n_words < 3, array(), sort_array(transform(sequence(0, cast(n_words as int) - 3), i ->
        shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]) & {mask}L, {bits})
        | cast(i as bigint))))""")
    alike = F.expr("""transform(filter(windows, (w, i) ->
        (i > 0 and shiftright(w, bits) = shiftright(windows[i - 1], bits))
        or (i < n_words - 3 and shiftright(w, bits) = shiftright(windows[i + 1], bits))),
        w -> cast(w & (shiftleft(1L, bits) - 1) as int))""")
    # Only where different windows share a hash does a window look further than its neighbours.
    same = "words[p] = words[{0}] and words[p + 1] = words[{0} + 1] and words[p + 2] = words[{0} + 2]"
    repeated = F.expr(f"""sort_array(filter(alike, (p, i) ->
        (i > 0 and {same.format("alike[i - 1]")}) or (i < size(alike) - 1 and {same.format("alike[i + 1]")})
        or exists(alike, q -> q <> p and {same.format("q")})))""")
    covered = F.expr("""aggregate(repeated, named_struct('last', -3, 'n', 0L),
        (a, at) -> named_struct('last', at, 'n', a.n + least(3, at - a.last)), a -> a.n)""")
    return (counted.withColumn("bits", F.expr(bits)).withColumn("windows", windows)
                   .withColumn("alike", alike).withColumn("repeated", repeated).withColumn("n_repeat_words", covered)
                   .drop("words", "lines", "bits", "windows", "alike", "repeated"))


def vote(measure: str, good: float | None, bad: float) -> Column:
    value = F.expr(measure)
    against = F.when(value >= bad, -1)
    return (against if good is None else against.when(value <= good, 1)).otherwise(0)


def learn_weights(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a good document before any vote, and what each rule's vote adds.

    ``patterns`` counts documents by their votes.  At first a document is good
    unless votes against it prevail; a rule never counts against its own meaning.
    """
    total, n_rules = sum(patterns.values()), len(next(iter(patterns), ()))
    good = {p: 0.1 if sum(p) < 0 else 0.9 for p in patterns}
    prior, weights = 0.0, [dict.fromkeys((-1, 0, 1), 0.0) for _ in range(n_rules)]
    for _ in range(rounds):
        share = sum(n * good[p] for p, n in patterns.items()) / max(1, total)
        share = min(max(share, 0.01), 0.99)
        prior = math.log(share / (1 - share))
        for r in range(n_rules):
            seen = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for p, n in patterns.items():
                seen[p[r]][0] += n * good[p]
                seen[p[r]][1] += n * (1 - good[p])
            sums = [sum(s[k] for s in seen.values()) for k in (0, 1)]
            weights[r] = {v: math.log(s[0] / sums[0]) - math.log(s[1] / sums[1]) for v, s in seen.items()}
            weights[r][1], weights[r][-1] = max(0.0, weights[r][1]), min(0.0, weights[r][-1])
        odds = {p: prior + sum(w[v] for w, v in zip(weights, p, strict=True)) for p in patterns}
        good = {p: 1 / (1 + math.exp(-max(-50.0, min(50.0, o)))) for p, o in odds.items()}
    return prior, weights


def judge_documents(docs: DataFrame, *, least_words: int = LEAST_WORDS, most_repeated: int = MOST_REPEATED,
                    rules: dict[str, tuple[str, float | None, float]] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its counts, whether it fails the base limits, its
    probability of being good and whether it is kept.

    A document fails the base limits with fewer than ``least_words`` words or
    more than ``most_repeated`` per cent of them in repeated windows; so do null
    and empty texts.  Only documents within the limits take part in the voting.
    Rows that repeat are judged alike; other columns are ignored.
    """
    rules = rules or RULES
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    votes = F.when(~failed, F.array(*[vote(*r) for r in rules.values()]))
    judged = materialize(measures(docs, id_col, text_col).withColumn("base_failed", failed)
                         .withColumn("votes", votes), "rule-votes")
    # At most 3 to the power of the number of rules.
    patterns = judged.where("not base_failed").groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    prior, weights = learn_weights({tuple(r["votes"]): r["n"] for r in patterns})
    odds = F.lit(prior)
    for i, w in enumerate(weights):
        v = F.col("votes")[i]
        odds = odds + F.when(v == 1, w[1]).when(v == -1, w[-1]).otherwise(w[0])
    chance = F.when(F.col("base_failed"), 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return judged.withColumn("probability", chance).withColumn("kept", F.col("probability") >= 0.5)
