"""Document quality by weak supervision: rules vote or abstain, and their estimated accuracies weigh the votes.

Each rule knows one sign of bad text, or of good text: where it sees the sign it
votes "bad" (-1) or "good" (1), elsewhere it abstains (0). Texts are counted by
their pattern of votes - at most 2 ** len(RULES) patterns, whatever the corpus
holds - and expectation-maximisation over that small table estimates the share
of good texts and how often each rule is right on good and on bad ones. A text's
posterior probability of being good decides, instead of all rules having to
pass: signs of prose can outweigh a single bad sign. All work on texts is done with built-in column
functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule name: (its vote, the sign on which it votes).
RULES = {
    "symbols": (-1, "n_symbols > 0.05 * word_chars"),
    "shouting": (-1, "n_upper > 0.5 * word_chars"),
    "exclamations": (-1, "n_exclamations > 0.3 * n_words"),
    "repeated_lines": (-1, "n_dup_lines > 0.3 * n_lines"),
    "repeated_words": (-1, "n_repeat_words > 0.3 * n_words"),
    "word_length": (-1, "word_chars not between 2.5 * n_words and 12 * n_words"),
    "function_words": (1, "n_function_words >= 0.1 * n_words"),
    "sentence_ends": (1, "n_stops between n_words / 40 and n_words / 3"),
    "full_lines": (1, "word_chars >= 30 * n_lines"),
}

# The commonest function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = (
    "the of and to in a is that for it with as was on be by this are or not "
    "le la les de des et un une que en dans est pour qui sur au du pas "
    "der die das und den von zu mit ist ein eine im dem nicht auf als "
    "el los las y del se por con para su al lo como "
    "il di che per non si della sono gli o os e da do em um uma não het een van op te dat zijn"
)

_SPACE = r"[\\x20\\x09-\\x0D]+"

# Three-word windows, sorted by their words' hash so that equal windows stand side by side. A window
# found twice or more covers three words; windows that overlap share theirs.
_WINDOWS = "transform(sequence(0, size(__words) - 3), i -> struct(xxhash64(__words[i], __words[i+1], __words[i+2]) as h, i as at))"
_TWICE = "filter(s, (x, i) -> x.h <=> get(s, i - 1).h or x.h <=> get(s, i + 1).h)"
_REPEATED = f"""
aggregate(
  sort_array(transform(array(sort_array({_WINDOWS})), s -> transform({_TWICE}, x -> x.at))[0]),
  struct(0L as n, 0 as covered),
  (acc, at) -> struct(acc.n + at + 3 - greatest(at, acc.covered) as n, at + 3 as covered),
  acc -> acc.n)
"""


def text_measures(docs: DataFrame, text: str, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` with counts over each whole text; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_upper``, ``n_exclamations``, ``n_stops`` (``.?``), ``n_function_words``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier line) and ``n_repeat_words`` (words inside a three-word
    window that the text holds twice or more).
    """
    value = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(*keep, value.alias("__text"))
    names = base.columns[:-1]
    common = ", ".join(f"'{word}'" for word in FUNCTION_WORDS.split())
    gone = lambda chars: F.length("__text") - F.length(F.translate("__text", chars, ""))
    split = base.select(
        *names,
        F.expr(f"filter(split(__text, '{_SPACE}'), w -> w != '')").alias("__words"),
        F.expr("filter(split(__text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')").alias("__lines"),
        gone("#*$%&|<>").cast("long").alias("n_symbols"),
        gone("!").cast("long").alias("n_exclamations"),
        gone(".?").cast("long").alias("n_stops"),
        F.expr("length(__text) - length(regexp_replace(__text, '\\\\p{Lu}+', ''))").cast("long").alias("n_upper"),
        F.length(F.translate("__text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
    )
    return split.select(
        *names,
        F.size("__words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_upper",
        "n_exclamations",
        "n_stops",
        F.expr(f"size(filter(__words, w -> lower(w) in ({common})))").cast("long").alias("n_function_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("__words") < 4, F.lit(0)).otherwise(F.expr(_REPEATED)).cast("long").alias("n_repeat_words"),
    )


def votes(measured: DataFrame) -> DataFrame:
    """``measured`` with ``votes``, one for each rule; on a text without words all abstain."""
    cast = [F.when(F.expr(f"n_words > 0 and ({sign})"), vote).otherwise(0) for vote, sign in RULES.values()]
    return measured.withColumn("votes", F.array(*cast))


@dataclass
class VoteModel:
    """``share`` of good texts; of each rule, how often it casts -1, 0 and 1 on ``good`` and on ``bad`` texts."""

    share: float
    good: list[dict[int, float]]
    bad: list[dict[int, float]]

    def weights(self, rule: int) -> dict[int, float]:
        """What each vote of a rule adds to the log-odds of a text being good."""
        return {vote: math.log(self.good[rule][vote] / self.bad[rule][vote]) for vote in (-1, 0, 1)}

    def p_good(self, pattern: tuple[int, ...]) -> float:
        odds = math.log(self.share / (1 - self.share)) + sum(self.weights(i)[vote] for i, vote in enumerate(pattern))
        return 1 / (1 + math.exp(-odds))

    def accuracies(self) -> list[float]:
        """The share of each rule's votes that are right."""
        right = [self.share * g[1] + (1 - self.share) * b[-1] for g, b in zip(self.good, self.bad)]
        wrong = [self.share * g[-1] + (1 - self.share) * b[1] for g, b in zip(self.good, self.bad)]
        return [r / (r + w) for r, w in zip(right, wrong)]


def fit(patterns: dict[tuple[int, ...], int], false_alarms: float = 0.01, steps: int = 100) -> VoteModel:
    """Expectation-maximisation over the number of texts with each vote pattern.

    It starts from half the texts being good and rules that are right four times in
    five. Ten texts with such votes are added to either class at each step, so that
    a rule that hardly ever votes keeps about that accuracy. No rule casts -1 on more
    than the share ``false_alarms`` of good texts: this is what makes "bad" mean bad,
    however common a kind of bad text is. Texts on which all rules abstain teach nothing.
    """
    patterns = {p: n for p, n in patterns.items() if any(p)}
    rules = range(len(next(iter(patterns), ())))
    prior = {True: {-1: 1, 0: 5, 1: 4}, False: {-1: 4, 0: 5, 1: 1}}
    rate = lambda is_good: [{vote: n / 10 for vote, n in prior[is_good].items()} for _ in rules]
    model = VoteModel(0.5, rate(True), rate(False))
    for _ in range(steps):
        part = {p: model.p_good(p) for p in patterns}
        found = {}
        for is_good in (True, False):
            texts = {p: n * (part[p] if is_good else 1 - part[p]) for p, n in patterns.items()}
            total = sum(texts.values()) + 10
            cast = [{v: prior[is_good][v] + sum(n for p, n in texts.items() if p[i] == v) for v in (-1, 0, 1)} for i in rules]
            found[is_good] = total, [{v: n / total for v, n in votes.items()} for votes in cast]
        for votes in found[True][1]:
            spare = (1 - min(votes[-1], false_alarms)) / (1 - votes[-1])
            votes.update({-1: min(votes[-1], false_alarms), 0: votes[0] * spare, 1: votes[1] * spare})
        share = found[True][0] / (found[True][0] + found[False][0])
        model = VoteModel(share, found[True][1], found[False][1])
    return model


def judge(voted: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``voted`` with ``p_good`` and ``is_good`` (at least ``threshold``), by accuracies estimated on all its rows.

    ``voted`` is read twice: hand over a stored table when its votes are costly.
    A text on which all rules abstain has ``p_good`` 0.5.
    """
    model = fit({tuple(row["votes"]): row["count"] for row in voted.groupBy("votes").count().collect()})
    log_odds = F.lit(math.log(model.share / (1 - model.share)))
    for i in range(len(model.good)):
        weight = model.weights(i)
        vote = F.col("votes")[i]
        log_odds += F.when(vote > 0, weight[1]).when(vote < 0, weight[-1]).otherwise(weight[0])
    silent = F.forall("votes", lambda vote: vote == 0)
    judged = voted.withColumn("p_good", F.when(silent, 0.5).otherwise(1 / (1 + F.exp(-log_odds))))
    return judged.withColumn("is_good", F.col("p_good") >= threshold)
