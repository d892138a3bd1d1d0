"""Score document quality by weak supervision: rules vote, no rule has a veto, and no labelled data is needed.

Each rule labels a document good or bad, or abstains. Expectation-maximisation uses the agreement between rules to
estimate each rule's vote distribution on good and on bad documents (Dawid and Skene, 1979), and Bayes' rule then turns
a document's votes into the probability that it is good. Metrics, votes and scores use only built-in SQL functions,
and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import WHITESPACE_CHARS, WORD_PATTERN, sanitize_text
from creditloom.llm.expressions import let, index_range
from creditloom.workspace import stored

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with as was be "
    "der die und den von zu das mit sich des auf ist "
    "de la le et les en un du une que est pour "
    "el y los del se las por con no"
).split()

# Votes are counted per combination, and there are at most 3 ** MAX_RULES combinations.
MAX_RULES = 12
# Pseudo-counts of bad, abstain and good votes (columns) on bad and good documents (rows). They encode the prior that
# rules are mostly right, which only matters when the corpus is too small for a reliable estimate.
_PRIOR_VOTE_COUNTS = np.array([[1.0, 0.5, 1.5], [0.05, 0.45, 2.5]])
_TOLERANCE = 1e-9
_WINDOW_WORDS = 3
_START_BITS = 32


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates on the columns of :func:`with_text_metrics`. The rule abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 for abstain."""
        return (
            F.when(F.expr(self.bad_if), -1).when(F.expr(self.good_if), 1).otherwise(0)
        )


LABELING_RULES = (
    LabelingRule("length", "n_words < 20", "n_words >= 50"),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "n_words > 0 AND word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
    ),
    LabelingRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "capitals", "n_capitals > 0.3 * n_letters", "n_capitals < 0.1 * n_letters"
    ),
    LabelingRule(
        "function_words",
        "n_words >= 50 AND n_function_words < 0.05 * n_words",
        "n_function_words > 0.1 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.35 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    LabelingRule(
        "variety",
        "n_distinct_words < least(0.3 * n_words, 1000)",
        "n_distinct_words > least(0.45 * n_words, 1500)",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Class priors (``shares`` of bad and good documents) and vote likelihoods (``chances[rule, is_good, vote + 1]``)."""

    rules: Sequence[LabelingRule]
    shares: np.ndarray
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return {
            rule.name: accuracy
            for rule, accuracy in zip(
                self.rules, (correct / (correct + incorrect)).tolist()
            )
        }

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its text metrics."""
        log_odds = F.lit(float(np.log(self.shares[1] / self.shares[0])))
        for rule, log_likelihood_ratios in zip(
            self.rules, np.log(self.chances[:, 1] / self.chances[:, 0])
        ):
            log_odds += F.lit(log_likelihood_ratios.tolist())[rule.vote() + 1]
        return 1 / (1 + F.exp(-log_odds))


def judge_by_rules(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, per-rule ``votes``, ``p_good`` and ``kept`` flag.

    A null text has no words, and a text without words is never kept. Duplicate rows each count towards the fit and
    get the same result, and ids may be null. The texts are read once.
    """
    metrics = stored(
        with_text_metrics(docs.select("doc_id", "text")).drop("text"),
        "quality-measures",
    )
    votes = F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    scored = metrics.withColumns(
        {"votes": votes, "p_good": fit_vote_model(metrics, rules).probability()}
    )
    return scored.withColumn(
        "kept", (F.col("p_good") >= min_probability) & (F.col("n_words") > 0)
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the text metrics used by the labeling rules.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        F.struct("*").alias("row"),
        sanitize_text().alias("text"),
        F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(sanitize_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    # Keep the sort in its own column so that it runs as generated code on unboxed numbers.
    tokenized = tokenized.withColumn(
        "hashes", F.transform(words, lambda word: F.xxhash64(word))
    )
    tokenized = tokenized.withColumn(
        "windows", F.sort_array(_packed_window_hashes(F.col("hashes")))
    )
    word_chars = F.length(F.array_join(words, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
        "n_lines": F.size(lines),
        "n_letters": word_chars
        - F.regexp_count(text, F.lit(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_function_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
    }
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in counts
    )
    return tokenized.select(
        *passthrough_columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def fit_vote_model(
    metrics: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> VoteModel:
    """Fit the vote model on all documents by EM, using a single aggregation to count each combination of votes."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    combinations = sorted(
        metrics.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([votes for votes, _ in combinations], int).reshape(-1, len(rules))
    counts = np.array([count for _, count in combinations], float)
    one_hot_votes = np.eye(3)[votes + 1]

    # Initialize with the strict assumption that a single bad vote makes a document bad.
    p_good = (votes >= 0).all(axis=1).astype(float)
    delta = np.inf
    while delta > _TOLERANCE:
        class_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
        class_priors = (class_counts.sum(axis=0) + 1) / (counts.sum() + 2)
        vote_counts = (
            np.einsum("pc,prv->rcv", class_counts, one_hot_votes) + _PRIOR_VOTE_COUNTS
        )
        vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)

        joint = class_priors * np.exp(
            np.einsum("prv,rcv->pc", one_hot_votes, np.log(vote_probs))
        )
        posterior = joint[:, 1] / joint.sum(axis=1)
        p_good, delta = posterior, np.abs(posterior - p_good).max(initial=0)
    return VoteModel(rules, class_priors, vote_probs)


def _packed_window_hashes(hashes: Column) -> Column:
    """Pack each sliding window of words into a long, with its hash in the high bits and its start in the low bits."""

    def pack_window(start: Column) -> Column:
        shifted_hashes = (
            F.shiftright(hashes[start + offset], 11 * offset)
            for offset in range(1, _WINDOW_WORDS)
        )
        window_hash = F.coalesce(
            reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes, hashes[start]),
            F.lit(0),
        )
        return F.shiftleft(window_hash, _START_BITS).bitwiseOR(start)

    return F.transform(index_range(F.size(hashes) - _WINDOW_WORDS + 1), pack_window)


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by a repeated window, given the sorted output of :func:`_packed_window_hashes`.

    Sorting makes equal windows adjacent. Numbers sort many times faster than strings, so only windows with a
    duplicate hash are sorted by their text.
    """

    def shares_hash_with_next(index: Column) -> Column:
        return (
            F.shiftright(windows[index].bitwiseXOR(windows[index + 1]), _START_BITS)
            == 0
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def select_duplicates(sorted_phrases: Column) -> Column:
        return F.filter(
            sorted_phrases,
            lambda phrase, i: phrase["text"].isin(
                [F.get(sorted_phrases, i + offset)["text"] for offset in (-1, 1)]
            ),
        )

    match_indices = F.filter(index_range(F.size(windows) - 1), shares_hash_with_next)
    candidates = F.array_distinct(
        F.flatten(
            F.transform(match_indices, lambda i: F.array(windows[i], windows[i + 1]))
        )
    )
    starts = let(
        F.sort_array(F.transform(candidates, unpack_window)), select_duplicates
    )["start"]
    covered_positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
