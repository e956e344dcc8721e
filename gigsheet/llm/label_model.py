"""Learns, without labels, how far to trust rules that vote good or bad or abstain.

Each rule has its own chances of the three votes on good and on bad documents, and rules are taken
to vote independently given the truth (Dawid and Skene, 1979). Expectation-maximisation needs only
the number of documents with each pattern of votes, of which ``n`` rules allow at most ``3 ** n``.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import exp, get, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# What is believed before any document is seen: a rule seldom condemns good text, and notices only
# some kinds of bad text. The belief counts as this many documents plus a share of the corpus. It
# keeps the two classes from swapping, and a corpus without bad text from being split in two.
_PRIOR_IF_GOOD = {GOOD: 0.9, ABSTAIN: 0.09, BAD: 0.01}
_PRIOR_IF_BAD = {GOOD: 0.5, ABSTAIN: 0.15, BAD: 0.35}
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_DOCUMENTS, _PRIOR_CORPUS_SHARE = 20, 0.01

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 10_000

VotePattern = tuple[int, ...]


class LabelModel(NamedTuple):
    """The share of good documents, and each rule's chances of each vote on good and bad ones."""

    good_share: float
    if_good: list[dict[int, float]]
    if_bad: list[dict[int, float]]

    def weight(self, rule: int, vote: int) -> float:
        """What a vote adds to the log odds that a document is good."""
        return math.log(self.if_good[rule][vote] / self.if_bad[rule][vote])

    def base_odds(self) -> float:
        """The log odds before any vote."""
        return math.log(self.good_share / (1 - self.good_share))

    def accuracy(self, rule: int) -> float:
        """How often the rule is right when it does not abstain."""
        good = self.if_good[rule]
        bad = self.if_bad[rule]
        share = self.good_share
        right = share * good[GOOD] + (1 - share) * bad[BAD]
        return right / (right + share * good[BAD] + (1 - share) * bad[GOOD])

    def chance_good(self, pattern: VotePattern) -> float:
        """The posterior probability that a document with these votes is good."""
        odds = self.base_odds() + sum(self.weight(*vote) for vote in enumerate(pattern))
        return 1 / (1 + math.exp(-odds))

    def posterior(self, votes: Sequence[Column]) -> Column:
        """:meth:`chance_good` as an expression."""
        odds = lit(self.base_odds())
        for rule, vote in enumerate(votes):
            odds += get(
                lit([self.weight(rule, v) for v in (BAD, ABSTAIN, GOOD)]), vote - BAD
            )
        return 1 / (1 + exp(-odds))


def _estimate_vote_probabilities(
    weights: Mapping[VotePattern, float],
    n_rules: int,
    prior: Mapping[int, float],
    strength: float,
) -> list[dict[int, float]]:
    tallies = [
        {vote: strength * chance for vote, chance in prior.items()}
        for _ in range(n_rules)
    ]
    for pattern, weight in weights.items():
        for tally, vote in zip(tallies, pattern):
            tally[vote] += weight
    total = strength + sum(weights.values())
    return [
        {vote: weight / total for vote, weight in tally.items()} for tally in tallies
    ]


def fit_label_model(counts: Mapping[VotePattern, int], n_rules: int) -> LabelModel:
    """Run expectation-maximisation until no pattern's posterior moves any more."""
    counts = dict(sorted(counts.items()))
    total = sum(counts.values())
    strength = _PRIOR_DOCUMENTS + _PRIOR_CORPUS_SHARE * total
    model = LabelModel(
        _PRIOR_GOOD_FRACTION, [_PRIOR_IF_GOOD] * n_rules, [_PRIOR_IF_BAD] * n_rules
    )
    chances = {pattern: model.chance_good(pattern) for pattern in counts}
    for _ in range(_MAX_ITERATIONS):
        good = {pattern: n * chances[pattern] for pattern, n in counts.items()}
        bad = {pattern: n - good[pattern] for pattern, n in counts.items()}
        model = LabelModel(
            (sum(good.values()) + strength * _PRIOR_GOOD_FRACTION) / (total + strength),
            _estimate_vote_probabilities(good, n_rules, _PRIOR_IF_GOOD, strength),
            _estimate_vote_probabilities(bad, n_rules, _PRIOR_IF_BAD, strength),
        )
        before, chances = chances, {
            pattern: model.chance_good(pattern) for pattern in counts
        }
        if all(
            abs(chances[pattern] - before[pattern]) < _TOLERANCE for pattern in counts
        ):
            return model
    raise RuntimeError(f"the label model did not settle in {_MAX_ITERATIONS} steps")
