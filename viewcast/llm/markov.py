"""Two character-level Markov chains that distinguish random strings from ordinary identifiers."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    instr,
    lit,
    split,
    transform,
)

from viewcast.llm.expressions import let

# State 0 represents the start of a string and any character outside the alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(ALPHABET) + 1
# Weight of the uniform distribution mixed into each chain to limit one rare character's influence.
_SMOOTHING_WEIGHT = 0.02


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios per character transition: ln P(random) - ln P(ordinary)."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit both chains from the string column ``value`` and the boolean label ``is_random``.

        Only transition counts are collected, at most two per pair of states. Rows with a null in
        either column are ignored, and a class without samples gets a uniform chain.
        """
        transition_counts = (
            samples.dropna(subset=["value", "is_random"])
            .select(
                "is_random", explode(_transition_indices(col("value"))).alias("step")
            )
            .groupBy("is_random", "step")
            .count()
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in transition_counts.collect():
            counts[is_random][transition] = count
        probabilities = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(math.log(p_random / p_ordinary), 3)
                for p_random, p_ordinary in probabilities
            )
        )

    def log_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string, positive if it is more likely random."""
        # Encode the table as a single string literal, which Spark parses once during planning.
        table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _transition_indices(value),
            lit(0.0),
            lambda acc, transition: acc + table[transition],
        )


def _transition_indices(value: Column) -> Column:
    characters = array_remove(split(value, ""), "")
    states = transform(characters, lambda character: instr(lit(ALPHABET), character))
    return let(
        states,
        lambda bound_states: transform(
            bound_states,
            lambda state, i: coalesce(get(bound_states, i - 1), lit(0)) * _N_STATES
            + state,
        ),
    )


def _transition_probabilities(counts: Counter[int]) -> list[float]:
    probabilities = []
    for state in range(_N_STATES):
        row = [
            counts[state * _N_STATES + next_state] + 0.5
            for next_state in range(_N_STATES)
        ]
        total = sum(row)
        probabilities += [
            (1 - _SMOOTHING_WEIGHT) * n / total + _SMOOTHING_WEIGHT / _N_STATES
            for n in row
        ]
    return probabilities
