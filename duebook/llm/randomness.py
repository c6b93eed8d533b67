"""Statistical randomness tests for short strings, implemented as column expressions.

A token's encoding is the smallest standard alphabet containing all its characters. Each test's null
hypothesis is that the characters are drawn independently and uniformly from that alphabet (Knuth,
"The Art of Computer Programming", 3.3.2). Generated keys have p-values uniformly distributed
between 0 and 1, while words, paths and counters have p-values near 0.
"""

import re
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.llm.arrays import bind, split_characters, array_sum

# The alphabet of each encoding, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
TESTS = ("symbols", "classes", "runs", "serial")
# Tokens are processed in chunks of this many characters to limit memory use on embedded files.
CHUNK_CHARACTERS = 4096

_NUMBER_OR_WORDS = r"^(?:[^A-Za-z]+|[^a-z0-9]+|[A-Z]?[^A-Z0-9]+)$"
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
# Scale and coefficients of the normal tail approximation (Abramowitz and Stegun 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(token: Column) -> Column:
    """Infer the token's encoding. Return null for numbers and single-case or capitalised words."""
    candidates = [
        F.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name)
        for name, alphabet in ALPHABETS.items()
    ]
    return F.when(~token.rlike(_NUMBER_OR_WORDS), F.coalesce(*candidates))


def randomness_p_values(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values for ``TESTS``. The token must have at least 4 characters."""
    alphabet = _lookup_by_encoding(encoding, ALPHABETS)
    length = F.octet_length(token)
    token_stats = F.struct(
        alphabet.alias("alphabet"),
        length.cast("double").alias("n"),
        F.transform(
            split_characters(alphabet),
            lambda symbol: length - F.octet_length(F.replace(token, symbol)),
        ).alias("symbols"),
        F.array(
            *(F.regexp_count(token, F.lit(pattern)) for pattern in _CHARACTER_CLASSES)
        ).alias("classes"),
    )

    def run_tests(stats: Column) -> Column:
        p_values = (
            _symbol_uniformity_p_value(stats["symbols"], stats["n"]),
            _class_uniformity_p_value(stats["classes"], stats["n"], encoding),
            _runs_p_value(token, stats["classes"], stats["n"]),
            _serial_correlation_p_value(
                token, stats["alphabet"], stats["symbols"], stats["n"]
            ),
        )
        return F.struct(
            *(p_value.alias(name) for name, p_value in zip(TESTS, p_values))
        )

    return bind(token_stats, run_tests)


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values of all tests using Fisher's method."""

    def negative_log_sum(p_values: Column) -> Column:
        return -reduce(
            add, (F.log(F.greatest(p_values[test], F.lit(1e-30))) for test in TESTS)
        )

    statistic = bind(randomness_p_values(token, encoding), negative_log_sum)
    return bind(
        statistic,
        lambda x: F.least(F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6), F.lit(1.0)),
    )


def _symbol_uniformity_p_value(symbol_counts: Column, n: Column) -> Column:
    """Run Pearson's chi-squared test on the symbol counts.

    The statistic is linear in the number of equal pairs. Most cells are empty for a short token, so
    the degrees of freedom are fitted to the exact first three moments of that number.
    """
    prob = 1 / F.size(symbol_counts)
    pairs = n * (n - 1) / 2
    equal_pairs = array_sum(symbol_counts, lambda count: count * (count - 1) / 2)
    variance = pairs * prob * (1 - prob)
    scale = (1 - 2 * prob + 2 * (n - 2) * prob) / 4
    dof = variance / (2 * scale**2)
    return _chi_squared_tail(dof + (equal_pairs - pairs * prob) / scale, dof)


def _class_uniformity_p_value(
    class_counts: Column, n: Column, encoding: Column
) -> Column:
    """Run Pearson's chi-squared test on the counts of lowercase, uppercase and other characters."""
    class_probs = {
        name: [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in _CHARACTER_CLASSES
        ]
        for name, alphabet in ALPHABETS.items()
    }

    def chi_squared_term(observed: Column, prob: Column) -> Column:
        return F.when(prob > 0, (observed - n * prob) ** 2 / (n * prob)).otherwise(0.0)

    def compute_p_value(probs: Column) -> Column:
        statistic = array_sum(F.zip_with(class_counts, probs, chi_squared_term))
        return _chi_squared_tail(statistic, F.size(F.array_remove(probs, 0.0)) - 1)

    return bind(_lookup_by_encoding(encoding, class_probs), compute_p_value)


def _runs_p_value(token: Column, class_counts: Column, n: Column) -> Column:
    """Run the Wald-Wolfowitz runs test on the three character classes, given their counts."""
    runs = F.regexp_count(
        token, F.lit("|".join(f"{pattern}+" for pattern in _CHARACTER_CLASSES))
    )
    sum_cubes = array_sum(class_counts, lambda count: count**3)

    def compute_z_score(sum_sq: Column) -> Column:
        variance = (sum_sq * (sum_sq + n * (n + 1)) - 2 * n * sum_cubes - n**3) / (
            n**2 * (n - 1)
        )
        deviation = F.greatest(F.abs(runs - (n + 1 - sum_sq / n)) - 0.5, F.lit(0.0))
        return deviation / F.sqrt(F.greatest(variance, F.lit(1e-9)))

    return 2 * _normal_tail(
        bind(array_sum(class_counts, lambda count: count**2), compute_z_score)
    )


def _serial_correlation_p_value(
    token: Column, alphabet: Column, counts: Column, n: Column
) -> Column:
    """Test the circular lag-1 autocorrelation of the symbols' ranks in the alphabet."""

    def sum_adjacent_products(ranks: Column) -> Column:
        next_ranks = F.slice(ranks, 2, CHUNK_CHARACTERS)
        return array_sum(F.transform(next_ranks, lambda rank, i: rank * ranks[i]))

    def sum_lag_products(circular_token: Column) -> Column:
        def sum_chunk_products(start: Column) -> Column:
            chunk = F.substring(
                circular_token, start.cast("int"), CHUNK_CHARACTERS + 1
            ).cast("string")
            ranks = F.transform(
                split_characters(chunk), lambda symbol: F.instr(alphabet, symbol)
            )
            return bind(ranks, sum_adjacent_products)

        return array_sum(
            F.sequence(F.lit(1), n.cast("int"), F.lit(CHUNK_CHARACTERS)),
            sum_chunk_products,
        )

    def rank_moment(power: int) -> Column:
        return array_sum(F.transform(counts, lambda count, i: count * (i + 1) ** power))

    lag_sum = bind(
        F.concat(token, F.substring(token, 1, 1)).cast("binary"), sum_lag_products
    )
    correlation = bind(
        rank_moment(1) ** 2,
        lambda squared_sum: F.try_divide(
            n * lag_sum - squared_sum, n * rank_moment(2) - squared_sum
        ),
    )
    stddev = n / ((n - 1) * F.sqrt(n - 2))
    return 2 * _normal_tail(
        F.abs(F.coalesce(correlation, F.lit(1.0)) + 1 / (n - 1)) / stddev
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    def upper_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = F.aggregate(
            F.reverse(F.lit(list(_TAIL_COEFFICIENTS))),
            F.lit(0.0),
            lambda acc, c: (acc + c) * t,
        )
        tail_prob = series * F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return bind(z_score, upper_tail)


def _lookup_by_encoding(encoding: Column, values: dict) -> Column:
    return F.create_map(*(F.lit(item) for entry in values.items() for item in entry))[
        encoding
    ]
