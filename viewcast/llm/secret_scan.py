"""Detect and mask credentials using regex patterns and a randomness model.

All processing is row-wise and uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    greatest,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from viewcast.functions.names import column_named
from viewcast.llm.expressions import let, find_regex_matches, prefix_scan
from viewcast.llm.frames import clean_text_column
from viewcast.llm.markov import RandomnessModel

# Tie-break order for spans with the same start. The last kind comes from the randomness model.
SECRET_KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

# Credential patterns: an assignment to a sensitive name, an access key id and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_MIN_ASSIGNED_CHARS = 6
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Digits between letters or rapidly alternating case suggest that a token may be a key.
_MIXED_CHARS_PATTERN = "[A-Za-z][0-9]++[A-Za-z]|[a-z][A-Z][a-z]?[A-Z]"
_GENERATED_SAMPLES = 2_000


@dataclass(frozen=True)
class SecretSettings:
    """Thresholds for classifying a token of letters, digits and ``+/_-`` as random."""

    min_chars: int = 16
    # Secrets are rare, so require a likelihood ratio of e**12 in favour of the random Markov chain.
    min_log_ratio: float = 12.0


def build_labelled_samples(
    documents: DataFrame, max_documents: int = 1_000, text_column: str = "text"
) -> DataFrame:
    """Build training samples for ``RandomnessModel.fit`` from an unlabelled corpus.

    Positive (random) samples are digests encoded in common key alphabets. Negative samples are
    the distinct tokens of up to ``max_documents`` hash-sampled texts, excluding possible
    credentials, plus identifier variants of those tokens and synthetic numbers, dates and
    separator lines.
    """
    spark = documents.sparkSession
    texts = documents.select(clean_text_column(text_column).alias("text"))
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    # Sample before the limit to reduce the number of texts it has to compare.
    sampled_texts = texts.where(sample_key * texts.count() < max_documents).distinct()
    n_cores = spark.sparkContext.defaultParallelism
    redacted_text = regexp_replace(
        "text", f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}|{_ASSIGNMENT_PATTERN}", " "
    )
    tokens = regexp_extract_all(redacted_text, lit(f"{_TOKEN_CHARACTER}{{2,}}"), 0)
    negative_samples = (
        sampled_texts.orderBy(sample_key)
        .limit(max_documents)
        .repartition(n_cores)
        .select(explode(tokens).alias("word"))
        .where(~col("word").rlike(_MIXED_CHARS_PATTERN))
        .distinct()
        .repartition(n_cores)
        .select(explode(_identifier_variants(col("word"))).alias("value"))
        .withColumn("is_random", lit(False))
    )
    return negative_samples.unionByName(
        _generate_samples(spark.range(_GENERATED_SAMPLES))
    )


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    settings: SecretSettings = SecretSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, ordered by start, then kind.

    Offsets are zero-based code point positions with an exclusive end. Only spans of different
    kinds can overlap. An ``assign`` span starts at the variable name. A ``random`` span is added
    for each token the model classifies as random, unless another span fully contains it.

    Null or empty texts have no secrets, and long texts are not truncated. Duplicate rows get
    identical results, and empty input gives empty output. An existing ``secrets`` column is
    replaced; other columns pass through unchanged.
    """
    spans = let(
        clean_text_column(text_column),
        lambda text: _find_secret_spans(text, model, settings),
    )
    return documents.withColumn("secrets", spans)


def mask_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    settings: SecretSettings = SecretSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``MASK``, merging overlapping spans.

    No rows are dropped. Null texts, texts without secrets and all other columns are unchanged.
    """

    def mask_text(text: Column) -> Column:
        spans = _find_secret_spans(text, model, settings)
        return let(
            spans, lambda secrets: when(size(secrets) > 0, _mask_spans(text, secrets))
        )

    masked_text = coalesce(
        let(clean_text_column(text_column), mask_text), column_named(text_column)
    )
    return documents.withColumn(text_column, masked_text)


def _identifier_variants(word: Column) -> Column:
    """Return the word, its uppercase and camel case variants, and one variant with a separator."""

    def choose_by_hash(*choices: Column) -> Column:
        return array(*choices)[pmod(F.hash(word), lit(len(choices)))]

    delimited = concat(word, choose_by_hash(*map(lit, "__-/")), word)
    numbered = concat(delimited, pmod(xxhash64(word), lit(100)))
    camel_case = concat(lower(word), initcap(word))
    return array(
        word,
        upper(word),
        camel_case,
        choose_by_hash(delimited, upper(delimited), numbered),
    )


def _generate_samples(seeds: DataFrame) -> DataFrame:
    """Generate random strings in seven alphabets, a number, a date and a separator line per seed."""
    seed = col("id")
    hex_digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(hex_digest))
    alnum = translate(base64, "+/", "")
    positives = [
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        upper(alnum),
        lower(alnum),
    ]
    positives += [left(hex_digest, lit(40)), upper(right(hex_digest, lit(40)))]
    date = date_add(lit("1990-01-01"), (7 * seed).cast("int"))
    negatives = [F.abs(xxhash64(seed) % 10**16).cast("string"), date.cast("string")]
    negatives.append(repeat(substr(lit("-_/+0xX"), seed % 7 + 1, lit(1)), 16))
    samples = [
        struct(value.alias("value"), lit(is_random).alias("is_random"))
        for is_random, values in ((True, positives), (False, negatives))
        for value in values
    ]
    return seeds.select(inline(array(*samples)))


def _find_secret_spans(
    text: Column, model: RandomnessModel, settings: SecretSettings
) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def is_random(match: Column) -> Column:
        return model.log_ratio(match["value"]) >= settings.min_log_ratio

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        rank_column = lit(rank).alias("rank")
        return transform(
            matches, lambda match: struct(match["start"], rank_column, match["end"])
        )

    token_pattern = (
        f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{settings.min_chars},}}"
    )
    matches_by_kind = [
        F.filter(find_regex_matches(text, _ASSIGNMENT_PATTERN), has_min_value_length),
        find_regex_matches(text, _ACCESS_KEY_PATTERN),
        find_regex_matches(text, _HEX_PATTERN),
        F.filter(find_regex_matches(text, token_pattern), is_random),
    ]
    sorted_spans = sort_array(
        concat(*map(to_ranked_spans, matches_by_kind, range(len(SECRET_KINDS))))
    )
    kinds = array(*map(lit, SECRET_KINDS))
    return transform(
        let(sorted_spans, _drop_redundant_spans),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"), span["start"], span["end"]
        ),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _drop_redundant_spans(spans: Column) -> Column:
    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (span["rank"] != SECRET_KINDS.index("random")) | (
            span["end"] > prev_max_end
        )

    return let(
        _running_max_ends(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: should_keep(span, max_ends[i])
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask spans by slicing a character array, since each substring would rescan from the start."""

    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        starts = array_append(spans["start"], size(characters))
        gaps = zip_with(
            max_ends,
            starts,
            lambda start, end: when(start <= end, slice_text(start, end)),
        )
        return array_join(gaps, MASK)

    characters = split(text, "").alias("characters")
    return let(
        struct(characters, _running_max_ends(spans).alias("reach")), build_masked_text
    )
