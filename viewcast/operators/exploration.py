"""A data profiling report on the raw sightings.

The report is a long-format table of findings: a ``section``, the ``subject`` (a column or a pair of
columns), a ``metric``, the ``bucket`` of rows it was measured on, if any, and its ``value``. Its
size depends on the columns, months and categories, not on the number of sightings.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    dayname,
    desc,
    explode,
    hour,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    lpad,
    md5,
    percentile_approx,
    row_number,
    skewness,
    split,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from viewcast.checkpoints import materialize_as_parquet, checkpointed
from viewcast.columns import COUNTERS, UNKNOWN
from viewcast.functions.dates import day_of, month_of
from viewcast.operators.joins import join_lookup
from viewcast.operators.statistics import correlations, profile_columns

SECTIONS = (
    "alerts",
    "overview",
    "columns",
    "distributions",
    "frequent_values",
    "interactions",
    "correlations",
    "missing_patterns",
)

# An alert is raised when the absolute value of a metric exceeds its threshold.
ALERTS = {
    "many_missing": ("missing_share", 0.05),
    "many_zeros": ("zero_share", 0.05),
    "skewed": ("skewness", 10.0),
    "repeated_rows": ("repeat_share", 0.0),
    "dominant_value": ("value_share", 0.05),
    "high_correlation": ("pearson", 0.9),
    "constant": ("is_constant", 0.0),
}

_QUANTILES = {
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_LONG_TEXT_COLUMNS = ("title", "description")
_MAX_FREQUENT_VALUES = 10


def explore(raw_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Profile the raw sightings and return all findings with the alerts they trigger.

    The raw table is scanned once. That pass computes the numeric measures and replaces long text
    columns with hashes, which preserves their null and distinct counts.
    """
    measures = struct(
        *[value.alias(name) for name, value in _numeric_measures().items()]
    )
    text_hashes = {name: md5(name) for name in _LONG_TEXT_COLUMNS}
    compact_df = materialize_as_parquet(
        raw_df.withColumns({"measures": measures, **text_hashes})
    )
    sightings = compact_df.drop("measures")
    measures_df = compact_df.select("measures.*")
    n_rows = sightings.count()
    category_lookup = categories.fillna(UNKNOWN, ["category"])
    sections = [
        _build_overview_section(sightings),
        _build_columns_section(sightings, n_rows),
        _build_distributions_section(measures_df),
        _build_frequent_values_section(sightings, n_rows),
        _build_interactions_section(
            join_lookup(compact_df, category_lookup, ["category_id"])
        ),
        _build_correlations_section(measures_df),
        _build_missing_patterns_section(sightings, n_rows),
    ]
    findings = checkpointed(reduce(DataFrame.unionByName, sections).repartition(1))
    return findings.unionByName(_build_alerts_section(findings))


def render_markdown(report: DataFrame) -> str:
    """Render one table per section, with a row per subject and bucket and a column per metric."""

    def row_key(finding: Row) -> tuple[str, str]:
        return finding.subject, finding.bucket or ""

    def format_row(cells: list[str]) -> str:
        return (
            "| "
            + " | ".join(" ".join(c.split()).replace("|", "\\|") for c in cells)
            + " |"
        )

    findings = report.collect()
    note = f"Quantiles are estimates, whose rank is off by at most 1 row in {_QUANTILE_ACCURACY:,}."
    lines = ["# Exploratory report", "", note]
    for section in SECTIONS:
        section_findings = sorted(
            (row for row in findings if row.section == section), key=row_key
        )
        metrics = list(dict.fromkeys(row.metric for row in section_findings))
        header = ["subject", "bucket", *metrics]
        title = section.replace("_", " ").capitalize()
        lines += [
            "",
            f"## {title}",
            "",
            format_row(header),
            format_row(["---"] * len(header)),
        ]
        for key, rows in groupby(section_findings, row_key):
            values = {
                row.metric: f"{row.value:,.4f}".rstrip("0").rstrip(".") for row in rows
            }
            lines.append(
                format_row([*key, *[values.get(metric, "") for metric in metrics]])
            )
    return "\n".join(lines) + "\n"


def _build_overview_section(sightings: DataFrame) -> DataFrame:
    # Fingerprint rows with two independent hashes. xxhash64 skips nulls, so hash the null pattern too.
    row_hashes = [
        xxhash64(lit(seed), _null_column_names(sightings), *sightings.columns)
        for seed in (1, 2)
    ]
    n_rows, n_distinct = F.sum("count"), count("*")
    return _unpivot_findings(
        "overview",
        sightings.groupBy(*row_hashes)
        .count()
        .agg(
            lit("sightings").alias("subject"),
            zeroifnull(n_rows).alias("n_rows"),
            lit(len(sightings.columns)).alias("n_columns"),
            try_divide(n_rows - n_distinct, n_rows).alias("repeat_share"),
        ),
    )


def _build_columns_section(sightings: DataFrame, n_rows: int) -> DataFrame:
    return _unpivot_findings(
        "columns",
        profile_columns(sightings).select(
            col("column_name").alias("subject"),
            "n_null",
            try_divide("n_null", lit(n_rows)).alias("missing_share"),
            "n_distinct",
            (col("n_distinct") == 1).alias("is_constant"),
        ),
    )


def _build_distributions_section(measures_df: DataFrame) -> DataFrame:
    """Compute exact moments and approximate quantiles. Each quantile is a value from the data."""
    x = col("x")
    measures = {name: col(name) for name in measures_df.columns}
    quantiles = percentile_approx(x, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return _unpivot_findings(
        "distributions",
        measures_df.select(_explode_by_subject(measures, "x", "double"))
        .dropna()
        .groupBy("subject")
        .agg(
            avg(x).alias("mean"),
            stddev_pop(x).alias("deviation"),
            skewness(x).alias("skewness"),
            avg((x == 0).cast("int")).alias("zero_share"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        ),
    )


def _build_frequent_values_section(sightings: DataFrame, n_rows: int) -> DataFrame:
    values = {name: array(name) for name in ("video_id", "channel_id", "channel_title")}
    values["tags"] = array_distinct(split("tags", r"\|"))
    rank_window = Window.partitionBy("subject").orderBy(desc("n_rows"), "bucket")
    return _unpivot_findings(
        "frequent_values",
        sightings.select(_explode_by_subject(values, "values", "array<string>"))
        .select("subject", explode("values").alias("bucket"))
        .dropna()
        .groupBy("subject", "bucket")
        .agg(count("*").alias("n_rows"), (count("*") / n_rows).alias("value_share"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= _MAX_FREQUENT_VALUES),
    )


def _build_interactions_section(enriched_df: DataFrame) -> DataFrame:
    """Build histograms with the mean and standard deviation of log views for each bucket."""
    weekday = concat_ws(
        " ", F.weekday(day_of("trending_date")) + 1, dayname("trending_date")
    )
    groupings = {
        "category": coalesce("category", when(isnotnull("category_id"), "(unlisted)")),
        "month": month_of("trending_date"),
        "weekday": weekday,
        "hour": lpad(hour("trending_date").cast("string"), 2, "0"),
        **{name: _order_of_magnitude(col(name)) for name in COUNTERS},
        "days_since_publication": _order_of_magnitude(
            col("measures.days_since_publication")
        ),
    }
    log_views = log1p("view_count")
    return _unpivot_findings(
        "interactions",
        enriched_df.select(
            _explode_by_subject(groupings, "bucket", "string"), "view_count"
        )
        .fillna("(missing)", ["bucket"])
        .groupBy("subject", "bucket")
        .agg(
            count("*").alias("n_rows"),
            avg(log_views).alias("mean_log_views"),
            stddev_pop(log_views).alias("deviation_log_views"),
        ),
    )


def _build_correlations_section(measures_df: DataFrame) -> DataFrame:
    log_columns = {f"log_{name}": log1p(name) for name in measures_df.columns}
    return _unpivot_findings(
        "correlations",
        correlations(measures_df.withColumns(log_columns), list(log_columns)).select(
            concat_ws(" ~ ", "feature_a", "feature_b").alias("subject"),
            "n_rows",
            col("correlation").alias("pearson"),
        ),
    )


def _build_missing_patterns_section(sightings: DataFrame, n_rows: int) -> DataFrame:
    null_columns = _null_column_names(sightings)
    pattern = (
        when(null_columns == "", "(none)").otherwise(null_columns).alias("subject")
    )
    return _unpivot_findings(
        "missing_patterns",
        sightings.groupBy(pattern).agg(
            count("*").alias("n_rows"), (count("*") / n_rows).alias("row_share")
        ),
    )


def _build_alerts_section(findings: DataFrame) -> DataFrame:
    triggered_alert = coalesce(
        *[
            when((col("metric") == metric) & (F.abs("value") > threshold), alert)
            for alert, (metric, threshold) in ALERTS.items()
        ]
    )
    alerts = findings.withColumns({"section": lit("alerts"), "metric": triggered_alert})
    return alerts.dropna(subset=["metric"])


def _numeric_measures() -> dict[str, Column]:
    """Return the expressions for a sighting's numeric measures, keyed by name."""
    trending_day = day_of("trending_date")
    return {
        **{name: col(name) for name in COUNTERS},
        "title_length": length("title"),
        "description_length": length("description"),
        "n_tags": array_size(split("tags", r"\|")),
        "days_since_publication": datediff(trending_day, day_of("published_at")),
        "days_until_arrival": datediff(day_of("arrived_at"), trending_day),
    }


def _null_column_names(sightings: DataFrame) -> Column:
    """Return the comma-separated names of each row's null columns."""
    return concat_ws(", ", *[when(isnull(name), name) for name in sightings.columns])


def _order_of_magnitude(number: Column) -> Column:
    exponent = lpad((length(number.cast("string")) - 1).cast("string"), 2, "0")
    return (
        when(number < 0, "(negative)")
        .when(number == 0, "0")
        .otherwise(concat(lit("from 1e"), exponent))
    )


def _explode_by_subject(
    values: Mapping[str, Column], value_column: str, data_type: str
) -> Column:
    """Generate one row per entry, with its key in ``subject`` and its value in ``value_column``."""
    entries = [
        struct(lit(subject).alias("subject"), value.cast(data_type).alias(value_column))
        for subject, value in values.items()
    ]
    return inline(array(*entries))


def _unpivot_findings(section: str, wide_df: DataFrame) -> DataFrame:
    """Unpivot a table with ``subject``, an optional ``bucket``, and one column per metric."""
    bucket = col("bucket") if "bucket" in wide_df.columns else lit(None).cast("string")
    id_columns = [lit(section).alias("section"), col("subject"), bucket.alias("bucket")]
    metrics = [
        col(name).cast("double").alias(name)
        for name in wide_df.columns
        if name not in ("subject", "bucket")
    ]
    return wide_df.unpivot(id_columns, metrics, "metric", "value").dropna(
        subset=["value"]
    )
