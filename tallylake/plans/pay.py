"""Pay analyses. The survey collects pay in bands; the band midpoint is used where a point estimate is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.answers import (
    HIGH_PAY_FLOOR,
    band_midpoint,
    has_high_pay,
    in_latest_edition,
    parse_pay_band,
)
from tallylake.functions.stats import percent, wilson_interval
from tallylake.functions.text import is_not_blank
from tallylake.operators.banded import fit_lognormal
from tallylake.operators.frequencies import (
    hit_rates,
    sum_counts_by,
    count_by,
    top_k,
    total_where,
    with_parsed,
)
from tallylake.operators.regression import ridge_on_factors
from tallylake.operators.sampling import bootstrap_mean
from tallylake.questionnaire import EDITION, MEN, MIN_RESPONDENTS, WOMEN

PAY_FACTORS = ("cargo", "senioridade", "regiao", "nivel_ensino", "genero")
MIN_ROWS_TO_ESTIMATE = 100
MIN_BANDS_TO_FIT = 4
RESAMPLES = 400


def pay_histogram(gold: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows with a parseable band by ``group_cols`` and band label, adding ``low``, ``high`` and ``pay``."""
    bands_df = with_parsed(
        count_by(gold, *group_cols, "faixa_salarial"), "band", parse_pay_band()
    )
    return bands_df.select(
        *group_cols,
        "band.low",
        "band.high",
        band_midpoint(F.col("band")).alias("pay"),
        "total",
    )


def salary_band_bounds(gold: DataFrame) -> DataFrame:
    """Parse the bounds of each band label and flag the high bands that the standard high-pay rule misses."""
    bands_df = count_by(
        gold.filter(F.isnotnull("faixa_salarial")), EDITION, "faixa_salarial"
    )
    parsed_df = bands_df.withColumns(
        {"band": parse_pay_band(), "counted_high": has_high_pay()}
    )
    is_false_negative = F.coalesce(
        F.col("band.low") > HIGH_PAY_FLOOR, F.lit(False)
    ) & ~F.col("counted_high")
    return parsed_df.select(
        *bands_df.columns,
        F.col("band.low").alias("band_low"),
        F.col("band.high").alias("band_high"),
        "counted_high",
        is_false_negative.alias("missed_high"),
    )


def high_pay_rate_by_amount(gold: DataFrame) -> DataFrame:
    """Rank roles by high-pay rate, counting every band with a lower bound above R$ 16,000.

    ``standard_pct`` is the rate in the standard report, whose rule misses some of these bands.
    """
    bands_df = count_by(
        gold.filter(in_latest_edition() & F.isnotnull("cargo")),
        "cargo",
        "faixa_salarial",
    )
    high_pay_count = total_where(parse_pay_band()["low"] > HIGH_PAY_FLOOR)
    total = F.sum("total")
    rates_df = bands_df.groupBy("cargo").agg(
        total.alias("tot"),
        high_pay_count.alias("alta"),
        percent(high_pay_count, total).alias("pct"),
        percent(total_where(has_high_pay()), total).alias("standard_pct"),
    )
    return top_k(
        rates_df.filter((F.col("tot") >= MIN_RESPONDENTS) & (F.col("alta") > 0)),
        "cargo",
        by="pct",
    )


def high_pay_rate_intervals(gold: DataFrame) -> DataFrame:
    """Compute the high-pay rate and its 95% Wilson interval for each role and edition with at least ten rows."""
    rates_df = hit_rates(
        gold.filter(F.isnotnull("cargo")),
        [EDITION, "cargo"],
        has_high_pay(),
        MIN_RESPONDENTS,
    )
    ci_lower, ci_upper = wilson_interval(F.col("hits"), F.col("total"))
    return rates_df.withColumns(
        {"low_pct": ci_lower, "high_pct": ci_upper}
    ).withColumnsRenamed({"total": "tot", "hits": "alta"})


def median_pay_by_role(gold: DataFrame) -> DataFrame:
    """Compute exact mean and median pay for each edition, role and seniority level with at least ten parseable rows."""
    group_cols = (EDITION, "cargo", "senioridade")
    histogram_df = pay_histogram(
        gold.filter(is_not_blank("cargo") & is_not_blank("senioridade")), *group_cols
    )
    stats_df = histogram_df.groupBy(*group_cols).agg(
        F.sum("total").alias("total"),
        (F.sum(F.col("pay") * F.col("total")) / F.sum("total")).alias("mean_pay"),
        F.percentile("pay", 0.5, F.col("total")).alias("median_pay"),
    )
    return stats_df.filter(F.col("total") >= MIN_RESPONDENTS)


def gender_pay_gap(gold: DataFrame) -> DataFrame:
    """Compute the percentage by which women earn less than men in each edition.

    The raw gap compares the means. The adjusted gap compares women's pay with that of men in the same
    role and seniority level, and includes only women who have such a match (``matched_women``).
    """
    strata_cols = (EDITION, "cargo", "senioridade")
    histogram_df = pay_histogram(
        gold.filter(F.col("genero").isin(WOMEN, MEN)), *strata_cols, "genero"
    )

    def sum_for_gender(gender: str, value: Column) -> Column:
        return F.sum(F.when(F.col("genero") == gender, value))

    strata_df = histogram_df.groupBy(*strata_cols).agg(
        sum_for_gender(WOMEN, F.col("total")).alias("women"),
        sum_for_gender(MEN, F.col("total")).alias("men"),
        sum_for_gender(WOMEN, F.col("total") * F.col("pay")).alias("women_pay"),
        sum_for_gender(MEN, F.col("total") * F.col("pay")).alias("men_pay"),
    )

    def sum_matched_strata(value: Column) -> Column:
        is_matched = (
            F.isnotnull("cargo")
            & F.isnotnull("senioridade")
            & F.isnotnull("women")
            & F.isnotnull("men")
        )
        return F.sum(F.when(is_matched, value))

    def compute_gap_pct(actual: Column, benchmark: Column) -> Column:
        return 100 * (1 - F.try_divide(actual, benchmark))

    counterfactual_pay = sum_matched_strata(
        F.col("women") * F.col("men_pay") / F.col("men")
    )
    gaps_df = strata_df.groupBy(EDITION).agg(
        F.sum("women").alias("women"),
        F.sum("men").alias("men"),
        compute_gap_pct(
            F.sum("women_pay") / F.sum("women"), F.sum("men_pay") / F.sum("men")
        ).alias("raw_gap_pct"),
        F.zeroifnull(sum_matched_strata(F.col("women"))).alias("matched_women"),
        compute_gap_pct(
            sum_matched_strata(F.col("women_pay")), counterfactual_pay
        ).alias("adjusted_gap_pct"),
    )
    return gaps_df.dropna(subset=["women", "men"])


def bootstrap_mean_pay(gold: DataFrame) -> DataFrame:
    """Estimate mean pay and a deterministic 95% bootstrap interval per role and edition with 100+ parseable rows."""
    histogram_df = sum_counts_by(
        pay_histogram(gold.filter(F.isnotnull("cargo")), EDITION, "cargo"),
        EDITION,
        "cargo",
        "pay",
    )
    intervals_df = bootstrap_mean(
        histogram_df, [EDITION, "cargo"], "pay", RESAMPLES, MIN_ROWS_TO_ESTIMATE
    )
    return intervals_df.withColumnRenamed("mean", "mean_pay")


def pay_distribution_fit(gold: DataFrame) -> DataFrame:
    """Fit a log-normal pay distribution for each edition and seniority level.

    Unlike midpoint estimates, the fit accounts for pay above the lower bound of the open-ended top band.
    A group needs at least 100 parseable rows and four distinct bands. ``sigma`` is the standard deviation of log pay.
    """
    group_cols = (EDITION, "senioridade")
    bands_df = sum_counts_by(
        pay_histogram(gold.filter(F.isnotnull("senioridade")), *group_cols),
        *group_cols,
        "low",
        "high",
    )
    fits_df = fit_lognormal(
        bands_df, group_cols, MIN_ROWS_TO_ESTIMATE, MIN_BANDS_TO_FIT
    )
    mean = F.exp(F.col("mu") + F.col("sigma") ** 2 / 2)
    return fits_df.select(
        *group_cols,
        "total",
        F.exp("mu").alias("median_pay"),
        "sigma",
        mean.alias("mean_pay"),
    )


def pay_drivers(gold: DataFrame) -> DataFrame:
    """Estimate the pay multiplier of each common role, seniority, region, education and gender, all else equal.

    Multipliers are the exponentiated coefficients of a ridge regression of log pay, fitted per edition. An
    answer is common if it appears in at least 1% of the edition's rows. The ``intercept`` factor holds the base pay.
    """
    histogram_df = pay_histogram(gold, EDITION, *PAY_FACTORS).filter(F.col("pay") > 0)
    training_df = histogram_df.select(
        EDITION, *PAY_FACTORS, "total", (F.log("pay") * F.col("total")).alias("outcome")
    )
    coefficients_df = ridge_on_factors(training_df, EDITION, PAY_FACTORS)
    return coefficients_df.withColumn("multiplier", F.exp("coefficient")).drop(
        "coefficient"
    )
