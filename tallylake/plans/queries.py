"""Entry points for all analyses, each taking a SparkSession and a data directory (see ``tallylake.sources.tables``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import (
    codebook,
    editions,
    fieldwork,
    intake,
    models,
    panel,
    pay,
    quality,
    reports,
    tabulations,
    tools,
    trends,
    weighting,
)
from tallylake.questionnaire import TOKEN_EDITIONS
from tallylake.sources.lake import read_silver
from tallylake.sources.tables import read_table


def _read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def top_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common roles in the latest edition."""
    return reports.top_roles(_read_gold(spark, data_dir))


def seniority_mix_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the four main seniority levels in each edition."""
    return reports.seniority_mix_by_edition(_read_gold(spark, data_dir))


def high_pay_volume_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten roles with the most high earners in the latest edition."""
    return reports.high_pay_volume_by_role(_read_gold(spark, data_dir))


def high_pay_rate_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten roles by high-pay rate in the latest edition."""
    return reports.high_pay_rate_by_role(_read_gold(spark, data_dir))


def gender_mix_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of women and men in each edition."""
    return reports.gender_mix_by_edition(_read_gold(spark, data_dir))


def gender_mix_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of women and men per seniority level in the latest edition."""
    return reports.gender_mix_by_seniority(_read_gold(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned languages in the latest edition."""
    return reports.top_languages(_read_gold(spark, data_dir))


def top_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned cloud providers in the latest edition."""
    return reports.top_clouds(_read_gold(spark, data_dir))


def ai_use_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of generative AI users in each edition that included the question."""
    return reports.ai_use_by_edition(_read_gold(spark, data_dir))


def ai_use_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of generative AI users per seniority level in the latest edition."""
    return reports.ai_use_by_seniority(_read_gold(spark, data_dir))


def region_mix_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents by region of residence in each edition."""
    return reports.region_mix_by_edition(_read_gold(spark, data_dir))


def work_model_mix_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of remote, hybrid and on-site work in each edition that included the question."""
    return reports.work_model_mix_by_edition(_read_gold(spark, data_dir))


def topline_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer frequencies for each question."""
    return tabulations.topline_frequencies(_read_gold(spark, data_dir))


def banner_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each single-choice question by gender, race, region and seniority."""
    return tabulations.banner_crosstabs(_read_gold(spark, data_dir))


def question_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each pair of single-choice questions."""
    return tabulations.question_association(_read_gold(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate respondent count, high pay and AI use per segment, with all subtotals."""
    return tabulations.segment_cube(_read_gold(spark, data_dir))


def role_seniority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seniority distribution of each role, pivoted to one column per level."""
    return tabulations.role_seniority_matrix(_read_gold(spark, data_dir))


def edition_seniority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seniority distribution of each edition, pivoted to one column per level."""
    return tabulations.edition_seniority_matrix(_read_gold(spark, data_dir))


def top_roles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common roles in each state."""
    return tabulations.top_roles_by_state(_read_gold(spark, data_dir))


def age_quartiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and quartiles of age per role and edition."""
    return tabulations.age_quartiles_by_role(_read_gold(spark, data_dir))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edition's shares of women, juniors, AI users, high earners and the two main languages."""
    return trends.headline_figures(_read_gold(spark, data_dir))


def share_change_between_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each answer's share since the previous edition."""
    return trends.share_change_between_editions(_read_gold(spark, data_dir))


def high_pay_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the change in the high-pay rate is due to the seniority mix."""
    return trends.high_pay_change_decomposition(_read_gold(spark, data_dir))


def seniority_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between seniority levels among returning respondents."""
    return panel.seniority_transitions(_read_gold(spark, data_dir))


def panel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each respondent segment's retention rate from one edition to the next."""
    return panel.panel_retention(_read_gold(spark, data_dir))


def cloud_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each cloud provider retained, lost and gained among returning respondents."""
    return panel.cloud_switching(_read_gold(spark, data_dir))


def salary_band_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of each pay band and whether the high-pay rule matches it."""
    return pay.salary_band_bounds(_read_gold(spark, data_dir))


def high_pay_rate_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten roles by high-pay rate, counting every band above the threshold."""
    return pay.high_pay_rate_by_amount(_read_gold(spark, data_dir))


def high_pay_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each role's high-pay rate with its confidence interval."""
    return pay.high_pay_rate_intervals(_read_gold(spark, data_dir))


def median_pay_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median pay per role and seniority level."""
    return pay.median_pay_by_role(_read_gold(spark, data_dir))


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and adjusted pay gaps between women and men."""
    return pay.gender_pay_gap(_read_gold(spark, data_dir))


def bootstrap_mean_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean pay and a bootstrap interval for each role with a large enough sample."""
    return pay.bootstrap_mean_pay(_read_gold(spark, data_dir))


def pay_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal pay distribution per seniority level."""
    return pay.pay_distribution_fit(_read_gold(spark, data_dir))


def pay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay multipliers by role, seniority, region, education and gender."""
    return pay.pay_drivers(_read_gold(spark, data_dir))


def language_reach_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents in each role who list each language."""
    return tools.language_reach_by_role(_read_gold(spark, data_dir))


def language_cloud_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-occurrence of languages and cloud providers."""
    return tools.language_cloud_affinity(_read_gold(spark, data_dir))


def language_cover_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by incremental respondent coverage."""
    return tools.language_cover_sequence(_read_gold(spark, data_dir))


def frequent_tool_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of languages and cloud providers."""
    return tools.frequent_tool_sets(_read_gold(spark, data_dir))


def language_stack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into six segments by the languages they list."""
    return tools.language_stack_segments(_read_gold(spark, data_dir))


def off_codebook_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers that are not in the codebook and suggest corrections."""
    return codebook.off_codebook_answers(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "answer_options")
    )


def code_free_text_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match free-text job titles to codebook roles."""
    return codebook.code_free_text_roles(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "answer_options")
    )


def region_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions that are inconsistent with the state in the same response."""
    return codebook.region_state_conflicts(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "answer_options")
    )


def codebook_multiselect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who selected each codebook option of the multi-select questions."""
    return codebook.codebook_multiselect_counts(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "answer_options")
    )


def duplicate_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and whether their rows are identical or conflicting."""
    return quality.duplicate_respondents(_read_gold(spark, data_dir))


def gold_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and most frequent value of every gold column."""
    return quality.gold_column_profile(_read_gold(spark, data_dir))


def questionnaire_breakoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who drop out at each question."""
    return quality.questionnaire_breakoff(_read_gold(spark, data_dir))


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ids per edition and region, with subtotals."""
    return quality.approx_distinct_respondents(_read_gold(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in the high-cardinality columns."""
    return quality.approx_frequent_values(_read_gold(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time spent on the form."""
    return fieldwork.approx_duration_quantiles(
        read_table(spark, data_dir, "submissions")
    )


def linked_token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of ids linked by shared devices."""
    return fieldwork.linked_token_groups(read_table(spark, data_dir, "submissions"))


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export file into records and fields."""
    return intake.csv_records(read_table(spark, data_dir, "export_files"))


def clean_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header to its normalized column name."""
    return intake.clean_header_names(read_table(spark, data_dir, "export_files"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each raw column from its values."""
    return intake.infer_column_types(read_table(spark, data_dir, "export_files"))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which export files are missing the source column for a gold column."""
    return intake.mapping_coverage(read_table(spark, data_dir, "export_files"))


def latest_response_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each invitation token."""
    return editions.latest_response_per_token(
        read_silver(spark, data_dir, TOKEN_EDITIONS)
    )


def multiselect_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the language flags are consistent with the language list."""
    return editions.multiselect_flag_check(read_silver(spark, data_dir))


def question_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: questions that were added, removed, moved or changed type between editions."""
    return editions.question_drift(read_silver(spark, data_dir))


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely predecessors for each column of the latest edition."""
    return editions.suggest_column_mapping(read_silver(spark, data_dir))


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match workforce targets for gender, region and education."""
    return weighting.raking_weights(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "population_targets")
    )


def weighted_topline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer's share and margin of error using the raking weights."""
    return weighting.weighted_topline(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "population_targets")
    )


def poststratified_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work-model shares, post-stratified to each region's workforce."""
    return weighting.poststratified_shares(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "population_targets")
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample stratified by edition and region, with sampling weights."""
    return weighting.stratified_sample(_read_gold(spark, data_dir))


def high_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of high pay for each respondent in the latest edition."""
    return models.high_pay_model(_read_gold(spark, data_dir))


def impute_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing seniority values with model predictions."""
    return models.impute_seniority(_read_gold(spark, data_dir))


def comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each edition's free-text comments by theme."""
    return models.comment_themes(read_silver(spark, data_dir))
