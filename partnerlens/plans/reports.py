"""Every report as a function of (spark, tables_dir) with its usual parameters.

``tables_dir`` is a folder holding ``<table>.parquet`` for the tables a report
reads.  Each function returns a lazy DataFrame with the report's columns in
order; parameters are keyword arguments so a caller can change the period,
campaigns, watchlist or thresholds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from partnerlens.functions.dates import month_spine as _month_spine
from partnerlens.functions.ledger import (
    CORE_CAMPAIGNS, DEFAULT_END, DEFAULT_SINCE, EXCLUDED_CAMPAIGNS)
from partnerlens.operators import (
    audits, cohorts, economics, forecast, graph, history, lifecycle, ranks, referrals, screens, stats)
from partnerlens.operators.lifecycle import REVIEW_CAMPAIGN, REVIEW_SINCE, REVIEW_WATCHLIST
from partnerlens.plans.refresh import earnings_rows, replay_loads
from partnerlens.plans.sinks import current_table
from partnerlens.session import fresh_checkpoint_path
from partnerlens.sources import Tables

Date = str | dt.date


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _dim(t: Tables, registered_since: Date | None = None) -> DataFrame:
    return referrals.affiliate_dimension(t.users, t.affiliate_infos, registered_since)


def _months(t: Tables, start: Date = DEFAULT_SINCE, end: Date = DEFAULT_END) -> DataFrame:
    return _month_spine(t.all_dates, start, end)


# --- dimension and earnings -------------------------------------------------

def referral_dimension(spark: SparkSession, tables_dir: str,
                       registered_since: Date | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.referral_dimension(t.users, t.affiliate_infos, registered_since)


def affiliate_campaign_months(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                              excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.affiliate_campaign_months(t.actions, _dim(t), since, excluded_campaigns).select(
        "marker", "campaign_id", "report_month", "parent_marker", "bookings", "revenue",
        "commission")


def monthly_earnings(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                     excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.monthly_earnings(t.actions, _dim(t), since, excluded_campaigns)


def monthly_earnings_refresh_batches(spark: SparkSession, tables_dir: str,
                                     loads_per_merge: int = 36) -> DataFrame:
    """The monthly earnings report as it stood after every load that touched a row.

    Replays the load journal through a new history table under the shared checkpoint folder.
    """
    t = _t(spark, tables_dir)
    run, name = fresh_checkpoint_path(spark, "earnings-history"), f"earnings_history_{uuid.uuid4().hex[:12]}"
    delivered = history.delivered_rows(earnings_rows(t.actions), t.action_loads)
    replay_loads(spark, delivered, name, f"{name}_landed", _dim(t), loads_per_merge, run)
    return current_table(spark, name).select("loaded_at", *history.PAIR, *history.COUNTS, *history.MONEY)


def backed_payouts(spark: SparkSession, tables_dir: str, start: Date = DEFAULT_SINCE,
                   end_month: Date | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.backed_payouts(t.actions, _dim(t), start, end_month)


def monthly_referral_payouts(spark: SparkSession, tables_dir: str,
                             since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.monthly_referral_payouts(t.actions, _dim(t), since)


def parent_referral_income(spark: SparkSession, tables_dir: str,
                           since: Date = DEFAULT_SINCE) -> DataFrame:
    return referrals.parent_referral_income(_t(spark, tables_dir).actions, since)


def payout_reconciliation(spark: SparkSession, tables_dir: str, month: Date = "2019-04-01",
                          core_campaigns: Sequence[int] = CORE_CAMPAIGNS,
                          registered_since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.payout_reconciliation(t.actions, _dim(t, registered_since), month,
                                           core_campaigns)


def payout_reconciliation_all_months(spark: SparkSession, tables_dir: str,
                                     core_campaigns: Sequence[int] = CORE_CAMPAIGNS,
                                     registered_since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.payout_reconciliation_all_months(t.actions, _dim(t, registered_since),
                                                      core_campaigns)


def referral_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.referral_fanout(t.actions, _dim(t))


def referral_program_margin(spark: SparkSession, tables_dir: str,
                            since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.referral_program_margin(t.actions, _dim(t), since)


def referral_payback(spark: SparkSession, tables_dir: str,
                     since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.referral_payback(t.actions, _dim(t), since)


def referral_payback_cohorts(spark: SparkSession, tables_dir: str,
                             since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return referrals.referral_payback_cohorts(t.actions, _dim(t), since)


# --- growth and cohorts -------------------------------------------------------

def month_spine(spark: SparkSession, tables_dir: str, start: Date = DEFAULT_SINCE,
                end: Date = DEFAULT_END) -> DataFrame:
    return _months(_t(spark, tables_dir), start, end)


def affiliate_base(spark: SparkSession, tables_dir: str, start: Date = DEFAULT_SINCE,
                   end: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.affiliate_base(_dim(t), _months(t, start, end))


def active_affiliates(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                      core_campaigns: Sequence[int] = CORE_CAMPAIGNS) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.active_affiliates(t.actions, _dim(t), since, core_campaigns)


def affiliate_growth(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                     end: Date = DEFAULT_END,
                     core_campaigns: Sequence[int] = CORE_CAMPAIGNS) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.affiliate_growth(t.actions, _dim(t), _months(t, since, end), since,
                                    core_campaigns)


def cohort_grid(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                end: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.cohort_grid(_dim(t, since), _months(t, since, end))


def affiliate_monthly_revenue(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                              states: Sequence[str] = ("paid", "processing")) -> DataFrame:
    return cohorts.affiliate_monthly_revenue(_t(spark, tables_dir).actions, since, states)


def cohort_ltv(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
               end: Date = DEFAULT_END, max_age: int | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.cohort_ltv(t.actions, _dim(t, since), _months(t, since, end), since, max_age)


def cohort_retention(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                     end: Date = DEFAULT_END, max_age: int | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.cohort_retention(t.actions, _dim(t, since), _months(t, since, end), since,
                                    max_age)


def cumulative_cohort_ltv(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                          end: Date = DEFAULT_END, max_age: int | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.cumulative_cohort_ltv(t.actions, _dim(t, since), _months(t, since, end),
                                         since, max_age)


def affiliate_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.affiliate_activation(t.actions, _dim(t))


def cohort_activation_funnel(spark: SparkSession, tables_dir: str, start: Date = DEFAULT_SINCE,
                             end: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.cohort_activation_funnel(t.actions, _dim(t), start, end)


def affiliate_churn(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                    end: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.affiliate_churn(t.actions, _dim(t), _months(t, since, end), since)


def referred_affiliate_uplift(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                              end: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return ranks.referred_affiliate_uplift(t.actions, _dim(t, since), _months(t, since, end), since)


def affiliate_survival(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                       end: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.affiliate_survival(t.actions, _dim(t, since), since, end)


def affiliate_tiers(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return ranks.affiliate_tiers(t.actions, t.affiliate_infos, since)


# --- lifetime economics -------------------------------------------------------

def lifetime_bookings(spark: SparkSession, tables_dir: str,
                      since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return economics.lifetime_bookings(t.actions, _dim(t, since), since)


def lifetime_payouts(spark: SparkSession, tables_dir: str,
                     since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return economics.lifetime_payouts(t.actions, _dim(t, since), since)


def affiliate_profile(spark: SparkSession, tables_dir: str,
                      since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return economics.affiliate_profile(t.actions, _dim(t, since), since)


def unit_economics(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return economics.unit_economics(t.actions, _dim(t, since), since)


def lifetime_quantiles_approx(spark: SparkSession, tables_dir: str,
                              since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return economics.lifetime_quantiles(t.actions, _dim(t, since), since)


# --- ledger audits and summaries ------------------------------------------------

def ledger_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ledger_replay_dedup(_t(spark, tables_dir).actions)


def ledger_usd_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ledger_usd_amounts(_t(spark, tables_dir).actions)


def unbacked_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unbacked_payouts(_t(spark, tables_dir).actions)


def doubled_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.doubled_payouts(_t(spark, tables_dir).actions)


def bookings_before_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.bookings_before_registration(t.actions, t.affiliate_infos)


def affiliate_registry_issues(spark: SparkSession, tables_dir: str,
                              as_of: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.affiliate_registry_issues(t.users, t.affiliate_infos, as_of)


def campaign_month_states(spark: SparkSession, tables_dir: str,
                          since: Date = DEFAULT_SINCE) -> DataFrame:
    return audits.campaign_month_states(_t(spark, tables_dir).actions, since)


def active_affiliates_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.active_affiliates_approx(_t(spark, tables_dir).actions)


def booking_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.booking_value_quantiles(_t(spark, tables_dir).actions)


def monthly_revenue_variation(spark: SparkSession, tables_dir: str,
                              since: Date = DEFAULT_SINCE, threshold: float = 30.0) -> DataFrame:
    return audits.monthly_revenue_variation(_t(spark, tables_dir).actions, since, threshold)


def affiliate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.affiliate_statements(t.actions, t.affiliate_infos)


def ledger_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.ledger_issues(t.actions, t.users, t.affiliate_infos)


def revenue_completeness(spark: SparkSession, tables_dir: str, as_of: Date = "2020-12-01") -> DataFrame:
    t = _t(spark, tables_dir)
    return history.revenue_completeness(t.actions, t.action_loads, as_of)


def booking_spikes(spark: SparkSession, tables_dir: str, alpha: float = 0.001) -> DataFrame:
    return screens.booking_spikes(_t(spark, tables_dir).actions, alpha)


def self_referral_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return screens.self_referral_screen(t.actions, _dim(t))


# --- referral tree -------------------------------------------------------------

def referral_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.referral_tree(_t(spark, tables_dir).users)


def legacy_referral_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The referral tree of the older partner network, with chains of thousands of hops."""
    return graph.referral_tree(_t(spark, tables_dir).legacy_accounts)


def referral_subtree_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return graph.referral_subtree_revenue(t.users, t.affiliate_infos, t.actions)


# --- order lifecycle -------------------------------------------------------------

def first_state_times(spark: SparkSession, tables_dir: str, since: Date = REVIEW_SINCE,
                      campaign: int = REVIEW_CAMPAIGN,
                      markers: Sequence[int] = REVIEW_WATCHLIST) -> DataFrame:
    return lifecycle.first_state_times(_t(spark, tables_dir).action_log, since, campaign, markers)


def order_timeline(spark: SparkSession, tables_dir: str, since: Date = REVIEW_SINCE,
                   campaign: int = REVIEW_CAMPAIGN,
                   markers: Sequence[int] = REVIEW_WATCHLIST) -> DataFrame:
    return lifecycle.order_timeline(_t(spark, tables_dir).action_log, since, campaign, markers)


def order_timeline_network(spark: SparkSession, tables_dir: str, since: Date = REVIEW_SINCE,
                           campaign: int = REVIEW_CAMPAIGN) -> DataFrame:
    return lifecycle.order_timeline_network(_t(spark, tables_dir).action_log, since, campaign)


def order_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.order_current_state(_t(spark, tables_dir).action_log)


def order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lifecycle.order_backlog(t.actions, t.action_log)


def order_state_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lifecycle.order_state_conflicts(t.actions, t.action_log)


def state_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.state_path_counts(_t(spark, tables_dir).action_log)


def marker_cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.marker_cancellation_rates(_t(spark, tables_dir).action_log)


def state_transition_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.state_transition_durations(_t(spark, tables_dir).action_log)


def cancel_rate_binomial_screen(spark: SparkSession, tables_dir: str,
                                alpha: float = 0.01) -> DataFrame:
    return screens.cancel_rate_binomial_screen(_t(spark, tables_dir).action_log, alpha)


# --- statistics ------------------------------------------------------------------

def grouped_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.grouped_describe(_t(spark, tables_dir).menu_prices, "bar", "menu_price")


def coefficient_of_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.coefficient_of_variation(_t(spark, tables_dir).menu_prices, "bar", "menu_price")


def noisy_metric_flag(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    return stats.noisy_metric_flag(_t(spark, tables_dir).menu_prices, "bar", "menu_price",
                                   threshold)


def menu_price_variation(spark: SparkSession, tables_dir: str,
                         threshold: float = 30.0) -> DataFrame:
    return stats.describe_with_variation(_t(spark, tables_dir).menu_prices, "bar", "menu_price",
                                         threshold)


def menu_price_outliers(spark: SparkSession, tables_dir: str, z_limit: float = 3.0) -> DataFrame:
    return (stats.outliers(_t(spark, tables_dir).menu_prices, "bar", "menu_price", z_limit)
            .select("bar", "menu_position", "menu_price", "mu", "sd", "z"))


def bernoulli_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.bernoulli_counts(_t(spark, tables_dir).taste_trials)


def binomial_pmf(spark: SparkSession, tables_dir: str, p: float = 0.5) -> DataFrame:
    return stats.binomial_pmf(bernoulli_counts(spark, tables_dir), "experiment_id", p)


def binomial_tail_region(spark: SparkSession, tables_dir: str, p: float = 0.5) -> DataFrame:
    return stats.binomial_tail_region(bernoulli_counts(spark, tables_dir), "experiment_id", p)


def _tests(spark: SparkSession, tables_dir: str, p: float) -> DataFrame:
    return stats.binomial_tests(bernoulli_counts(spark, tables_dir), p)


def binomial_test_greater(spark: SparkSession, tables_dir: str, p: float = 0.5) -> DataFrame:
    return _tests(spark, tables_dir, p).select("experiment_id", "k", "n",
                                               stats.F.col("p_greater").alias("p_value"))


def binomial_test_two_sided(spark: SparkSession, tables_dir: str, p: float = 0.5) -> DataFrame:
    return _tests(spark, tables_dir, p).select("experiment_id", "k", "n",
                                               stats.F.col("p_two_sided").alias("p_value"))


def binomial_preference_test(spark: SparkSession, tables_dir: str, p: float = 0.5) -> DataFrame:
    return _tests(spark, tables_dir, p).select("experiment_id", "k", "n", "p_greater",
                                               "p_two_sided")


def binomial_tests_fdr(spark: SparkSession, tables_dir: str, p: float = 0.5,
                       fdr: float = 0.05) -> DataFrame:
    F = stats.F
    tests = (_tests(spark, tables_dir, p).where(F.col("n") >= 1)
             .select("experiment_id", "k", "n", F.col("p_two_sided").alias("p_value")))
    return (stats.benjamini_hochberg(tests, "p_value")
            .select("experiment_id", "k", "n", "p_value", "q_value",
                    (F.col("q_value") <= F.lit(float(fdr))).alias("significant")))


def affiliate_ltv_forecast(spark: SparkSession, tables_dir: str, as_of: Date = DEFAULT_END,
                           horizon: int = 24, since: Date = DEFAULT_SINCE) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecast.affiliate_ltv_forecast(t.actions, _dim(t, since), as_of, horizon, since)


def cohort_ltv_forecast_accuracy(spark: SparkSession, tables_dir: str, since: Date = DEFAULT_SINCE,
                                 end: Date = DEFAULT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecast.cohort_ltv_forecast_accuracy(t.actions, _dim(t, since), _months(t, since, end),
                                                 since=since, end=end)
