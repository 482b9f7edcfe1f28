"""Cross-source queries: analysis of the five reports, source reconciliation and model fitting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bellsift.analytics import audits, flows, picks, returns
from bellsift.analytics.backtest import backtest
from bellsift.models import anomalies, clusters, impact, rise
from bellsift.runtime.workspace import materialize, resolve_output_dir
from bellsift.screens import accumulation, nonreg
from bellsift.screens.history import History
from bellsift.sources import sheets
from bellsift.sources.tables import read_table
from bellsift.storage.tables import DatePartitionedTable, add_edition, get_next_edition

BACKTEST_SPLIT = date(2025, 9, 16)


def screen_confluence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols picked by at least two of the five reports on the same day."""
    return picks.find_multi_report_picks(History(spark, data_dir).shortlists())


def shortlist_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a symbol appears in a report, indicating sustained buying."""
    return picks.find_streaks(History(spark, data_dir).shortlists())


def shortlist_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that entered or left each report since its previous run date."""
    return picks.compute_turnover(History(spark, data_dir).shortlists())


def shortlist_weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequently picked symbols per week across all five reports."""
    return picks.build_weekly_digest(History(spark, data_dir).picks())


def symbol_pick_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pick dates and counts per report and symbol, including historical report tabs."""
    sheet_rows = sheets.parse_sheet_rows(
        sheets.data_rows(read_table(spark, data_dir, "sheet_rows"))
    )
    return picks.summarize_pick_history(History(spark, data_dir).picks(), sheet_rows)


def shortlist_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forward returns of each report's picks with the market over horizons of 1 to 20 sessions."""
    history = History(spark, data_dir).with_stored_quotes()
    return returns.compute_forward_returns(history.picks(), history.quotes)


def shortlist_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each report's equity and drawdown from buying its picks at the next open. Write trades to a ledger."""
    history = History(spark, data_dir).with_stored_quotes()
    ledger, equity_curves = backtest(materialize(history.picks()), history.quotes)
    equity_curves = equity_curves.withColumnRenamed("session_date", "run_date")
    backtest_dir = resolve_output_dir(spark, output_dir, "backtest")
    DatePartitionedTable(spark, f"{backtest_dir}/trade_ledger", ledger.schema).replace(
        ledger, history.sessions
    )
    equity_table = DatePartitionedTable(
        spark, f"{backtest_dir}/equity_curves", equity_curves.schema
    )
    equity_table.replace(equity_curves, history.sessions)
    return equity_table.read().withColumnRenamed("run_date", "session_date")


def screen_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each screener reads, accepts and shortlists per day, to detect bad captures."""
    return audits.count_screener_stages(History(spark, data_dir))


def screener_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid rows whose one-day price change does not match the exchange's closing prices."""
    history = History(spark, data_dir)
    return audits.find_price_change_mismatches(history.grid_rows, history.quotes)


def trade_exchange_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with exchange quotes: unknown symbols, missing prints, out-of-range prices, excess volume."""
    history = History(spark, data_dir)
    return audits.reconcile_feed(history.prints, history.quotes)


def nonreg_surrounding_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net large-print flow in the week before and after each unusually large negotiated trade."""
    history = History(spark, data_dir)
    return flows.compute_flow_around_picks(
        nonreg.picks(history.quotes, [nonreg.HIGH_RATIO]), history.prints
    )


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's next-session return on its daily imbalance of large buys and sells."""
    history = History(spark, data_dir)
    return impact.fit_price_impact(history.prints, history.quotes)


def next_day_rise_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = BACKTEST_SPLIT,
) -> DataFrame:
    """Train a classifier for next-session price rises on data up to `split`, and score dates from `split` onward."""
    history = History(spark, data_dir)
    predictions = rise.backtest(
        history.prints,
        history.quotes,
        split,
        resolve_output_dir(spark, output_dir, "rise"),
    )
    return predictions.select("run_date", "symbol", "buy_share", "rose", "probability")


def flow_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster daily picks by their recent flow profile. Each run saves its centroids as a new version."""
    profiles = clusters.build_flow_profiles(
        accumulation.get_daily_picks(History(spark, data_dir).grid_rows)
    )
    assignments, centroids = clusters.cluster_profiles(profiles)
    path = f"{resolve_output_dir(spark, output_dir, 'clusters')}/flow_clusters"
    add_edition(centroids, path, get_next_edition(spark, path))
    return assignments


def unusual_activity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbol-days by how far prints, negotiated trades and grid flow deviate from the symbol's baseline."""
    return anomalies.rank_anomalies(
        anomalies.compute_daily_signals(History(spark, data_dir))
    )
