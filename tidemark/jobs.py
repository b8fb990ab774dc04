"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the landed tables as ``<name>.parquet``. Jobs that write
(reports, the store, snapshots, stream state) take an optional ``root``: a folder
that later runs replace, upsert or resume. Without one they write under a fresh
run folder inside the cluster's shared folder, ``spark.checkpoint.dir``. They
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import month_label, parse_created
from tidemark.operators import approx, counts, incidents, insights, lifecycle, report, series
from tidemark.operators import bars as bar_ops
from tidemark.plans import price_history, price_report, refresh
from tidemark.sources import csv_folder, price_store, snapshots
from tidemark.sources import requests as req
from tidemark.sources import store as store_io
from tidemark.sources.tables import (
    FETCH_BATCHES,
    NOTEBOOK_FILES,
    NOTEBOOK_LINES,
    PRICE_FILES,
    PRICE_LINES,
    REFRESH_REQUESTS,
    SERVICE_REQUESTS,
    VENDOR_BARS,
    new_run_folder,
    read_table,
    stored,
    temporary_tables,
)

# ---------------------------------------------------------------- inputs


def _files_lines(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, PRICE_FILES), read_table(spark, tables_dir, PRICE_LINES)


def _prices(spark: SparkSession, tables_dir: str, with_source: bool = False) -> DataFrame:
    files, lines = _files_lines(spark, tables_dir)
    return price_store.scan_price_dir(files, lines, with_source=with_source)


def _series_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The source file and line tell repeated rows apart when a ticker is split for skew.
    return _prices(spark, tables_dir, with_source=True)


def _refresh_tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, REFRESH_REQUESTS),
        read_table(spark, tables_dir, FETCH_BATCHES),
        read_table(spark, tables_dir, VENDOR_BARS),
    )


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, SERVICE_REQUESTS)
    return req.clean_requests(req.scan_requests(raw))


def _current(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows of the current version of each request; only report fields and ``keep`` are merged."""
    fields = ("unique_key", "exported_at", "created_date", "complaint_type", "borough", "status")
    raw = read_table(spark, tables_dir, SERVICE_REQUESTS).select(*dict.fromkeys(fields + keep))
    return req.clean_requests(req.scan_requests(req.merge_request_exports(raw)), keep)


def _closings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.with_closing_time(_current(spark, tables_dir, ("closed_date",)))


def _notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = (read_table(spark, tables_dir, t) for t in (NOTEBOOK_FILES, NOTEBOOK_LINES))
    return price_store.scan_prices_strict(files, lines)


# ---------------------------------------------------------------- price store


def scan_price_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean Date, Ticker, Close rows from every readable file in the store root."""
    return _prices(spark, tables_dir)


def scan_prices_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook loader with exact column names; fails on any unfit .csv file."""
    return _notebook(spark, tables_dir)


def price_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store file's normalised column names and read status."""
    return price_store.file_status(read_table(spark, tables_dir, PRICE_FILES))


def price_row_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped lines of readable files with their reason, written as a quarantine table."""
    rejects = price_store.price_row_rejects(*_files_lines(spark, tables_dir))
    path = f"{new_run_folder(spark, 'price_row_rejects')}/quarantine"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Ticker, Date) pairs loaded more than once."""
    return series.duplicate_price_keys(_prices(spark, tables_dir))


def store_ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, first and last date and contributing files per ticker."""
    return series.store_ticker_coverage(_prices(spark, tables_dir, with_source=True))


# ---------------------------------------------------------------- series


def price_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return, 10/30-row moving averages and 10-row volatility per price row."""
    return series.price_metrics(_series_input(spark, tables_dir))


def ticker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total return, five-row return, latest volatility and last close per ticker."""
    return series.ticker_summary(_series_input(spark, tables_dir))


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics row at each ticker's last position."""
    return series.latest_metrics(_series_input(spark, tables_dir))


def weekly_price_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics over each ticker's last close per Monday-starting week."""
    return series.weekly_price_metrics(_prices(spark, tables_dir))


def monthly_ticker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last close, month-over-month return and rows per ticker and month."""
    return series.monthly_ticker_summary(_prices(spark, tables_dir))


def lookback_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker summary over the trailing three months ending at the latest date."""
    return series.lookback_summary(_series_input(spark, tables_dir), months=3)


def market_beta(spark: SparkSession, tables_dir: str, index: str = "ZIDX") -> DataFrame:
    """How strongly and how closely each ticker's daily returns follow the index's."""
    metrics = series.price_metrics(_series_input(spark, tables_dir)).select("Date", "Ticker", "Pct_Change")
    return series.market_beta(stored(metrics, "returns"), index)


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the report's two moving averages would have returned as a trading signal, per ticker."""
    return series.crossover_backtest(_series_input(spark, tables_dir).where(F.col("Close") > 0))


# ---------------------------------------------------------------- report tables


def monthly_return_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tickers ranked by their return within each calendar month."""
    return report.monthly_return_ranking(series.monthly_ticker_summary(_prices(spark, tables_dir)))


def rolling_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each close lies below its ticker's highest close so far."""
    return series.rolling_drawdown(_series_input(spark, tables_dir))


def pivot_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes by date (rows) and ticker (columns); fails on a repeated pair."""
    return report.pivot_close(_prices(spark, tables_dir))


def preview_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows by Ticker, Date, Close."""
    return report.preview_prices(_prices(spark, tables_dir))


def _stored_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The ranking and the colour scale read the summary several times (bounds,
    # median positions, the final join); a reliable checkpoint in the shared
    # folder keeps them from recomputing the per-ticker windows each time.
    return series.ticker_summary(_series_input(spark, tables_dir)).checkpoint(eager=True)


def rank_total_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tickers ranked by total return, NULLs last."""
    return report.rank_total_return(_stored_summary(spark, tables_dir))


def rank_total_return_min_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers with two or more rows ranked by total return."""
    return report.rank_total_return_min_history(_prices(spark, tables_dir))


def return_color_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's total return on the min-median-max colour scale."""
    return report.return_color_scale(_stored_summary(spark, tables_dir))


def format_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker summary with percent and thousands display text."""
    return report.format_summary(series.ticker_summary(_series_input(spark, tables_dir)))


def build_price_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every report table from the store; returns the ticker summary."""
    root = f"{root or new_run_folder(spark, 'build_price_report')}/report"
    with temporary_tables(spark):
        return price_report.build_price_report(spark, _series_input(spark, tables_dir), root)


def report_from_csv_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build every report table from a folder of price CSV files; returns the ticker summary.

    Each file is read by its own header. Files without the needed columns, in sub-folders or of another kind are skipped.
    """
    root = f"{root or new_run_folder(spark, 'report_from_csv_folder')}/report"
    with temporary_tables(spark):
        files, lines = csv_folder.land_price_folder(spark, folder)
        return price_report.build_price_report(spark, price_store.scan_price_dir(files, lines, with_source=True), root)


def notebook_price_overview(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Strict load, then preview, pivot and min-history ranking; returns the ranking."""
    strict = _notebook(spark, tables_dir)
    root = f"{root or new_run_folder(spark, 'notebook_price_overview')}/overview"
    with temporary_tables(spark):
        return price_report.notebook_price_overview(spark, strict, root).ranking


# ---------------------------------------------------------------- refresh


def parse_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised tickers per refresh request."""
    return bar_ops.parse_watchlist(read_table(spark, tables_dir, REFRESH_REQUESTS))


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bars with ticker, local date and a per-download close column."""
    return bar_ops.normalize_bars(
        read_table(spark, tables_dir, VENDOR_BARS), read_table(spark, tables_dir, FETCH_BATCHES)
    )


def _frames(spark: SparkSession, tables_dir: str) -> refresh.RefreshFrames:
    return refresh.refresh_frames(*_refresh_tables(spark, tables_dir))


def filter_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the counting download of each requested ticker."""
    requests, batches, bars = _refresh_tables(spark, tables_dir)
    watchlist = bar_ops.parse_watchlist(requests)
    counting = bar_ops.counting_batches(bars, batches, watchlist)
    return bar_ops.filter_watchlist(bar_ops.normalize_bars(bars, batches), counting)


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested tickers for which no download returned a bar."""
    requests, batches, bars = _refresh_tables(spark, tables_dir)
    return bar_ops.missing_tickers(bar_ops.parse_watchlist(requests), bars, batches)


def filter_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting bars inside each request's trailing period."""
    requests = read_table(spark, tables_dir, REFRESH_REQUESTS)
    return bar_ops.filter_lookback(filter_watchlist(spark, tables_dir), requests)


def _resampled(spark: SparkSession, tables_dir: str, unit: str, label: str) -> DataFrame:
    return bar_ops.resample_close(normalize_bars(spark, tables_dir), unit, label)


def resample_daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last bar's close per download and date."""
    return _resampled(spark, tables_dir, "day", "Date")


def resample_weekly_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last bar's close per download and Monday-starting week."""
    return _resampled(spark, tables_dir, "week", "Week")


def resample_monthly_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last bar's close per download and calendar month."""
    return _resampled(spark, tables_dir, "month", "Month_Start")


def refresh_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the store rows it writes for its requested tickers."""
    requests = read_table(spark, tables_dir, REFRESH_REQUESTS)
    return bar_ops.refresh_rows(filter_lookback(spark, tables_dir), requests)


def refresh_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log per request: requested, downloads, fetched, missing, bars, rows."""
    requests, batches, bars = _refresh_tables(spark, tables_dir)
    f = refresh.refresh_frames(requests, batches, bars)
    written = bar_ops.refresh_rows(
        bar_ops.filter_lookback(
            bar_ops.filter_watchlist(
                f.normalized, bar_ops.counting_batches(bars, batches, f.watchlist)
            ),
            requests,
        ),
        requests,
    )
    return bar_ops.refresh_run_report(requests, f.watchlist, batches, bars, f.missing, written)


def fetch_bars_to_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The store after the latest request replaced its fetched tickers."""
    with temporary_tables(spark):
        return _refresh_store(spark, tables_dir, root or new_run_folder(spark, "fetch_bars_to_store"))


def _refresh_store(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Apply the latest request to the store under ``run`` and list the tickers it got no bars for."""
    result = refresh.fetch_bars_to_store(
        spark, f"{run}/store", _prices(spark, tables_dir), *_refresh_tables(spark, tables_dir)
    )
    _report_missing(spark, run, result.missing)
    return result.store


def _report_missing(spark: SparkSession, run: str, missing: DataFrame) -> None:
    """Replace the table of requested tickers without bars that lies beside the store."""
    version = snapshots.new_version()
    snapshots.write_table(missing, f"{run}/missing", version, "missing_tickers")
    snapshots.commit(spark, f"{run}/missing", version)


def refresh_and_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the store from the latest request, rebuild the report; returns the summary."""
    run = root or new_run_folder(spark, "refresh_and_build")
    with temporary_tables(spark):
        store = _refresh_store(spark, tables_dir, run)
        return price_report.build_price_report(spark, store, f"{run}/report")


def report_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What the scheduled refresh changed in the published report: closes, returns and ranks before and after.

    The report of the store as it stands is published first and replaced by that of the refreshed store. If the
    second one fails, the first stays in force.
    """
    run = root or new_run_folder(spark, "report_changes")
    store, report_root = f"{run}/store", f"{run}/report"
    with temporary_tables(spark):
        store_io.seed_store(spark, store, _prices(spark, tables_dir))
        price_report.build_price_report(spark, store_io.read_store(spark, store), report_root)
        before = snapshots.current_version(spark, report_root)
        refresh_and_build(spark, tables_dir, run)
        return price_report.compare_reports(spark, report_root, before, snapshots.current_version(spark, report_root))


def replay_refresh_schedule(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The store after applying every refresh request in time order."""
    root = f"{root or new_run_folder(spark, 'replay_refresh_schedule')}/store"
    with temporary_tables(spark):
        return refresh.replay_refresh_schedule(
            spark, root, _prices(spark, tables_dir), *_refresh_tables(spark, tables_dir)
        )


def undo_latest_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The store after every refresh request, with the latest one taken back."""
    root = f"{root or new_run_folder(spark, 'undo_latest_refresh')}/store"
    with temporary_tables(spark):
        return refresh.undo_latest_refresh(spark, root, _prices(spark, tables_dir), *_refresh_tables(spark, tables_dir))


def store_refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which refresh request last replaced each ticker's history, and when."""
    return refresh.store_refresh_history(_prices(spark, tables_dir), *_refresh_tables(spark, tables_dir))


def full_price_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The store and all daily downloads as one lasting price history, each date from the newest request that has it."""
    root = f"{root or new_run_folder(spark, 'full_price_history')}/history"
    with temporary_tables(spark):
        closes = price_history.daily_closes(*_refresh_tables(spark, tables_dir))
        return price_history.update_history(spark, root, _prices(spark, tables_dir), closes)


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose close the latest refresh adds, removes or changes."""
    requests, batches, bars = _refresh_tables(spark, tables_dir)
    f = refresh.refresh_frames(bar_ops.latest_request(requests), batches, bars)
    return bar_ops.price_corrections(
        _prices(spark, tables_dir), f.rows.select("Date", "Ticker", "Close"), f.fetched
    )


# ---------------------------------------------------------------- service requests


def scan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported requests with missing-value tokens as NULL."""
    return req.scan_requests(read_table(spark, tables_dir, SERVICE_REQUESTS))


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with all four report fields, parsed creation time and month."""
    return _clean(spark, tables_dir)


def merge_request_exports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current row per request number, upserted into a lasting table."""
    root = f"{root or new_run_folder(spark, 'merge_request_exports')}/current"
    return req.upsert_current_requests(spark, root, read_table(spark, tables_dir, SERVICE_REQUESTS))


def top_complaint_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.top_complaint_types(_clean(spark, tables_dir))


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.monthly_counts(_clean(spark, tables_dir))


def borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.borough_counts(_clean(spark, tables_dir))


def borough_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.borough_share(_clean(spark, tables_dir))


def borough_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.borough_type_counts(_clean(spark, tables_dir))


def top_types_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.top_types_per_borough(_clean(spark, tables_dir))


def monthly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.monthly_type_counts(_clean(spark, tables_dir))


def monthly_borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.monthly_borough_counts(_clean(spark, tables_dir))


def top_types_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.top_types_per_month(_clean(spark, tables_dir))


def type_seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.type_seasonal_profile(_clean(spark, tables_dir))


def service_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.service_request_report(_clean(spark, tables_dir))


def request_report_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The service-request report of a CSV export, as the city publishes it; values may span lines."""
    exports = csv_folder.read_request_exports(spark, path, multi_line=True)
    return counts.service_request_report(req.clean_requests(req.scan_requests(exports)))


def current_borough_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough and type counts over merged current requests (one per request number)."""
    return counts.borough_type_counts(_current(spark, tables_dir))


def borough_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's share of every month's requests."""
    return counts.with_share(counts.monthly_borough_counts(_clean(spark, tables_dir)), ["Month"])


def request_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current requests per creation month and status."""
    return counts.count_by(_current(spark, tables_dir), "Month", "Status")


def request_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which status each request had, from when and until when."""
    exports = read_table(spark, tables_dir, SERVICE_REQUESTS).select("unique_key", "exported_at", "status")
    return lifecycle.request_status_history(req.scan_requests(exports))


def month_end_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests opened, closed and still open at the end of each month."""
    return lifecycle.month_end_backlog(_closings(spark, tables_dir))


def response_times_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests of each complaint type were closed, and the median hours that took."""
    requests = stored(_closings(spark, tables_dir).select("Complaint_Type", "Created_Date", "Closed_Date"), "closings")
    return lifecycle.response_times_by_type(requests)


def request_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where the five most frequent complaint types peak, and how long they take to be closed."""
    requests = _closings(spark, tables_dir).select("Complaint_Type", "Borough", "Created_Date", "Closed_Date")
    return insights.request_insights(stored(requests, "closings"))


def request_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current requests grouped into incidents by complaint type, place and time."""
    return incidents.request_incidents(_current(spark, tables_dir, ("unique_key", "latitude", "longitude")))


def approx_top_complaint_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated five most frequent types from a bounded-memory sketch."""
    return approx.approx_top_k(_clean(spark, tables_dir), "Complaint_Type", k=5)


def approx_distinct_requests_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct request numbers per creation month."""
    scanned = req.scan_requests(read_table(spark, tables_dir, SERVICE_REQUESTS))
    created = parse_created(F.col("created_date"))
    dated = scanned.select("unique_key", month_label(created).alias("Month")).where(
        F.col("Month").isNotNull()
    )
    return approx.approx_distinct_by(dated, "Month", "unique_key", "Requests")


# ---------------------------------------------------------------- streaming


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from tidemark.streaming.common import file_stream, landed_glob

    return file_stream(spark, landed_glob(tables_dir, name), read_table(spark, tables_dir, name))


def _stream_counts(spark: SparkSession, tables_dir: str, job: str, keys: list[str], root: str | None) -> DataFrame:
    from tidemark.streaming import request_counts
    from tidemark.streaming.common import run_to_end

    run = root or new_run_folder(spark, job)
    query = request_counts.start_counts(
        _stream_of(spark, tables_dir, SERVICE_REQUESTS), keys, f"{run}/counts", f"{run}/checkpoint"
    )
    run_to_end(query)
    return request_counts.current_counts(spark, f"{run}/counts")


def stream_monthly_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Monthly request counts maintained by a stream over the exported rows."""
    return _stream_counts(spark, tables_dir, "stream_monthly_counts", ["Month"], root)


def stream_borough_type_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Borough and complaint-type counts maintained by a stream over the exported rows."""
    return _stream_counts(spark, tables_dir, "stream_borough_type_counts", ["Borough", "Complaint_Type"], root)


def stream_price_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Prices loaded by a stream over the file catalog and the files' lines."""
    from tidemark.streaming import price_files
    from tidemark.streaming.common import run_to_end

    run = root or new_run_folder(spark, "stream_price_files")
    query = price_files.start_loading(
        _stream_of(spark, tables_dir, PRICE_FILES),
        _stream_of(spark, tables_dir, PRICE_LINES),
        f"{run}/loaded",
        f"{run}/checkpoint",
    )
    run_to_end(query)
    return price_files.loaded_prices(spark, f"{run}/loaded")


def stream_bars_to_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The store kept current by a stream of requests, downloads and their bars."""
    from tidemark.sources.store import read_store
    from tidemark.streaming import bars_store
    from tidemark.streaming.common import run_to_end

    run = root or new_run_folder(spark, "stream_bars_to_store")
    query = bars_store.start_store_updates(
        spark,
        *[_stream_of(spark, tables_dir, t) for t in (REFRESH_REQUESTS, FETCH_BATCHES, VENDOR_BARS)],
        lambda: _refresh_tables(spark, tables_dir),
        _prices(spark, tables_dir),
        f"{run}/store",
        f"{run}/checkpoint",
    )
    run_to_end(query)
    return read_store(spark, f"{run}/store")
