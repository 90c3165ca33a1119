"""Jobs whose result plain SQL can state, checked against DuckDB over the same files."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from visalytics import jobs
from visalytics.plans import fees, model, notices, pages, panel, requirements
from visalytics.streaming import jobs as stream_jobs

CASES = {
    "notice_classification": (jobs.notice_classification, notices.NOTICE_CLASSIFICATION_SQL),
    "notice_quarantine": (jobs.notice_quarantine, notices.NOTICE_QUARANTINE_SQL),
    "crawl_summary": (jobs.crawl_summary, notices.CRAWL_SUMMARY_SQL),
    "late_notice_report": (jobs.late_notice_report, notices.LATE_NOTICE_REPORT_SQL),
    "duplicate_notice_report": (jobs.duplicate_notice_report, notices.DUPLICATE_NOTICE_REPORT_SQL),
    "unclassified_phrases": (jobs.unclassified_phrases, notices.UNCLASSIFIED_PHRASES_SQL),
    "notice_code_anomalies": (jobs.notice_code_anomalies, notices.NOTICE_CODE_ANOMALIES_SQL),
    "destination_openness_by_crawl": (jobs.destination_openness_by_crawl, notices.DESTINATION_OPENNESS_BY_CRAWL_SQL),
    "missing_dyad_report": (jobs.missing_dyad_report, notices.MISSING_DYAD_REPORT_SQL),
    "waiver_change_events": (jobs.waiver_change_events, requirements.WAIVER_CHANGE_EVENTS_SQL),
    "waiver_responses": (jobs.waiver_responses, requirements.WAIVER_RESPONSES_SQL),
    "requirement_history": (jobs.requirement_history_batch, requirements.REQUIREMENT_HISTORY_SQL),
    "fetch_failure_report": (jobs.fetch_failure_report, pages.FETCH_FAILURE_REPORT_SQL),
    "crawl_page_latest": (jobs.crawl_page_latest_batch, pages.CRAWL_PAGE_LATEST_SQL),
    "workbook_catalog": (jobs.workbook_catalog, panel.WORKBOOK_CATALOG_SQL),
    "regime_scores_iso3": (jobs.regime_scores_iso3, model.REGIME_SCORES_ISO3_SQL),
    "notice_arrival_monitor": (jobs.notice_arrival_monitor, stream_jobs.NOTICE_ARRIVAL_MONITOR_SQL),
    "fee_table": (jobs.fee_table, fees.FEE_TABLE_SQL),
    "statistics_link_manifest": (jobs.statistics_link_manifest, pages.STATISTICS_LINK_MANIFEST_SQL),
    "link_changes": (jobs.link_changes, pages.LINK_CHANGES_SQL),
    "fee_line_rejects": (jobs.fee_line_rejects, fees.FEE_LINE_REJECTS_SQL),
}


def _duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    actual = job(spark, folder).toPandas()
    expected = _duckdb_over(folder).execute(sql).df()
    assert_same_rows(actual, expected[list(actual.columns)])
