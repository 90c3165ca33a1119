"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder with one Parquet file per input table
(notices, crawl_pages, sheet_rows, fee_lines, countries, map_shapes,
regime_scores, dev_indicators).  Shared intermediate tables are staged by
:class:`visalytics.plans.pipeline.Pipeline` in the session's checkpoint folder.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.operators.ordered import sort_rows
from visalytics.plans import estimates as estimate_plans
from visalytics.plans import fees as fee_plans
from visalytics.plans import maps as map_plans
from visalytics.plans import membership as membership_plans
from visalytics.plans import model as model_plans
from visalytics.plans import network as network_plans
from visalytics.plans import notices as notice_plans
from visalytics.plans import pages as page_plans
from visalytics.plans import panel as panel_plans
from visalytics.plans import profile as profile_plans
from visalytics.plans import rejection as rejection_plans
from visalytics.plans import requirements as req_plans
from visalytics.plans import revisions as revision_plans
from visalytics.plans.pipeline import Pipeline, study_table_report
from visalytics.session import content_key
from visalytics.sources.workbooks import check_workbooks, read_workbooks, summary_figures
from visalytics.streaming import incremental
from visalytics.streaming import jobs as stream_jobs
from visalytics.streaming.landing import ingest_landed_workbooks

_log = logging.getLogger(__name__)


def _p(spark: SparkSession, data_dir: str) -> Pipeline:
    return Pipeline(spark, data_dir)


# the tables that every analysis reads -------------------------------------------

def publish_study_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish membership, rejections and requirements together; row, country and gap counts of each."""
    p = _p(spark, data_dir)
    codes = {
        "membership": (p.membership(), ["iso3_state"]),
        "rejections": (p.rejection_panel(), ["country_iso3"]),
        "requirements": (p.requirements(), ["destination_iso3", "nationality_iso3"]),
    }
    return reduce(DataFrame.unionByName, [study_table_report(name, df, cols) for name, (df, cols) in codes.items()])


# membership, workbooks and the panel ------------------------------------------

def membership_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).membership()


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return membership_plans.membership_changes(p.tables.crawl_pages, p.countries())


def workbook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).workbook_catalog()


def landed_workbook_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sheet rows of every .xlsx workbook landed anywhere below ``landing_dir``."""
    return read_workbooks(spark, landing_dir)


def landed_workbook_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Path and status of the files below ``landing_dir`` that the panel cannot be read from, as a table."""
    files, _ = ingest_landed_workbooks(spark, landing_dir, [C.PANEL_SHEET])
    path = F.concat(F.lit(landing_dir.rstrip("/") + "/"), "path").alias("path")
    return _p(spark, landing_dir).stage("workbook_rejects", lambda: files.where("status <> 'ok'").select(path, "status"))


def workbook_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and summary-sheet profile of every landed file; those that are not 'ok' go to a reject table."""
    p = _p(spark, data_dir)
    files = p.tables.workbook_files.select("file_id", "path", F.unbase64("content_base64").alias("content"))
    checked = p.stage("workbook_file_check", lambda: check_workbooks(files))
    p.stage("workbook_file_rejects", lambda: checked.where("status <> 'ok'").select("file_id", "path", "status"))
    return checked


def workbook_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country figures that a later delivery of the same year's workbook changed."""
    p = _p(spark, data_dir)
    landed = p.tables.workbook_files.select("file_id", "landed_at")
    deliveries = revision_plans.workbook_deliveries(workbook_file_check(spark, data_dir).join(landed, "file_id"))
    files = p.tables.workbook_files.join(deliveries, "file_id", "left_semi")
    figures = summary_figures(files.select("file_id", F.unbase64("content_base64").alias("content")))
    return revision_plans.workbook_revisions(deliveries, figures, p.countries())


def rejection_panel_from_workbooks(spark: SparkSession, landing_dir: str, data_dir: str) -> DataFrame:
    """The rejection panel built from .xlsx workbooks landed below ``landing_dir``.

    Same cleaning as ``rejection_panel``, but the sheet rows come from the
    workbook files themselves instead of pre-extracted cells; country dictionary
    and members come from ``data_dir``.  Only files that are new or changed since
    the last run are opened.  Files that cannot be read are listed in a reject table.
    """
    p = _p(spark, data_dir)
    landed_workbook_rejects(spark, landing_dir)
    files, rows = ingest_landed_workbooks(spark, landing_dir, [C.PANEL_SHEET])
    return panel_plans.rejection_panel(rows, panel_plans.workbook_catalog(files), p.countries(), p.members())


def rejection_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).rejection_panel()


def unresolved_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return panel_plans.unresolved_country_names(p.tables.sheet_rows, p.workbook_catalog(), p.countries())


def rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_plans.rejection_trend(_p(spark, data_dir).rejection_panel())


def rejection_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_plans.rejection_rate_audit(_p(spark, data_dir).rejection_panel())


def workbook_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return panel_plans.workbook_total_check(p.tables.sheet_rows, p.workbook_catalog())


def member_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return panel_plans.member_strictness(p.tables.sheet_rows, p.workbook_catalog())


# rejection analyses ----------------------------------------------------------------

def regional_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return rejection_plans.regional_rejection(p.rejection_panel(), p.requirements())


def regional_rejection_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return rejection_plans.regional_rejection_by_year(p.rejection_panel(), p.requirements())


def region_figure_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = _p(spark, data_dir).stage("regional_rejection", lambda: regional_rejection(spark, data_dir))
    return rejection_plans.region_figure_marks(summary)


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return rejection_plans.region_ranking(p.rejection_panel(), p.requirements())


def rate_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return rejection_plans.rate_band_counts(p.rejection_panel(), p.requirements())


# notices ---------------------------------------------------------------------------

def notice_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).classified()


def notice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).quarantine()


def duplicate_notice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_plans.duplicate_notice_report(_p(spark, data_dir).tables.notices)


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return notice_plans.source_conflicts(p.classified(), p.tables.notices)


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return notice_plans.crawl_summary(p.tables.notices, p.classified())


def late_notice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_plans.late_notice_report(_p(spark, data_dir).tables.notices)


def unclassified_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_plans.unclassified_phrases(_p(spark, data_dir).classified())


def notice_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_plans.notice_code_anomalies(_p(spark, data_dir).classified())


def destination_openness_by_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_plans.destination_openness_by_crawl(_p(spark, data_dir).classified())


def distinct_nationalities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_plans.distinct_nationalities_approx(_p(spark, data_dir).tables.notices)


def missing_dyad_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_plans.missing_dyad_report(_p(spark, data_dir).classified())


# requirements ------------------------------------------------------------------------

def requirement_dyads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).requirement_dyads()


def current_requirements_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).requirements()


def requirements_as_of(spark: SparkSession, data_dir: str, as_of: str = "2020-01-01 00:00:00") -> DataFrame:
    return _p(spark, data_dir).requirements_as_of(as_of)


def member_policy_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return req_plans.member_policy_divergence(p.latest_raw_pairs(), p.members())


def waiver_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_plans.waiver_change_events(_p(spark, data_dir).classified())


def waiver_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_plans.waiver_responses(waiver_change_events(spark, data_dir))


def requirement_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_plans.requirement_history(_p(spark, data_dir).classified())


def missing_rule_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return estimate_plans.missing_rule_estimates(p.requirements(), p.countries())


# fees ----------------------------------------------------------------------------------

def fee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).fee_table()


def fee_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).fee_line_rejects()


def fee_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return fee_plans.fee_distribution(p.fee_table(), p.members(), p.requirements())


def fee_summary_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_plans.fee_summary_by_target(_p(spark, data_dir).fee_table())


def fee_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_plans.fee_quantiles_approx(_p(spark, data_dir).fee_table())


def fee_by_waiver_status(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return fee_plans.fee_by_waiver_status(p.fee_table(), p.members(), p.requirements())


def visa_cost_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return fee_plans.visa_cost_by_income(p.fee_table(), p.members(), p.requirements(), p.tables.dev_indicators)


def fee_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee changes between survey years; lines that do not fit the schema go to a reject table."""
    p = _p(spark, data_dir)
    parsed = p.stage("fee_wave_lines_parsed", lambda: fee_plans.parse_fee_lines(p.tables.fee_wave_lines, also=["survey_year"]))
    p.stage("fee_wave_line_rejects", lambda: fee_plans.rejected_fees(parsed))
    return fee_plans.fee_change_by_year(parsed, p.members())


# waiver network ------------------------------------------------------------------------

def waiver_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_plans.waiver_degree_table(_p(spark, data_dir).requirements())


def bloc_degree_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_plans.bloc_degree_balance(waiver_degree_table(spark, data_dir))


def reciprocity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_plans.reciprocity_gaps(_p(spark, data_dir).requirements())


def country_reciprocity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_plans.country_reciprocity_summary(_p(spark, data_dir).requirements())


def waiver_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_plans.waiver_network_components(_p(spark, data_dir).requirements())


def waiver_network_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waiver network for a graph tool: numbered vertices with their edge counts, in order.

    The vertex table, the edge table and the waivers with an end that has no
    vertex are written beside it.
    """
    p = _p(spark, data_dir)
    named = map_plans.map_unit_centroids(p.tables.map_shapes, p.map_units())
    vertices = p.stage("waiver_network_vertices", lambda: sort_rows(named, ["name"], "vertex_no").select(F.col("vertex_no").cast("int").alias("vertex_no"), "name", "x", "y"))
    located = network_plans.network_edges(p.requirements(), vertices)
    whole = F.col("from_no").isNotNull() & F.col("to_no").isNotNull()
    edges = p.stage("waiver_network_edges", lambda: located.where(whole).select("from_no", "to_no"))
    missing = p.stage("waiver_network_missing_vertices", lambda: located.where(~whole)).count()
    if missing:
        _log.warning("%d waivers with an end that has no vertex; see the waiver_network_missing_vertices table", missing)
    return network_plans.with_edge_counts(vertices, edges).orderBy("vertex_no")


def visa_free_population(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return network_plans.visa_free_population(p.requirements(), p.tables.dev_indicators, p.members())


def waiver_network_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    monthly = p.stage("requirements_by_month", lambda: req_plans.requirements_by_month(p.classified(), p.members()))
    return network_plans.waiver_network_by_month(monthly)


def passport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_plans.passport_rank(_p(spark, data_dir).requirements())


def bloc_waiver_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return network_plans.bloc_waiver_share_by_region(p.requirements(), p.countries())


def waiver_matrix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return network_plans.waiver_matrix_by_region(p.requirements(), p.countries())


def degree_shift(
    spark: SparkSession, data_dir: str, t1: str = "2019-07-01 00:00:00", t2: str = "2020-07-01 00:00:00"
) -> DataFrame:
    p = _p(spark, data_dir)
    r1, r2 = req_plans.requirements_as_of_each(p.classified(), p.members(), [t1, t2])
    return network_plans.degree_shift(network_plans.waiver_degree_table(r1), network_plans.waiver_degree_table(r2))


# stored pages ----------------------------------------------------------------------------

def statistics_link_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).link_manifest()


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return page_plans.link_changes(p.tables.crawl_pages, p.link_manifest())


def workbook_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return page_plans.workbook_fetch_plan(p.tables.crawl_pages, p.link_manifest(), p.tables.sheet_rows)


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plans.fetch_failure_report(_p(spark, data_dir).tables.crawl_pages)


def crawl_page_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plans.crawl_page_latest(_p(spark, data_dir).tables.crawl_pages)


def extract_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plans.extract_page_tables(_p(spark, data_dir).tables.crawl_pages)


# maps ------------------------------------------------------------------------------------

def map_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).map_units()


def dissolved_map_units(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return map_plans.dissolved_map_units(p.tables.map_shapes, p.map_units())


def map_unit_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return map_plans.map_unit_centroids(p.tables.map_shapes, p.map_units())


def rejection_map_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    units = p.map_units().where("variant = 'rejection_map'")
    return rejection_plans.rejection_map_classes(units, p.rejection_panel(), p.requirements())


def land_border_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return map_plans.land_border_rules(p.tables.map_shapes, p.map_units(), p.requirements())


def waiver_map_status(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return map_plans.waiver_map_status(p.map_units(), p.requirements())


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both maps of the study as GeoJSON features; each map's features are also written as text, one a line."""
    p = _p(spark, data_dir)
    layers = p.stage("map_layers", lambda: map_plans.map_layers(
        rejection_map_classes(spark, data_dir), waiver_map_status(spark, data_dir), dissolved_map_units(spark, data_dir)
    ))
    p.stage_lines("map_layer_features", layers.select("map_name", "feature"), ["map_name"])
    return layers


def bloc_waiver_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located bloc edges; edge ends without a vertex are written to a report table."""
    p = _p(spark, data_dir)
    vertices = map_plans.map_unit_centroids(p.tables.map_shapes, p.map_units())
    edges = p.stage("bloc_waiver_edges", lambda: map_plans.bloc_waiver_edges(p.requirements(), vertices))
    missing = p.stage("bloc_waiver_edges_missing_vertices", lambda: map_plans.edges_without_vertex(edges))
    count = missing.count()
    if count:
        _log.warning("%d edge ends without a vertex; see the bloc_waiver_edges_missing_vertices table", count)
    return edges


# selection model ---------------------------------------------------------------------------

def regime_scores_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return model_plans.regime_scores_iso3(p.tables.regime_scores, p.countries())


def indicators_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    codes = p.rejection_panel().where("year = 2019 AND country_iso3 IS NOT NULL").select("country_iso3")
    return model_plans.indicators_wide(p.tables.dev_indicators, codes)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).model_frame()


def selection_probit(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_plans.selection_probit(spark, _p(spark, data_dir).model_frame())


def heckman_two_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_plans.heckman_two_step(spark, _p(spark, data_dir).model_frame())


def selection_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    fit = model_plans.selection_model_fit(spark, p.model_frame())
    return p.stage("selection_model_coefficients", lambda: fit)


def expected_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_plans.expected_rejection_rates(_p(spark, data_dir).model_frame(), selection_model_fit(spark, data_dir))


def selection_model_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return model_plans.selection_model_by_year(spark, p.model_frames_by_year())


def rejection_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_plans.rejection_fixed_effects(spark, _p(spark, data_dir).model_frames_by_year())


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return profile_plans.country_profile(
        p.countries(), p.rejection_panel(), p.requirements(),
        regime_scores_iso3(spark, data_dir), p.tables.dev_indicators,
    )


# streaming and incremental jobs ---------------------------------------------------------

def current_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new notices into the stored pairs and publish the bloc-level table that all analyses read."""
    p = _p(spark, data_dir)
    pairs = stream_jobs.latest_raw_pairs_stream(spark, p.tables.path("notices"))
    p.publish_study_tables(lambda: pairs)
    return p.requirements()


def crawl_page_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return stream_jobs.crawl_page_latest_stream(spark, p.tables.path("crawl_pages"))


def notice_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return stream_jobs.notice_arrival_monitor_stream(spark, p.tables.path("notices"))


def incremental_panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored panel with newly landed or changed workbooks; return the whole panel."""
    p = _p(spark, data_dir)
    return incremental.incremental_panel_ingest(
        spark, p.source_key(), p.tables.sheet_rows, p.countries(), p.members(), content_key(spark, data_dir, ("sheet_rows", "countries", "crawl_pages"))
    )


def requirement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new notices into the stored policy history of each pair; return the history."""
    return stream_jobs.requirement_history_stream(spark, _p(spark, data_dir).tables.path("notices"))
