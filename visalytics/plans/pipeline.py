"""The staged tables that most analyses read, built once per run and input.

``Pipeline(spark, data_dir)`` reads the raw tables of one data folder and
stages the shared intermediate tables in the checkpoint folder:

* ``workbook_catalog`` landed statistics workbooks
* ``notices_classified`` / ``notice_quarantine`` validated notices
* ``requirement_dyads`` per-crawl dyads, partitioned by crawl
* ``latest_raw_pairs`` latest notice per raw pair
* ``fee_table`` / ``fee_line_rejects`` typed fee survey rows

Each is written once and later jobs scan the stored copy, which cuts lineage
and lets them prune partitions and columns.

Three tables are what every analysis of the study reads.  They are published
together (:mod:`visalytics.sources.snapshots`), from one state of the input and
with one member list:

* ``membership``       bloc members from the latest membership page
* ``rejections``       country-by-year rejection panel, partitioned by year
* ``requirements``     the current bloc-level requirements table
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics.operators import relational as R
from visalytics.plans import fees as fee_plans
from visalytics.plans import maps as map_plans
from visalytics.plans import membership as membership_plans
from visalytics.plans import model as model_plans
from visalytics.plans import notices as notice_plans
from visalytics.plans import pages as page_plans
from visalytics.plans import panel as panel_plans
from visalytics.plans import requirements as req_plans
from visalytics.session import Tables, content_key, source_key, staging_path, state_path
from visalytics.sources.snapshots import Snapshots
from visalytics.sources.storage import path_exists, staged, staged_lines

#: The tables that the published ones are made from, and the layout of the latter.
STUDY_INPUTS = ("notices", "sheet_rows", "crawl_pages", "countries")
STUDY_LAYOUT = "1"


class InvalidTables(ValueError):
    """New study tables break a rule; the ones published before stay in force."""


def check_study_tables(members: DataFrame, rejections: DataFrame, requirements: DataFrame) -> None:
    """Raise if members were not taken out or merged, or if a country pair has two rules."""
    faults = {
        "member codes in rejections": R.keep_members(rejections, "country_iso3", members),
        "member codes as destinations": R.keep_members(requirements, "destination_iso3", members),
        "member codes as nationalities": R.keep_members(requirements, "nationality_iso3", members),
        "repeated pairs in requirements": requirements.groupBy(*req_plans.PAIR).count().where("count > 1"),
    }
    found = [what for what, rows in faults.items() if not rows.isEmpty()]
    if found:
        raise InvalidTables("not published: " + ", ".join(found))


def study_table_report(name: str, table: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row: rows of a table, its distinct codes in all ``codes`` columns together, and rows that lack one."""
    lacking = F.greatest(*[F.col(c).isNull() for c in [*codes, codes[0]]])
    counts = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if(lacking).alias("unresolved"))
    distinct = table.select(F.explode(F.array(*codes)).alias("code")).agg(F.countDistinct("code").alias("countries"))
    return R.attach_row(counts, distinct).select(F.lit(name).alias("table_name"), "rows", "countries", "unresolved")


def member_codes(membership: DataFrame) -> DataFrame:
    return membership.where(membership.iso3_state.isNotNull()).select("iso3_state").distinct()


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        #: The version of the study tables that this object reads, once it has read one.
        self._commit: dict | None = None

    def _staged(self, name, build, partition_by=()):
        return staged(self.spark, staging_path(self.spark, self.data_dir, name), build, partition_by)

    def _is_staged(self, name: str) -> bool:
        """Whether this run has stored the table for the present input."""
        return path_exists(self.spark, f"{staging_path(self.spark, self.data_dir, name)}/_SUCCESS")

    def source_key(self) -> str:
        """Stable short key of the input folder, for long-lived job state."""
        return source_key(self.spark, self.data_dir)

    def stage(self, name, build, partition_by=()):
        """Write a job's result (or report) as a table and return a scan of it."""
        return self._staged(name, build, partition_by)

    def stage_lines(self, name: str, lines: DataFrame, partition_by: Sequence[str]) -> None:
        """Write the one other column of ``lines`` as text files, in a folder per value of ``partition_by``."""
        staged_lines(self.spark, staging_path(self.spark, self.data_dir, name), lines, partition_by)

    # dimension tables -----------------------------------------------------
    def countries(self) -> DataFrame:
        return self.tables.countries

    # the published study tables ---------------------------------------------
    def study_snapshots(self) -> Snapshots:
        return Snapshots(self.spark, state_path(self.spark, f"study_tables/{self.source_key()}"))

    def publish_study_tables(self, latest: Callable[[], DataFrame] | None = None) -> dict:
        """Publish membership, rejections and requirements unless those of the present input are current; the commit.

        ``latest`` gives the latest notice per raw pair if that is known already.
        """
        snapshots = self.study_snapshots()
        while True:
            key = f"{STUDY_LAYOUT}-{content_key(self.spark, self.data_dir, STUDY_INPUTS)}"
            current = snapshots.current()
            if current and current["key"] == key:
                return current
            # A scan keeps the files that it found when it was made.
            inputs = {name: self.tables.read(name) for name in STUDY_INPUTS}
            # Notices that this run has already classified are not cleaned of copies again.
            classified = self.classified() if self._is_staged("notices_classified") else notice_plans.classify_notices(inputs["notices"])
            if key.endswith(content_key(self.spark, self.data_dir, STUDY_INPUTS)):
                break

        def build(write: Callable) -> None:
            table = write("membership", membership_plans.membership_table(inputs["crawl_pages"], inputs["countries"]))
            members = member_codes(table)
            catalog = panel_plans.workbook_catalog(inputs["sheet_rows"])
            write("rejections", panel_plans.rejection_panel(inputs["sheet_rows"], catalog, inputs["countries"], members), ("year",))
            pairs = latest() if latest else req_plans.latest_raw_pairs(classified)
            write("requirements", req_plans.merge_into_bloc(pairs, members))

        def check(read: Callable) -> None:
            check_study_tables(member_codes(read("membership")), read("rejections"), read("requirements"))

        return snapshots.publish(key, build, check)

    def _published(self, name: str) -> DataFrame:
        if self._commit is None:
            self._commit = self.publish_study_tables()
        return self.study_snapshots().read(self._commit, name)

    def membership(self) -> DataFrame:
        return self._published("membership")

    def members(self) -> DataFrame:
        """Distinct non-NULL member codes."""
        return member_codes(self.membership())

    # rejection panel ----------------------------------------------------------
    def workbook_catalog(self) -> DataFrame:
        return self._staged("workbook_catalog", lambda: panel_plans.workbook_catalog(self.tables.sheet_rows))

    def rejection_panel(self) -> DataFrame:
        return self._published("rejections")

    # notices and requirements -----------------------------------------------
    def classified(self) -> DataFrame:
        return self._staged("notices_classified", lambda: notice_plans.classify_notices(self.tables.notices))

    def quarantine(self) -> DataFrame:
        return self._staged("notice_quarantine", lambda: notice_plans.quarantine_notices(self.tables.notices))

    def requirement_dyads(self) -> DataFrame:
        return self._staged(
            "requirement_dyads",
            lambda: req_plans.requirement_dyads(self.classified(), self.members()),
            partition_by=("crawl_id",),
        )

    def latest_raw_pairs(self) -> DataFrame:
        """Latest notice per raw (pre-merge) pair; read by the requirements table and divergence reports."""
        return self._staged("latest_raw_pairs", lambda: req_plans.latest_raw_pairs(self.classified()))

    def requirements(self) -> DataFrame:
        return self._published("requirements")

    def requirements_as_of(self, as_of: str) -> DataFrame:
        return req_plans.requirements_as_of(self.classified(), self.members(), as_of)

    # fees -----------------------------------------------------------------------
    def parsed_fee_lines(self) -> DataFrame:
        return self._staged("fee_lines_parsed", lambda: fee_plans.parse_fee_lines(self.tables.fee_lines))

    def fee_table(self) -> DataFrame:
        return self._staged("fee_table", lambda: fee_plans.accepted_fees(self.parsed_fee_lines()))

    def fee_line_rejects(self) -> DataFrame:
        return self._staged("fee_line_rejects", lambda: fee_plans.rejected_fees(self.parsed_fee_lines()))

    # pages and maps ---------------------------------------------------------------
    def link_manifest(self) -> DataFrame:
        return self._staged("statistics_link_manifest", lambda: page_plans.statistics_link_manifest(self.tables.crawl_pages))

    def map_units(self) -> DataFrame:
        return self._staged("map_units", lambda: map_plans.map_units(self.tables.map_shapes, self.members()))

    # selection model ------------------------------------------------------------------
    def regime_iso3(self) -> DataFrame:
        return model_plans.regime_scores_iso3(self.tables.regime_scores, self.countries())

    def model_frame(self) -> DataFrame:
        return self._staged(
            "model_frame",
            lambda: model_plans.model_frame(
                self.rejection_panel(), self.requirements(), self.regime_iso3(), self.tables.dev_indicators
            ),
        )

    def model_frames_by_year(self) -> DataFrame:
        """Model frames of every panel year (regime scores of the year before), with ``year``."""
        return self._staged(
            "model_frames_by_year",
            lambda: model_plans.model_frames(
                self.rejection_panel(), self.requirements(), self.regime_iso3(), self.tables.dev_indicators
            ),
        )
