"""The daily reporting pipeline as a chain of lazy DataFrames.

``CaseReport`` wires the operators together once; each property is a
DataFrame whose plan Catalyst optimises as a whole when an action runs.
Nothing is collected: queries, audits and the published reports all read
the same lazily built intermediates.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from caseflow.config import DEFAULT, RuleConfig
from caseflow.operators import cleaning, linking, reports, resolution
from caseflow.sources.tables import Feeds


class CaseReport:
    """Intermediate tables of one reporting run.

    ``vendor_clean`` may be given directly (the staged vendor table) or is
    derived from the raw vendor feed and county lists; with neither, the run
    uses registry rows only.
    """

    def __init__(self, feeds: Feeds, cfg: RuleConfig = DEFAULT,
                 vendor_clean: DataFrame | None = None, use_vendor: bool = True):
        self.feeds = feeds
        self.cfg = cfg
        self._vendor_clean = vendor_clean
        self.use_vendor = use_vendor

    # ---- cleaned feeds -------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return cleaning.clean_registry(self.feeds.registry, self.cfg)

    @cached_property
    def labs(self) -> DataFrame:
        return cleaning.clean_labs(self.feeds.labs, self.cfg)

    @cached_property
    def vendor(self) -> DataFrame | None:
        if not self.use_vendor:
            return None
        if self._vendor_clean is not None:
            return self._vendor_clean
        f = self.feeds
        if f.vendor is None or f.cities is None or f.zips is None:
            return None
        return cleaning.clean_vendor(f.vendor, f.cities, f.zips)

    @cached_property
    def address_review(self) -> DataFrame:
        f = self.feeds
        return cleaning.address_review(f.vendor, f.cities, f.zips)

    # ---- linking -------------------------------------------------------
    @cached_property
    def vendor_only(self) -> DataFrame | None:
        if self.vendor is None:
            return None
        return linking.vendor_only(self.vendor, self.registry)

    @cached_property
    def linked(self) -> DataFrame:
        return linking.link_labs(self.registry, self.labs, self.cfg)

    @cached_property
    def linked_status(self) -> DataFrame:
        return linking.derive_case_status(self.linked, self.cfg)

    @cached_property
    def combined(self) -> DataFrame:
        return linking.combine_sources(self.linked_status, self.vendor_only, self.cfg)

    def combined_with(self, payload) -> DataFrame:
        """Combined rows carrying extra registry or lab columns."""
        return linking.combined_records(self.linked_status, self.vendor_only, payload, self.cfg)

    # ---- resolution ----------------------------------------------------
    @cached_property
    def person_status(self) -> DataFrame:
        return resolution.person_status(self.combined)

    @cached_property
    def persons(self) -> DataFrame:
        return resolution.one_record_per_person(self.combined)

    @cached_property
    def reportable(self) -> DataFrame:
        return resolution.reportable_persons(self.persons)

    @cached_property
    def reportable_wide(self) -> DataFrame:
        """Reportable people with the split-by columns of their chosen record.

        All split-by columns take part in the tie-break, in one fixed order,
        so every breakdown reads the same chosen record.
        """
        payload = linking.PAYLOAD_COLUMNS
        chosen = resolution.chosen_records(self.combined_with(payload), payload=payload)
        return resolution.reportable_persons(chosen)

    def reportable_with(self, payload) -> DataFrame:
        """Reportable people with some split-by columns of their chosen record."""
        keep = [c for c in self.reportable_wide.columns if c not in linking.PAYLOAD_COLUMNS or c in payload]
        return self.reportable_wide.select(*keep)

    # ---- reports -------------------------------------------------------
    @cached_property
    def cases_by_date(self) -> DataFrame:
        return reports.cases_by_date(self.reportable)

    @cached_property
    def turnaround(self) -> DataFrame:
        return reports.turnaround_stats(self.reportable)
