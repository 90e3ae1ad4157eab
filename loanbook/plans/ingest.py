"""Validation of a staged batch, shared by the ingestion jobs.

:class:`IngestionBatch` enriches and classifies the staged rows once and
derives every ingestion output from that one frame: findings, faults,
classification, accepted loans, seeded costs and the summary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from loanbook.operators import ingestion
from loanbook.policy import DEFAULT_CONTEXT, DEFAULT_POLICY, Policy, RunContext
from loanbook.sources.storage import stored
from loanbook.sources.tables import LoanTables


@dataclass
class IngestionBatch:
    tables: LoanTables
    staged: DataFrame | None = None
    book: DataFrame | None = None
    policy: Policy = DEFAULT_POLICY
    ctx: RunContext = DEFAULT_CONTEXT
    # Whether several outputs are wanted, so that what they share is stored.
    several: bool = False
    # The stored rows that ``checked`` gives, if the staged rows have been checked already.
    ready: DataFrame | None = None

    @cached_property
    def staged_rows(self) -> DataFrame:
        return self.staged if self.staged is not None else self.tables["loan_staging"]

    @cached_property
    def enriched(self) -> DataFrame:
        t = self.tables
        return ingestion.enrich(
            self.staged_rows,
            t["property"],
            t["comparable_sales"],
            t["borrower"],
            t["market_rate"],
            t["mapping_file"],
            self.policy,
        )

    @cached_property
    def checked(self) -> DataFrame:
        """The rows with what the rules found, stored once.

        Every output of a run reads the columns that it needs from there, and
        a lost executor does not recompute the joins.
        """
        return self.ready if self.ready is not None else stored(ingestion.checked_rows(self.enriched), "checked")

    @cached_property
    def clashes(self) -> DataFrame:
        """Ids of loadable rows that can't be loaded."""
        book = self.book if self.book is not None else self.tables.get("loan")
        found = ingestion.clashing_ids(self.checked, book)
        return stored(found, "clashes") if self.several else found

    @property
    def classified(self) -> DataFrame:
        return ingestion.classify(self.checked, self.clashes)

    def findings(self, rule_ids=ingestion.RULE_IDS) -> DataFrame:
        """Findings; from the stored rows when a run has written them."""
        if self.ready is None and "checked" not in self.__dict__:
            return ingestion.findings_of(self.enriched, self.ctx.as_of, rule_ids, self.policy)
        return ingestion.findings_of(self.checked.filter("finding_count > 0"), self.ctx.as_of, rule_ids, self.policy)

    def faults(self) -> DataFrame:
        return ingestion.ingestion_faults(self.classified)

    def classification(self) -> DataFrame:
        return ingestion.classify_loans(self.classified)

    def accepted(self) -> DataFrame:
        rows = ingestion.accepted_loans(self.checked, self.clashes, self.ctx)
        return stored(rows, "accepted") if self.several else rows

    def summary(self) -> DataFrame:
        return ingestion.ingestion_summary(self.checked, self.clashes)

    def seeded_costs(self, accepted: DataFrame | None = None) -> DataFrame:
        acc = accepted if accepted is not None else self.accepted()
        return ingestion.seed_foreclosure_costs(acc, self.tables.get("foreclosure_costs"), self.ctx, self.policy)
