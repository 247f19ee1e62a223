"""End-to-end nightly run against the live CRM: fetch all entities, store the responses and sync valid snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bronzegate.declarations import Entity
from bronzegate.plans.entity_sync import EntitySync, ScopeParameters, SyncReport
from bronzegate.plans.table_writes import replace_run_rows
from bronzegate.runs import Run
from bronzegate.sources.clients import EntityClient
from bronzegate.sources.services import fetch_entities
from bronzegate.storage.tables import Lakehouse

RESPONSES_TABLE = "crm_responses"


def fetch_and_sync(
    lake: Lakehouse,
    run: Run,
    entities: Sequence[Entity],
    client: EntityClient,
    tenants_df: DataFrame,
    connections: int | None = None,
    scope_parameters: ScopeParameters | None = None,
) -> SyncReport:
    """Fetch and sync the entities of every tenant. ``tenants_df`` needs ``tenant_id`` and any request parameters.

    Every request is logged in ``crm_responses``; failed requests include their ``cause`` and ``error``.
    A failure doesn't block other snapshots, and all failures are included in the report.
    """
    responses = fetch_entities(tenants_df, run, entities, client, connections)
    replace_run_rows(lake.table(RESPONSES_TABLE), responses, run)
    return EntitySync(lake, responses, entities).run(run, scope_parameters)
