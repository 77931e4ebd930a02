"""Data quality checks for the app's event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains.digital import EVENT_COUNT_COLUMNS, OUTCOME_CONDITIONS
from banklake.functions.rules import case_when, holds, literal, is_in
from banklake.operators.columns import project

# Only these journeys include offer views, simulations and customer data submission.
PRODUCT_JOURNEYS = (
    "SIMULACAO_CREDITO",
    "SOLICITACAO_CARTAO",
    "PORTABILIDADE",
    "CONTRATACAO_CREDITO",
)
_IS_PRODUCT_JOURNEY = is_in("journey", PRODUCT_JOURNEYS)

# Conditions under which each event is required or optional in a session.
REQUIRED_EVENT_CONDITIONS = {
    "LOGIN": "true",
    "INICIO_JORNADA": "true",
    "CONCLUIU_JORNADA": OUTCOME_CONDITIONS["completed"],
    "ABANDONOU_JORNADA": OUTCOME_CONDITIONS["abandoned"],
    "ERRO_APP": OUTCOME_CONDITIONS["failed"],
}
OPTIONAL_EVENT_CONDITIONS = {
    "VISUALIZOU_OFERTA": _IS_PRODUCT_JOURNEY,
    "SIMULOU_PRODUTO": _IS_PRODUCT_JOURNEY,
    "ENVIOU_DADOS": f"{_IS_PRODUCT_JOURNEY} AND ({OUTCOME_CONDITIONS['completed']} OR {OUTCOME_CONDITIONS['abandoned']})",
}


def _event_issue_expr(event: str) -> str:
    count_col = EVENT_COUNT_COLUMNS[event]
    is_allowed = holds(
        {**REQUIRED_EVENT_CONDITIONS, **OPTIONAL_EVENT_CONDITIONS}[event]
    )
    return case_when(
        {
            f"{count_col} = 0 AND {REQUIRED_EVENT_CONDITIONS.get(event, 'false')}": "MISSING",
            f"{count_col} > 0 AND NOT {is_allowed}": "UNEXPECTED",
            f"{count_col} > 1": "REPEATED",
        }
    )


def find_event_log_issues(sessions: DataFrame) -> DataFrame:
    """Find missing, repeated or unexpected events in each flattened session, given its journey and outcome.

    Funnel rates are based on event counts, so these sessions distort them.
    """
    stack_args = ", ".join(
        f"{literal(event)}, {count_col}, {_event_issue_expr(event)}"
        for event, count_col in EVENT_COUNT_COLUMNS.items()
    )
    unpivot_expr = f"stack({len(EVENT_COUNT_COLUMNS)}, {stack_args}) AS (event_name, logged, finding)"
    return project(sessions, "session_id", "app_version", unpivot_expr).filter(
        "finding IS NOT NULL"
    )
