"""Registry of named queries: functions that take ``(spark, data_dir)`` and run one job over a folder of tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from duesbook.plans.audit import queries as audit
from duesbook.plans.billing import queries as billing
from duesbook.plans.learning import queries as learning
from duesbook.plans.ledger import queries as ledger
from duesbook.plans.matching import queries as matching
from duesbook.plans.reconciliation import queries as reconciliation
from duesbook.plans.register import queries as register
from duesbook.plans.steps import queries as steps
from duesbook.plans.upkeep import queries as upkeep
from duesbook.plans.workbooks import queries as workbooks
from duesbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def _get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: f
        for name, f in functions.items()
        if f.__module__ == module.__name__ and name[0] != "_"
    }


QUERIES_BY_CATEGORY: dict[str, dict[str, Query]] = {
    "reconciliation": _get_module_queries(reconciliation),
    "workbooks": _get_module_queries(workbooks),
    "register": _get_module_queries(register),
    "ledger": _get_module_queries(ledger),
    "billing": _get_module_queries(billing),
    "audit": _get_module_queries(audit),
    "upkeep": _get_module_queries(upkeep),
    "streaming": _get_module_queries(streaming),
    "matching": _get_module_queries(matching),
    "learning": _get_module_queries(learning),
    "steps": _get_module_queries(steps),
}
QUERIES: dict[str, Query] = {
    name: query
    for queries in QUERIES_BY_CATEGORY.values()
    for name, query in queries.items()
}
