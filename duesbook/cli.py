"""Clean membership records and reconcile fee payments."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from duesbook.catalog import QUERIES, QUERIES_BY_CATEGORY
from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.reconciliation.job import run_reconciliation
from duesbook.plans.reconciliation.reconcile import MEMBER_KEY
from duesbook.plans.workbooks.reconcile import reconcile_workbook_folder
from duesbook.runtime import build_session
from duesbook.schemas import PAYMENTS
from duesbook.sources.exports import write_workbooks
from duesbook.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="duesbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parser = ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--output",
        type=_folder,
        required=True,
        help="folder in which to replace the outputs",
    )
    job_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="run date as yyyy-mm-dd (default: today)",
    )
    job_parser.add_argument(
        "--payment-key",
        nargs="+",
        choices=PAYMENTS.names,
        default=MEMBER_KEY,
        help="payments that agree in these columns are dropped as repeats (default: member_id)",
    )

    reconcile_cmd = subparsers.add_parser(
        "reconcile", parents=[job_parser], help="reconcile three Parquet tables"
    )
    for name in ("members", "payments", "fees"):
        reconcile_cmd.add_argument(
            f"--{name}", required=True, help="Parquet file or folder"
        )
    reconcile_cmd.add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped run of the same inputs wrote",
    )
    reconcile_cmd.set_defaults(run=_reconcile)

    workbooks_cmd = subparsers.add_parser(
        "workbooks", parents=[job_parser], help="reconcile workbooks, each on its own"
    )
    workbooks_cmd.add_argument(
        "--input", required=True, help="an .xlsx file, or a folder or pattern of them"
    )
    workbooks_cmd.set_defaults(run=_reconcile_workbooks)

    query_cmd = subparsers.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see 'duesbook list'"
    )
    query_cmd.add_argument(
        "--data",
        required=True,
        help="folder with members.parquet, payments.parquet and so on",
    )
    query_cmd.add_argument(
        "--output",
        help="Parquet folder, or a name ending in .xlsx (default: show the first rows)",
    )
    query_cmd.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"run date as yyyy-mm-dd (default: {DEFAULT_AS_OF_DATE})",
    )
    query_cmd.add_argument(
        "--store",
        type=_folder,
        help="folder for the job's own tables (default: scratch space)",
    )
    query_cmd.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="describe the named queries").set_defaults(
        run=_list_queries
    )
    return parser


def _folder(path: str) -> str:
    return path.removesuffix("/")


def _reconcile(options: Namespace) -> None:
    spark = build_session()
    outputs = run_reconciliation(
        members=spark.read.parquet(options.members),
        fees=spark.read.parquet(options.fees),
        payments=spark.read.parquet(options.payments),
        folder=options.output,
        as_of=options.as_of,
        payment_key=options.payment_key,
        resume=options.resume,
    )
    for name, df in outputs.items():
        print(f"{options.output}/{name}: {df.count()} rows")


def _reconcile_workbooks(options: Namespace) -> None:
    run = reconcile_workbook_folder(
        build_session(),
        options.input,
        options.output,
        options.as_of,
        options.payment_key,
    )
    print(f"{run.folder}/accepted: {run.result.count()} result rows")
    for status, count in (
        run.refused.groupBy("status").count().orderBy("status").collect()
    ):
        print(f"{run.folder}/refused: {count} {status}")


def _run_query(options: Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = {
        name: value for name in ("as_of", "store") if (value := getattr(options, name))
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{options.name} takes no --{min(unsupported).replace('_', '-')}"
        )
    result_df = query(build_session(), options.data, **query_kwargs)
    if options.output is None:
        result_df.show()
    elif options.output.endswith(".xlsx"):
        print(write_workbooks(result_df, options.output))
    else:
        print(
            f"{options.output}: {write_table(result_df, options.output).count()} rows"
        )


def _list_queries(_: Namespace) -> None:
    for category, queries in QUERIES_BY_CATEGORY.items():
        print(category)
        for name, query in queries.items():
            print(f"  {name:31}{query.__doc__.splitlines()[0]}")
