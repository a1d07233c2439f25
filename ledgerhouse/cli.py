"""Build and load the bank's warehouse, report fraud, and run ready-made queries."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgerhouse.fraud.report import FraudScreen
from ledgerhouse.fraud.rules import AmountProbing, LocationJump, SpendSpike, Thresholds
from ledgerhouse.plans import fraud
from ledgerhouse.plans.catalog import QUERIES, writes_tables
from ledgerhouse.session import build_session
from ledgerhouse.sources import compaction
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.sources.tables import DayTable
from ledgerhouse.warehouse import etl, marts, star
from ledgerhouse.warehouse.erasure import erase_expired_accounts
from ledgerhouse.warehouse.extract_load import run_nightly


def build(args: Namespace) -> None:
    """Build the whole warehouse from full inputs."""
    inputs = _build_inputs(args)
    warehouse = star.Warehouse(inputs.spark, args.warehouse)
    star.build_warehouse(
        inputs, warehouse, args.first_day, args.last_day, _build_thresholds(args)
    )


def load(args: Namespace) -> None:
    """Load what has arrived since the last build or load, and refresh the marts."""
    inputs = _build_inputs(args)
    warehouse = star.Warehouse(inputs.spark, args.warehouse)
    batch = warehouse.next_batch(args.until)
    sources = etl.Sources.from_inputs(inputs)
    rules = _build_thresholds(args)
    counts = marts.load_and_refresh(
        sources, warehouse, batch, args.first_day, thresholds=rules
    )
    counts.show(truncate=False)


def erase(args: Namespace) -> None:
    """Erase the personal data of accounts that have expired and are not blocked."""
    erase_expired_accounts(
        star.Warehouse(build_session(), args.warehouse), args.cut_off
    )


def compact(args: Namespace) -> None:
    """Merge the small files of a Parquet table that is stored by day."""
    spark = build_session()
    columns = spark.read.parquet(args.table, mergeSchema=True).schema
    table = DayTable(spark, args.table, columns, args.day, args.sort_by)
    print(f"compacted {len(compaction.compact(table, args.target_bytes))} days")


def report(args: Namespace) -> None:
    """Store the fraud report for some days or for all, straight from the inputs."""
    flags = fraud.fraud_report(
        build_session(), args.inputs, args.warehouse, _build_thresholds(args), args.days
    )
    flags.groupBy("rule").count().show(truncate=False)


def nightly(args: Namespace) -> None:
    """Load new extract files, then update the fraud report and publish it as CSV."""
    inputs = _build_inputs(args)
    screen = FraudScreen.from_inputs(inputs, _build_thresholds(args))
    flags = run_nightly(inputs.spark, args.inbox, args.warehouse, args.date, screen)
    flags.groupBy("rule").count().show(truncate=False)


def query(args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or save them all."""
    options = {"work_dir": args.work_dir} if writes_tables(args.name) else {}
    result = QUERIES[args.name](build_session(), args.inputs, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name:26}{function.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> ArgumentParser:
    inputs = ArgumentParser(add_help=False)
    inputs.add_argument("--inputs", required=True, help="folder with the input tables")
    job = ArgumentParser(add_help=False, parents=[inputs])
    job.add_argument("--warehouse", required=True, help="folder with the stored tables")
    rules = job.add_argument_group("fraud rules")
    rules.add_argument("--jump-minutes", type=_minutes, default=LocationJump.within)
    rules.add_argument("--probing-minutes", type=_minutes, default=AmountProbing.within)
    rules.add_argument("--spike-factor", type=Decimal, default=SpendSpike.factor)

    parser = ArgumentParser(prog="ledgerhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> Callable[..., object]:
        subparser = commands.add_parser(run.__name__, help=run.__doc__, parents=parents)
        subparser.set_defaults(run=run)
        return subparser.add_argument

    day = date.fromisoformat
    moment = datetime.fromisoformat
    option = command(build, job)
    option(
        "--first-day", type=day, required=True, help="the day of the opening balances"
    )
    option(
        "--last-day", type=day, required=True, help="the last day that gets balances"
    )
    option = command(load, job)
    option(
        "--until",
        type=moment,
        required=True,
        help="take what was received up to this time",
    )
    option(
        "--first-day", type=day, required=True, help="the day of the opening balances"
    )
    option = command(erase)
    option("--warehouse", required=True, help="folder with the stored tables")
    option(
        "--cut-off",
        type=moment,
        required=True,
        help="take accounts expired by this time",
    )
    option = command(compact)
    option("table", help="folder of the table")
    option("--day", default="txn_date", help="the date column that it is stored by")
    option("--sort-by", nargs="+", default=(), help="columns to sort each new file by")
    option(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_BYTES,
        help="size of a full file",
    )
    option = command(report, job)
    option("--days", type=day, nargs="+", help="the days to report; all by default")
    option = command(nightly, job)
    option(
        "--inbox",
        required=True,
        help="folder of text extracts, or an archive of their lines",
    )
    option(
        "--date",
        type=day,
        required=True,
        help="take the files delivered up to this day",
    )
    option = command(query, inputs)
    option(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that 'queries' lists",
    )
    option("--work-dir", help="keep the tables that the query stores in this folder")
    option("--output", help="a new folder for the result, as Parquet")
    command(queries)
    return parser


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_inputs(args: Namespace) -> Inputs:
    return Inputs(build_session(), args.inputs)


def _build_thresholds(args: Namespace) -> Thresholds:
    spike = SpendSpike(factor=args.spike_factor)
    return Thresholds(
        LocationJump(args.jump_minutes), AmountProbing(args.probing_minutes), spike
    )
