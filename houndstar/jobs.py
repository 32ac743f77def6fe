"""Command-line entry for scheduled runs, for use with spark-submit.

    spark-submit houndstar/jobs.py refresh --data /landing --warehouse /warehouse --environment prod
    spark-submit houndstar/jobs.py ingest --data /landing --warehouse /warehouse
    spark-submit houndstar/jobs.py build --data /landing --warehouse /warehouse --environment prod
    python -m houndstar.jobs stream-ingest --data /landing --warehouse /warehouse

``refresh`` is the whole daily run: ``ingest`` loads new landed payloads once,
``build`` builds the models from a raw table among the inputs, runs the checks
and publishes only when they pass (exit status 1 when the gate blocks),
``stream-ingest`` catches up the continuous ingest from its
checkpoint. The data folder holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import os
import sys

from houndstar.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="houndstar")
    parser.add_argument("job", choices=["refresh", "ingest", "build", "stream-ingest"])
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--warehouse", required=True, help="folder of the raw table, archive and marts")
    parser.add_argument("--environment", default="dev", help="namespace of the published marts")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "ingest":
        from houndstar.plans.ingest import Warehouse, run_ingest
        from houndstar.sources.tables import read_table

        appended = run_ingest(read_table(spark, args.data, "breed_payloads"), Warehouse(args.warehouse))
        print(f"appended {appended.count()} rows")
        return 0
    if args.job in ("build", "refresh"):
        from houndstar.plans.build import QualityGateError, build_check_publish, refresh_warehouse

        try:
            (refresh_warehouse if args.job == "refresh" else build_check_publish)(spark, args.data, args.warehouse, args.environment, fail_on_block=True).count()
        except QualityGateError as err:
            print(err, file=sys.stderr)
            return 1
        return 0
    from houndstar.plans.ingest import Warehouse
    from houndstar.streaming.common import run_available, table_stream
    from houndstar.streaming.payloads import ingest_stream

    run_available(ingest_stream(table_stream(spark, args.data, "breed_payloads"), Warehouse(args.warehouse),
                                os.path.join(args.warehouse, "_stream_checkpoint")))
    return 0


if __name__ == "__main__":
    sys.exit(main())
