"""Command line: run a named flow or the declared data-quality rules.

    python -m terrace flow bronze --source /data/sis --lake /lake --audit /lake/_audit
    python -m terrace flow medallion --source /data/sis --lake /lake --audit /lake/_audit \\
        --batch-id daily_20240731 --resume
    python -m terrace rules --source /data/sis --report /lake/_dq/report

The same module runs under ``spark-submit``; the session takes its master and settings from
the submit command, and ``spark.checkpoint.dir`` must name a folder shared by the cluster.
A failed step or an error-severity rule that does not pass ends the process with status 1.
"""

from __future__ import annotations

import argparse
import sys

from terrace.plans.flows import FLOWS, SOURCE_TABLES, run_flow
from terrace.plans.quality import run_rule_suite
from terrace.session import build_session, ensure_checkpoint_dir
from terrace.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="terrace", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    flow = sub.add_parser("flow", help="run a named flow")
    flow.add_argument("name", nargs="?", default="bronze", help=f"one of {', '.join(FLOWS)} (default bronze)")
    flow.add_argument("--source", required=True, help="folder holding the source tables as <name>.parquet")
    flow.add_argument("--lake", required=True, help="folder the layered tables are written under")
    flow.add_argument("--audit", help="audit table path (no audit events when omitted)")
    flow.add_argument("--batch-id", help="batch id; generated from the clock when omitted")
    flow.add_argument("--resume", action="store_true", help="skip steps this batch already finished")
    rules = sub.add_parser("rules", help="evaluate the declared data-quality rules")
    rules.add_argument("--source", required=True)
    rules.add_argument("--report", required=True, help="where the rule report is written")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"terrace-{args.command}")
    ensure_checkpoint_dir(spark)
    if args.command == "rules":
        try:
            run_rule_suite(spark, args.source, args.report)
        except ValueError as exc:
            print(exc, file=sys.stderr)
            return 1
        return 0
    if args.name not in FLOWS:
        parser.error(f"unknown flow {args.name!r}")
    sources = {t: read_table(spark, args.source, t) for t in SOURCE_TABLES}
    rows = run_flow(spark, args.name, sources, args.lake, args.audit, args.batch_id, args.resume)
    for flow_name, step, order, status, n in rows:
        print(f"{flow_name}\t{order}\t{step}\t{status}\t{'' if n is None else n}")
    return int(any(status not in ("success", "finished") for _, _, _, status, _ in rows))


if __name__ == "__main__":
    sys.exit(main())
