"""Command line: run a named job over a folder of source tables.

    python -m tidemark build-and-test <folder>   # exit status 1 when a data test fails
    python -m tidemark run <job> <folder>        # print the job's result
    python -m tidemark list                      # list the job names
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    bt = sub.add_parser("build-and-test", help="build the shop models and run their data tests")
    bt.add_argument("folder")
    run = sub.add_parser("run", help="run one job and show its result")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(catalog.JOBS)))
        return 0

    from tidemark.session import local_session
    spark = local_session()
    if args.command == "build-and-test":
        from tidemark.operators.quality import DataTestFailure
        from tidemark.plans.quality_jobs import build_and_test
        try:
            build_and_test(spark, args.folder, fail_on_error=True).show(truncate=False)
        except DataTestFailure as failure:
            failure.results.show(truncate=False)
            print(f"failed: {', '.join(failure.failed)}", file=sys.stderr)
            return 1
        return 0
    catalog.JOBS[args.job](spark, args.folder).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
