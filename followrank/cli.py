"""Command line for the whole ranking job.

    python -m followrank.cli top-influencers INPUT [--output ROOT] [--rounds N]
        [--damping D] [--top K] [--partitions P]

Exactly one input path (a file or folder of edge-list text) is accepted;
any other number prints the usage and fails. With ``--output`` the run
keeps ``iteration-0`` .. ``iteration-N`` snapshots and a ``result`` file
under ROOT; the leaders are also printed, best first, as ``id<TAB>rank``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from followrank.plans.jobs import top_influencers


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="followrank")
    sub = p.add_subparsers(dest="command", required=True)
    job = sub.add_parser("top-influencers", help="rank users of an edge-list text dump")
    job.add_argument("input", help="file or folder of '<user> <follower>' lines")
    job.add_argument("--output", help="root folder for snapshots and the result file")
    job.add_argument("--rounds", type=int, default=3)
    job.add_argument("--damping", type=float, default=0.85)
    job.add_argument("--top", type=int, default=5)
    job.add_argument("--partitions", type=int, help="files of each snapshot; default: the session's shuffle partitions")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName("followrank").getOrCreate()
    leaders = top_influencers(
        spark,
        args.input,
        output=args.output,
        rounds=args.rounds,
        damping=args.damping,
        k=args.top,
        partitions=args.partitions,
    )
    for row in leaders.collect():
        print(f"{row['id']}\t{row['rank']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
