"""Run one job over a folder of input tables.

    python -m quarry list
    python -m quarry log_report --root /data/tables --out /data/reports/log_report
    python -m quarry top_kgram --root /data/tables --show 5
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans.catalog import jobs
from quarry.plans.weblog_jobs import read_parsed
from quarry.session import STREAMING_CONF, build_session
from quarry.sources.text import read_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--root", help="folder holding access_log.parquet, track_lines.parquet, ...")
    parser.add_argument("--text", help="instead of --root, for log jobs: a folder of plain text log files")
    parser.add_argument("--parsed", help="instead of --root, for log reports: a table written by log_ingest")
    parser.add_argument("--out", help="write the result here (the folder must not exist)")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing --out folder")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name, fn in table.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    if args.job not in table or not (args.root or args.text or args.parsed):
        parser.error(f"unknown job {args.job!r} or missing --root; try 'list'")
    conf = STREAMING_CONF if args.job.startswith("log_stream_") else None
    spark = build_session(f"quarry {args.job}", args.master, conf)
    source = args.root
    if args.text:
        source = read_lines(spark, args.text).withColumnRenamed("file_path", "log_file")
    elif args.parsed:
        source = read_parsed(spark, args.parsed)
    result = table[args.job](spark, source)
    if args.out:
        mode = "overwrite" if args.overwrite else "errorifexists"
        result.write.mode(mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
