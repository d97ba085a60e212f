"""Command line: ``python -m tessera <job> ...`` (or through spark-submit).

    top-ads INPUT [--format text|parquet] [--output DIR] [--k 3] [--strict]
    word-count INPUT OUTPUT [--format text|parquet]

INPUT is a folder or file of log lines. Results are written as Parquet to an
output folder that must not exist yet; top-ads also prints how many lines were
left out.
"""

from __future__ import annotations

import argparse
import sys

from tessera.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tessera")
    jobs = parser.add_subparsers(dest="job", required=True)

    top = jobs.add_parser("top-ads", help="top ads per province from a click log")
    top.add_argument("input")
    top.add_argument("--format", default="text", choices=["text", "parquet"])
    top.add_argument("--output")
    top.add_argument("--k", type=int, default=3)
    top.add_argument("--strict", action="store_true", help="fail on a line with fewer than five fields")

    wc = jobs.add_parser("word-count", help="count single-space tokens of text lines")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--format", default="text", choices=["text", "parquet"])

    args = parser.parse_args(argv)
    spark = build_session()
    from tessera.sources.files import read_lines

    if args.job == "top-ads":
        from tessera.plans.clicks import rank_ads

        top_df, report = rank_ads(read_lines(spark, args.input, args.format), k=args.k, strict=args.strict)
        if args.output:
            top_df.write.parquet(args.output)
        else:
            top_df.orderBy("province", "rnk").show(2**31 - 1, truncate=False)
        stats = report.get
        print(f"lines {stats['lines']}, left out for fewer than five fields {stats['short_lines']}", file=sys.stderr)
    elif args.job == "word-count":
        from tessera.plans.text import run_word_count

        run_word_count(spark, args.input, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
