"""Command line: build a release from a feed, or validate the newest release.

    python -m nutrispark.cli build FEED_PATH RELEASE_ROOT [--format FORMAT]
    python -m nutrispark.cli validate RELEASE_ROOT

``validate`` prints every check and exits with status 1 when the release
fails (or no complete release exists), so a scheduler can stop publication.
Use ``spark-submit`` with the same arguments on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from nutrispark.operators.quality import validate_release
from nutrispark.plans import release as rp
from nutrispark.plans.deliveries import FORMATS, build_from_files
from nutrispark.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nutrispark")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="clean, normalise and publish a feed")
    build.add_argument("feed", help="feed file or folder: Parquet, JSON Lines, JSON or ZIP archives of JSON")
    build.add_argument("root", help="release root folder")
    build.add_argument("--format", choices=FORMATS, help="default: by the ending of the path, else Parquet")
    check = sub.add_parser("validate", help="run every check on the newest release")
    check.add_argument("root", help="release root folder")
    args = parser.parse_args(argv)

    spark = get_session()
    if args.command == "build":
        published, report = build_from_files(spark, args.feed, args.root, args.format)
        print(f"published {published.path}")
        report.show(truncate=False)
        return 0

    published = rp.latest_release(spark, args.root)
    if published is None:
        print(f"no complete release below {args.root}", file=sys.stderr)
        return 1
    rows = validate_release(spark, published.release, published.food_postings, published.nutrient_postings).collect()
    for row in rows:
        print(f"{'PASS' if row['passed'] else 'FAIL'}  {row['check_name']}")
    verdict = next((r["passed"] for r in rows if r["check_name"] == "release"), False)
    return 0 if verdict else 1


if __name__ == "__main__":
    sys.exit(main())
