"""Run one named job from the command line, e.g. with spark-submit.

    spark-submit --py-files orderlens.zip orderlens/__main__.py rfm_customer_segments /data/orders --output /data/out/rfm
    python -m orderlens segment_weights /data/orders --show

The result is written as Parquet (``--output``), or as a CSV data set with a
header (``--csv``), or its first rows are printed (``--show``). ``validate_tables``
exits with status 1 when a check fails. The session comes from the
environment (spark-submit or a local default) with the recommended settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens.plans import delivery, profiling, publishing, quality, reports, retention, scoring, segments
from orderlens.session import build_session
from orderlens.sources import csv
from orderlens.streaming import monthly_orders, reviews_by_delivery, rfm_segments

MODULES = (scoring, segments, retention, delivery, profiling, quality, publishing, reports)
STREAMS = {
    "streaming_monthly_orders": monthly_orders.streaming_monthly_orders,
    "streaming_reviews_by_delivery": reviews_by_delivery.streaming_reviews_by_delivery,
    "streaming_rfm_segments": rfm_segments.streaming_rfm_segments,
}


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir)."""
    found = dict(STREAMS)
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each raw table")
    out = parser.add_mutually_exclusive_group(required=True)
    out.add_argument("--output", help="write the result as Parquet to this new folder")
    out.add_argument("--csv", help="write the result as a CSV data set to this new folder")
    out.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)

    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    elif args.csv:
        csv.write_csv(result, args.csv)
    else:
        result.show(50, truncate=False)
    if args.job == "validate_tables" and not result.first()["passed"]:
        sys.exit("some checks failed")


if __name__ == "__main__":
    main()
