"""Run one job over a data folder from the command line.

    python -m flowlens JOB DATA_DIR [--out PATH] [--format parquet|json|csv] [--show N]
    spark-submit flowlens/__main__.py JOB DATA_DIR ...

Without ``--out`` the first ``--show`` rows (default 20) are printed; with it
the whole result is written in one distributed write.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from flowlens.plans import detections, flows, messages, models
from flowlens.session import build_session
from flowlens.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every public job function of the form ``job(spark, data_dir, ...)``."""
    found = {}
    for module in (flows, messages, detections, models, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            gives_table = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if params[:2] == ["spark", "data_dir"] and gives_table:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="flowlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB",
                        help="one of: " + ", ".join(sorted(jobs)))
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = build_session(f"flowlens-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
