"""Run a job from the command line and write its result.

    spark-submit -m aqualedger <job> <table folder> <output folder> [--format parquet|csv|json]
    python -m aqualedger --list

The job name is one of the functions in ``aqualedger.plans`` (reports, jobs,
streams). The result is written under ``<output folder>/<job>-<as_of date>``
by the executors; nothing is collected on the driver.
"""

from __future__ import annotations

import argparse
import inspect

from aqualedger.plans import jobs, reports, streams
from aqualedger.plans.config import run_config
from aqualedger.session import build_session
from aqualedger.sources.exports import export_report


def registry() -> dict:
    """Every job of the plans modules that needs only (spark, root) and returns a DataFrame, by name."""
    out = {}
    for module in (reports, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            required = [param.name for param in sig.parameters.values() if param.default is param.empty]
            if (fn.__module__ == module.__name__ and required == ["spark", "root"]
                    and sig.return_annotation in ("DataFrame", "'DataFrame'") and not name.startswith("_")):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Run one job and write its result under the output folder."""
    parser = argparse.ArgumentParser(prog="aqualedger")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs_by_name = registry()
    if args.list or not args.job:
        print("\n".join(sorted(jobs_by_name)))
        return
    if args.job not in jobs_by_name or not args.root or not args.out:
        parser.error("give a known job, a table folder and an output folder")
    spark = build_session(app_name=f"aqualedger-{args.job}")
    df = jobs_by_name[args.job](spark, args.root)
    folder = export_report(df, args.out, args.job, run_config(spark).as_of, fmt=args.format)
    print(folder)


if __name__ == "__main__":
    main()
