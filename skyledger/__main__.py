"""Run one job from the command line or ``spark-submit``.

    python -m skyledger <job> <root> [--output PATH] [--format parquet] [--show N]

``<job>`` is a function of ``skyledger.jobs`` (``build_report``,
``passenger_spend_summary``, ...) and ``<root>`` the folder holding
``<table>.parquet``.  The result is written to ``--output`` (replacing it) or
its first rows are printed.  Session settings come from ``spark-submit`` or
``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from skyledger import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skyledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here, replacing what is there")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"skyledger-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
