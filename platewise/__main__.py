"""Command line: run a warehouse job on Spark.

    spark-submit --py-files platewise.zip --conf spark.checkpoint.dir=<shared folder> \
        platewise/__main__.py build <inputs>
    python -m platewise report restaurant_revenue <inputs> --out <folder>

Commands: ``build`` (all layers), ``refresh`` (landed files, upsert, rebuild),
``history`` (merge customer snapshots), ``checks`` (the scorecard), and
``report NAME`` for any job in ``platewise.plans.reporting`` or
``platewise.plans.analytics``. Results are shown, or written as Parquet with
``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from platewise.plans import analytics, checks, history, landing, reporting, warehouse
from platewise.session import apply_recommended_conf

COMMANDS = {
    "build": warehouse.build_warehouse,
    "refresh": landing.daily_refresh,
    "history": history.apply_customer_snapshots,
    "checks": checks.dq_scorecard,
}


def job_for(command: str, name: str | None):
    if command != "report":
        return COMMANDS[command]
    for module in (reporting, analytics):
        fn = getattr(module, name or "", None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="platewise")
    parser.add_argument("command", choices=[*COMMANDS, "report"])
    parser.add_argument("args", nargs="+", help="[NAME] INPUTS")
    parser.add_argument("--out", help="write the result as Parquet here")
    opts = parser.parse_args(argv)
    name = opts.args[0] if opts.command == "report" else None
    inputs = opts.args[-1]
    spark = SparkSession.builder.appName(f"platewise-{opts.command}").getOrCreate()
    apply_recommended_conf(spark)
    result = job_for(opts.command, name)(spark, inputs)
    if opts.out:
        result.write.mode("overwrite").parquet(opts.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
