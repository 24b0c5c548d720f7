"""Run one job from the command line and save its result as Parquet.

    python -m logfold plans.stations.top_stations_per_phone /data/landed /out/top
    spark-submit --py-files logfold.zip logfold/__main__.py plans.stations.top_stations_per_phone ...

The job is named as ``<module>.<function>`` under ``logfold``; it must take
``(spark, tables_dir)``.  The result goes to a new folder (the run fails if
it exists).  Cluster settings come from spark-submit; ``--large`` adds
``LARGE_INPUT_CONF``.
"""

from __future__ import annotations

import argparse
import importlib

from logfold.session import LARGE_INPUT_CONF, build_session


def resolve(name: str):
    """The function ``logfold.<module>.<function>`` named by ``name``."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a job as <module>.<function>, not {name!r}")
    module = importlib.import_module(f"logfold.{module_name}")
    job = getattr(module, function_name, None)
    if not callable(job):
        raise SystemExit(f"no job {function_name!r} in logfold.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. plans.weblog.top_urls_per_host")
    parser.add_argument("tables_dir", help="folder holding the landed tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--large", action="store_true", help="use the large-input settings")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(conf=LARGE_INPUT_CONF if args.large else None)
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
