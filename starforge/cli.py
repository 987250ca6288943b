"""Run one query or job from the command line.

    python -m starforge.cli top_ports --root /data/raw --show 10
    python -m starforge.cli songplays_keyed --root /data/raw --write /data/star/songplays
    spark-submit --py-files starforge.zip starforge/cli.py build_arrivals_lake --root /data/raw --out /data/lake/arrivals

Queries are looked up by name in ``starforge.plans`` (music, arrivals, jobs).
``--out`` is passed to jobs that write tables; ``--write`` stores a query's
result as Parquet (replacing that folder); ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starforge.plans import arrivals, jobs, music

MODULES = (music, arrivals, jobs)


def find(name: str):
    """The runnable query or job ``name`` (a function of ``(spark, root, ...)``) from the plans modules."""
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown query: {name}")


def parse_params(fn, items: list[str]) -> dict:
    """``NAME=VALUE`` pairs converted to the type of the query's default for NAME."""
    params = inspect.signature(fn).parameters
    out = {}
    for item in items:
        name, _, value = item.partition("=")
        if name not in params or name in ("spark", "root"):
            raise SystemExit(f"{fn.__name__} has no parameter {name}")
        default = params[name].default
        out[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named query or job, then store, show or just execute its result."""
    ap = argparse.ArgumentParser(description="Run a starforge query or job.")
    ap.add_argument("name", help="query or job name, e.g. top_ports or build_music_lake")
    ap.add_argument("--root", required=True, help="folder holding the raw tables as <name>.parquet")
    ap.add_argument("--out", help="output folder for jobs that write tables")
    ap.add_argument("--write", help="store the result as Parquet in this folder")
    ap.add_argument("--show", type=int, default=0, help="print this many result rows")
    ap.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                    help="query parameter, e.g. year=2017 or k=5 or hour=2018-11-15T12")
    args = ap.parse_args(argv)

    fn = find(args.name)
    spark = SparkSession.builder.appName(f"starforge-{args.name}").getOrCreate()
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    kwargs.update(parse_params(fn, args.param))
    df = fn(spark, args.root, **kwargs)
    if args.write:
        df.write.mode("overwrite").parquet(args.write)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.write and not args.show:
        df.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
