"""Command line: ``python -m keylog list`` and ``python -m keylog run JOB DATA_DIR OUT_DIR``.

``run`` executes one batch job over a folder of landed topics and writes its result as
Parquet to a new folder ``OUT_DIR`` (``run_*`` jobs write their own set of outputs there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keylog.plans import accounts, balances, buyers, colors, enrichment, profiles, search, topics, words

_MODULES = (words, colors, balances, accounts, profiles, enrichment, buyers, search, topics)


def jobs() -> dict[str, object]:
    """Batch jobs of the form ``(spark, data_dir)`` or ``run_*(spark, data_dir, out_dir)``."""
    found = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if not inspect.isfunction(fn) or fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if name.endswith("_df") or [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            rest = params[2:]
            if name.startswith("run_"):
                if [p.name for p in rest[:1]] == ["out_dir"]:
                    found[name] = fn
            elif all(p.default is not inspect.Parameter.empty for p in rest):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keylog")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*] (default: from spark-submit)")
    args = parser.parse_args(argv)
    found = jobs()
    if args.command == "list":
        for name in sorted(found):
            print(name)
        return 0
    if args.job not in found:
        print(f"unknown job {args.job!r}; see 'python -m keylog list'", file=sys.stderr)
        return 2
    from keylog.session import builder_with_recommended_conf
    from keylog.sources.sinks import write_table

    builder = builder_with_recommended_conf().appName(f"keylog-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    try:
        fn = found[args.job]
        if args.job.startswith("run_"):
            fn(spark, args.data_dir, args.out_dir)
        else:
            write_table(fn(spark, args.data_dir), args.out_dir)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
