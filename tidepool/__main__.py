"""Run one job from the command line.

    python -m tidepool list
    python -m tidepool <job> <tables_dir> [--master local[8]] [--show 20] [--out DIR]

``<job>`` is a job name such as ``pagerank`` or ``trending_words``; the
result is shown, and written as Parquet to ``--out`` when given.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import activity, anagrams, interactions, learn, links, matrices, posts, wordbags
from .session import build_session

MODULES = [links, wordbags, anagrams, interactions, activity, posts, matrices, learn]


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidepool")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; try 'list' ({len(available)} jobs)")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
