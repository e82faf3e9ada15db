"""Run one analysis of :mod:`logtally.suite` over a data set folder.

    python -m logtally NAME FOLDER [--output PATH] [--master URL] [--checkpoint-dir PATH]
    python -m logtally text_folder_task_reports TEXT_FOLDER --output PATH
    python -m logtally --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logtally import suite
from logtally.session import build_session


def analyses() -> dict:
    return {name: fn for name, fn in inspect.getmembers(suite, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == suite.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"] and name != "logs_where"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logtally", description=__doc__)
    parser.add_argument("name", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output", help="new path for the result as Parquet, or for the reports as text")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit or local)")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job files "
                                                 "(default: spark.checkpoint.dir of the session)")
    parser.add_argument("--list", action="store_true", help="list the analyses")
    args = parser.parse_args(argv)
    known = analyses()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if args.name not in known or not args.folder or not args.output:
        parser.error(f"give an analysis name ({', '.join(sorted(known))}), a folder and --output")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(f"logtally-{args.name}", master=args.master, conf=conf)
    if args.name == "text_folder_task_reports":
        known[args.name](spark, args.folder, args.output)
    else:
        known[args.name](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
