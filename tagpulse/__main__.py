"""Run one job from the command line.

    python -m tagpulse <job> <data_dir> [--master URL] [--show N] [--output PATH] [--store PATH]
    python -m tagpulse live <log folder> --store PATH [--archive PATH] [--once]
    python -m tagpulse forget <master archive> --users ID,ID [--store PATH]

``<job>`` is any job of :mod:`tagpulse.plans` (for example ``refresh_views``,
``batch_user_top_tags``, ``live_tag_counts`` or ``tag_count_drift``); ``--list`` prints
them all. The result is shown, or written as Parquet to ``--output``. ``<data_dir>`` can
also be a raw posts file or a master archive for jobs that read only the master dataset.
Jobs that publish views put them into the store at ``--store``. ``live`` keeps that
store current from the log's files (Parquet, or text with ``--text``) until it is stopped.
``forget`` removes users from the archive and the store, and prints the folders with old copies
that are left to delete.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tagpulse.plans import learning, reports, streams, views
from tagpulse.plans.forget import forget_users
from tagpulse.session import build_session
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.sources.stream import parquet_log_stream, text_line_stream
from tagpulse.streaming.live import start_live_views

MODULES = (views, reports, streams, learning)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                found[name] = fn
    return found


def run_live(spark, log: str, store: str, archive: str | None = None, text: bool = False, once: bool = False) -> None:
    """Keep the views of ``store`` current from ``log``; the restart position lies in the store."""
    stream = text_line_stream(spark, log) if text else parquet_log_stream(spark, log)
    master = MasterArchive(spark, archive) if archive else None
    start_live_views(stream, ViewStore(spark, store), f"{store.rstrip('/')}/stream/checkpoint", once=once, archive=master).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tagpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master URL; the environment's default if omitted")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--store", default=None, help="folder of the view store that batch and live jobs share")
    parser.add_argument("--archive", default=None, help="live: also append the streamed lines to this master archive")
    parser.add_argument("--text", action="store_true", help="live: the log is a folder of text files")
    parser.add_argument("--once", action="store_true", help="live: stop when everything there is has been read")
    parser.add_argument("--users", default=None, help="forget: user ids, separated by commas")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job == "live" and args.data_dir and args.store:
        run_live(build_session(args.master, "tagpulse-live"), args.data_dir, args.store, args.archive, args.text, args.once)
        return 0
    if args.job == "forget" and args.data_dir and args.users:
        spark = build_session(args.master, "tagpulse-forget")
        store = ViewStore(spark, args.store) if args.store else None
        print(*forget_users(MasterArchive(spark, args.data_dir), [int(u) for u in args.users.split(",")], store), sep="\n")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(args.master, f"tagpulse-{args.job}")
    options = {"store_path": args.store} if args.store else {}
    if options and "store_path" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} publishes no view")
    result = available[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
