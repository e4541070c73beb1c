"""Command line: run one report over a folder of hospital tables.

    python -m carelens <report> <data_dir> [--out PATH] [--show N] [--master URL]
                       [--as-of DATE] [--age-group BAND]

Without ``--out`` the first rows are printed; with it the report is written
as Parquet (replacing what was there).  ``--as-of`` and ``--age-group`` set
the date and the age band of reports that use them.  ``python -m carelens --list`` names
the available reports.
"""

from __future__ import annotations

import argparse
import inspect

from carelens import jobs
from carelens.session import build_session


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    reports = available()
    parser = argparse.ArgumentParser(prog="carelens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", choices=sorted(reports))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--as-of", help="date at which ages are measured, such as 2024-06-30")
    parser.add_argument("--age-group", help="age band, such as 31-40")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    options = {name: value for name in ("as_of", "age_group") if (value := getattr(args, name)) is not None}
    for name in options:
        if name not in inspect.signature(reports[args.report]).parameters:
            parser.error(f"{args.report} does not use --{name.replace('_', '-')}")
    spark = build_session(master=args.master)
    result = reports[args.report](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
