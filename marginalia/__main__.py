"""Run one job from the command line.

    python -m marginalia top_authors /data/tables --show 20
    python -m marginalia log_stats_report /data/tables --out /data/results/log_stats
    python -m marginalia dump_file_reports '/raw/dblp*.xml' /raw/stopwords.txt /data/reports

Most jobs take the folder of tables.  Those on raw files take the paths that their functions name.
Without ``--out`` the first ``--show`` rows are printed; with it the whole result is
written as a new version of the Parquet table at that path.
"""

from __future__ import annotations

import argparse
import inspect

from marginalia.plans import bibliography, cells, graph, ingest, logs, lookups, requests, streams
from marginalia.session import clear_intermediates, get_session
from marginalia.sources import versioned

MODULES = (bibliography, lookups, requests, ingest, logs, cells, graph, streams)


def jobs() -> dict:
    """Every public function of the job modules that needs only a session and paths, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation).endswith("DataFrame")
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and next(iter(sig.parameters), None) == "spark" and paths(fn)):
                out[name] = fn
    return out


def paths(job) -> list[str]:
    """Names of the paths that a job needs; none if it needs anything else."""
    needed = [p for p in list(inspect.signature(job).parameters.values())[1:] if p.default is p.empty]
    return [p.name for p in needed] if all(p.name.endswith(("_dir", "_path", "_root")) for p in needed) else []


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="marginalia", description="Run one marginalia job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("paths", nargs="+", help="folder holding <table>.parquet inputs, or the paths of a job on raw files")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result as a new version of this table")
    args = parser.parse_args(argv)
    job = registry[args.job]
    if len(args.paths) != len(paths(job)):
        parser.error(f"{args.job} takes {' '.join(paths(job))}")
    spark = get_session(f"marginalia-{args.job}", master=args.master)
    result = job(spark, *args.paths)
    if args.out:
        print(versioned.publish(result, args.out))
    else:
        result.show(args.show, truncate=False)
    clear_intermediates(spark)


if __name__ == "__main__":
    main()
