"""Command line: run a job profile, or the incremental ingest, over a landing folder.

    python -m tripsmith keyed   --data-dir DIR --zone-lookup FILE --output DIR
    python -m tripsmith rowwise --data-dir DIR --zone-lookup FILE --output DIR
    python -m tripsmith keyed ... --quarantine DIR   (also keep the rejected trips, with reasons)
    python -m tripsmith keyed ... --year 2023 --months 1 2 3   (only those monthly files)
    python -m tripsmith ingest  --data-dir DIR --output DIR --checkpoint DIR
    python -m tripsmith quarantine --data-dir DIR --output DIR --passed DIR
    python -m tripsmith keyed-stream --current-dir DIR --legacy-dir DIR --zone-lookup FILE --output DIR
    python -m tripsmith hourly-stream --current-dir DIR --legacy-dir DIR --output DIR

Streaming commands take every file landed so far and stop (``--keep-running``
polls instead).  The stateful ones read one folder per physical layout and keep
their state in RocksDB, so state larger than memory spills to local disk and is
checkpointed with the job.

Each argument falls back to an environment variable: DATA_DIR, ZONE_LOOKUP,
OUTPUT_DIR, CHECKPOINT_DIR, PASSED_DIR, CURRENT_DIR and LEGACY_DIR; without a
checkpoint folder, a streaming job keeps its progress under the session's
``spark.checkpoint.dir``.  Batch runs size their shuffle partitions
from the total bytes of the listed input files.  Batch runs print their stage row counts as one
JSON line.  The Spark master and resources come from ``spark-submit`` or the
session defaults; ``--master`` overrides them.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession

from tripsmith.plans.jobs import run_keyed, run_rowwise
from tripsmith.sources.landing import list_parquet_sizes, select_month_files

# The dedup shuffles the 11 canonical columns of every valid row: about twice the
# compressed input once decoded.  Each shuffle partition aims at 256 MB.
DECODED_GROWTH = 2
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripsmith", description="Prepare monthly taxi trip files with Spark.")
    p.add_argument(
        "profile", choices=["keyed", "rowwise", "ingest", "quarantine", "keyed-stream", "hourly-stream"]
    )
    p.add_argument("--data-dir", default=os.environ.get("DATA_DIR"), help="landing folder of monthly files")
    p.add_argument("--zone-lookup", default=os.environ.get("ZONE_LOOKUP"), help="zone lookup CSV or Parquet")
    p.add_argument("--output", default=os.environ.get("OUTPUT_DIR"), help="output folder")
    p.add_argument("--checkpoint", default=os.environ.get("CHECKPOINT_DIR"), help="streaming checkpoint folder")
    p.add_argument("--passed", default=os.environ.get("PASSED_DIR"), help="table of trips that passed the checks")
    p.add_argument("--quarantine", default=None, help="keyed runs: also write rejected trips, with reasons, here")
    p.add_argument("--current-dir", default=os.environ.get("CURRENT_DIR"), help="landing folder, current layout")
    p.add_argument("--legacy-dir", default=os.environ.get("LEGACY_DIR"), help="landing folder, older layout")
    p.add_argument("--keep-running", action="store_true", help="poll for new files instead of stopping")
    p.add_argument("--year", type=int, default=None, help="batch runs: take only this year's monthly files")
    p.add_argument(
        "--months", type=int, nargs="+", default=None, help="batch runs: take only these months (1-12)"
    )
    p.add_argument("--master", default=None, help="Spark master, if not given by spark-submit")
    return p


def session(master: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.appName("tripsmith")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(input_bytes: int, minimum: int = 200) -> int:
    """Shuffle partitions for an input of ``input_bytes`` on disk.

    Adaptive execution coalesces small partitions afterwards, so this is an upper
    start that keeps every partition of a 100 TB input near the target size.
    """
    wanted = -(-input_bytes * DECODED_GROWTH // TARGET_PARTITION_BYTES)
    return max(minimum, wanted)


def _required(args) -> list[str]:
    need = {
        "keyed": ["data_dir", "zone_lookup", "output"],
        "rowwise": ["data_dir", "zone_lookup", "output"],
        "ingest": ["data_dir", "output"],
        "quarantine": ["data_dir", "output", "passed"],
        "keyed-stream": ["current_dir", "legacy_dir", "zone_lookup", "output"],
        "hourly-stream": ["current_dir", "legacy_dir", "output"],
    }[args.profile]
    return [n for n in need if not getattr(args, n)]


def _stream(spark: SparkSession, args) -> int:
    from tripsmith.streaming import CURRENT_LAYOUT, LEGACY_LAYOUT, LandingSource
    from tripsmith.streaming import jobs as streams

    once = not args.keep_running
    sources = None
    if args.current_dir:
        sources = [
            LandingSource(args.current_dir, CURRENT_LAYOUT),
            LandingSource(args.legacy_dir, LEGACY_LAYOUT),
        ]
    if args.profile == "ingest":
        query = streams.start_incremental_ingest(
            spark, args.data_dir, args.output, args.checkpoint, available_now=once
        )
    elif args.profile == "quarantine":
        query = streams.start_quarantine(
            spark, args.data_dir, args.output, args.passed, args.checkpoint, available_now=once
        )
    elif args.profile == "keyed-stream":
        query = streams.start_clean_keyed(
            spark, sources, args.zone_lookup, args.output, args.checkpoint, available_now=once
        )
    else:
        query = streams.start_hourly_counts(spark, sources, args.output, args.checkpoint, available_now=once)
    query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    missing = _required(args)
    if missing:
        _parser().error("missing " + ", ".join("--" + m.replace("_", "-") for m in missing))
    if args.quarantine and args.profile != "keyed":
        _parser().error("--quarantine belongs to the keyed profile")
    spark = session(args.master)
    if args.profile not in ("keyed", "rowwise"):
        return _stream(spark, args)
    sizes = list_parquet_sizes(spark, args.data_dir)
    if args.year is not None or args.months is not None:
        chosen = select_month_files(sizes, args.year or 2023, args.months or range(1, 13))
        if not chosen:
            _parser().error("no monthly file matches the chosen year and months")
        sizes = {p: sizes[p] for p in chosen}
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions(sum(sizes.values()))))
    paths = list(sizes)
    if args.profile == "keyed":
        counts = run_keyed(spark, paths, args.zone_lookup, args.output, args.quarantine)
    else:
        counts = run_rowwise(spark, paths, args.zone_lookup, args.output)
    print(json.dumps({"profile": args.profile, "row_counts": counts.__dict__}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
