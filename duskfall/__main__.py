"""Command line for the jobs: ``python -m duskfall <command> ...``.

    ingest        LANDING BRONZE CHECKPOINT            stream unseen files into bronze
    refresh       LANDING TARGET                       ingest new files, publish every layer
    full-refresh  LANDING TARGET                       the same from all present files
    timeline      TARGET EPISODE [--phase LABEL]       show an episode of the published timeline
    query         NAME FOLDER [--rows N] [--out PATH]  run a query over record tables

``refresh`` and ``full-refresh`` take ``--register silver=CATALOG.SCHEMA`` (also ``bronze`` and
``gold``) to list a layer's tables in the session catalog, and ``--inputs CATALOG.SCHEMA`` for the
names by which the performance tables read their records.

Session settings come from the usual Spark configuration (spark-submit, spark-defaults);
the jobs' recommended settings are applied where they are unset.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from duskfall.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName("duskfall")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _layer_namespace(text: str) -> tuple[str, str]:
    layer, _, namespace = text.partition("=")
    if layer not in ("bronze", "silver", "gold") or not namespace:
        raise argparse.ArgumentTypeError("expected a layer and its schema: gold=CATALOG.SCHEMA")
    return layer, namespace


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="duskfall", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest")
    ingest.add_argument("landing")
    ingest.add_argument("bronze")
    ingest.add_argument("checkpoint")
    ingest.add_argument("--files-per-batch", type=int, default=10_000)
    for name in ("refresh", "full-refresh"):
        job = sub.add_parser(name)
        job.add_argument("landing")
        job.add_argument("target")
        job.add_argument("--min-games", type=int, default=20)
        job.add_argument("--register", action="append", default=[], type=_layer_namespace)
        job.add_argument("--inputs")
    timeline = sub.add_parser("timeline")
    timeline.add_argument("target")
    timeline.add_argument("episode", type=int)
    timeline.add_argument("--phase", help="a phase label such as 'Night 2'")
    query = sub.add_parser("query")
    query.add_argument("name")
    query.add_argument("folder")
    query.add_argument("--rows", type=int, default=20)
    query.add_argument("--out", help="write the whole result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "ingest":
        from duskfall.streaming.ingest import run_ingest
        run_ingest(spark, args.landing, args.bronze, args.checkpoint, args.files_per_batch)
    elif args.command in ("refresh", "full-refresh"):
        from duskfall.plans import publish
        job = publish.full_refresh if args.command == "full-refresh" else publish.refresh_from_landing
        job(spark, args.landing, args.target, args.min_games, namespaces=dict(args.register),
            inputs=args.inputs).show(truncate=False)
    elif args.command == "timeline":
        from duskfall.plans.publish import current, stored_timeline
        version = current(spark, args.target)
        if version is None or version.folder is None:
            parser.error(f"nothing is published at {args.target}")
        episode = stored_timeline(spark, version.folder, args.episode, args.phase)
        episode.show(episode.count(), truncate=False)
    else:
        from duskfall import queries
        job = getattr(queries, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name!r}")
        result = job(spark, args.folder)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
