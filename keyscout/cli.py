"""Command line for scheduled runs.

    python -m keyscout discover /data/estate --store hdfs:///keyscout/prod
    python -m keyscout audit /data/estate --store hdfs:///keyscout/prod --strict
    python -m keyscout profile /data/estate --approx
    python -m keyscout databases sales=jdbc:sqlserver://... hr=jdbc:postgresql://... --user reader

With ``spark-submit``, ship the package (``--py-files keyscout.zip``) and submit a two-line script
that calls :func:`main`.

With ``--store`` the profile and the published edges live in that folder across runs, so each run
merges into the previous profile (unchanged rows keep their load time) and replaces the published
edges only when the new ones are complete. ``audit`` checks the edges that the store has published,
as they are, and discovers them only where there are none. Without a store, a fresh folder under
``spark.checkpoint.dir`` is used.

``databases`` reads live databases instead of an estate folder: their own catalogs say which keys
there are, and they count the values themselves. The password comes from ``KEYSCOUT_PASSWORD``.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys
import uuid

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyscout", description="Key profiling and lookup-table discovery.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in (("discover", "profile, link, score and classify; publish the edges"),
                       ("audit", "report candidates without a usable mapping, from the store's published edges if it has any"),
                       ("profile", "profile the registered tables only")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("estate", help="folder with the registry, catalogs, mappings and source tables")
        cmd.add_argument("--store", help="folder keeping the profile and published edges between runs")
        cmd.add_argument("--database", default="fieldops", help="database whose tables the folder holds")
        cmd.add_argument("--allow", nargs="+", default=["fieldops", "fieldops_archive"],
                         help="databases that may be profiled (exact names)")
        cmd.add_argument("--cross-schema", action="store_true", help="link keys across schemas of a database")
        cmd.add_argument("--enabled-only", action="store_true", help="use enabled registry rows only")
    sub.choices["audit"].add_argument("--strict", action="store_true",
                                      help="distinct keys; empty wish lists count as missing; write the text report")
    sub.choices["profile"].add_argument("--approx", action="store_true",
                                        help="estimate distinct counts with sketches instead of counting exactly")
    cmd = sub.add_parser("databases", help="profile live databases, then link, score and classify their keys; publish the edges")
    cmd.add_argument("databases", nargs="+", metavar="NAME=URL", help="JDBC addresses")
    cmd.add_argument("--driver", help="class of the JDBC driver")
    cmd.add_argument("--user")
    cmd.add_argument("--store", help="folder keeping the profile and published edges between runs")
    cmd.add_argument("--cross-schema", action="store_true", help="link keys across schemas of a database")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName(f"keyscout-{args.command}").getOrCreate()
    try:
        return _run(spark, args)
    finally:
        if existing is None:
            spark.stop()


def _run_databases(spark: SparkSession, args: argparse.Namespace) -> int:
    from keyscout.config import DiscoveryConfig
    from keyscout.plans import databases, discovery
    from keyscout.plans.store import TableStore
    from keyscout.sources import fs
    from keyscout.sources.databases import Database

    settings = {"driver": args.driver, "user": args.user, "password": os.environ.get("KEYSCOUT_PASSWORD")}
    settings = {name: value for name, value in settings.items() if value}
    store = TableStore(spark, args.store or fs.fresh_folder(spark, "keyscout"))
    config = DiscoveryConfig(link_scope="database" if args.cross_schema else "schema")
    listed = [Database(*entry.split("=", 1), settings) for entry in args.databases]
    edges = databases.discover_lookups(spark, listed, config, store)
    edges.groupBy("lookup_class").count().orderBy("lookup_class").show()
    print(f"published: {store.current_version(discovery.EDGES_TABLE)}")
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.command == "databases":
        return _run_databases(spark, args)
    from keyscout.config import DiscoveryConfig
    from keyscout.operators import audit, profile
    from keyscout.plans import discovery, jobs
    from keyscout.plans.store import TableStore
    from keyscout.sources import fs

    config = DiscoveryConfig(allowed_databases=tuple(args.allow),
                             link_scope="database" if args.cross_schema else "schema",
                             enabled_only=args.enabled_only)
    estate = discovery.folder_estate(spark, args.estate, args.database)
    store = TableStore(spark, args.store or fs.fresh_folder(spark, "keyscout"))

    if args.command == "profile":
        if args.approx:
            estimates = profile.approx_profile(discovery.key_catalog_of(estate, config), estate.source)
            store.write("key_profile_estimates", estimates)
            out = store.read("key_profile_estimates")
        else:
            discovery.profile_stage(estate, config, store, profile.run_instant())
            out = store.read(discovery.PROFILE_TABLE)
        out.show(max(1, out.count()), truncate=False)  # one row per key column
        return 0

    if args.command == "audit" and store.exists(discovery.EDGES_TABLE):
        edges = store.read(discovery.EDGES_TABLE)  # no source table is opened
    else:
        edges = discovery.discover_lookups(estate, config, store)
    if args.command == "discover":
        edges.groupBy("lookup_class").count().orderBy("lookup_class").show()
        print(f"published: {store.current_version(discovery.EDGES_TABLE)}")
        return 0

    if args.strict:
        findings = audit.audit_mappings_strict(edges, estate.mappings)
        outbox = f"{store.root}/outbox/report-{uuid.uuid4().hex[:12]}"
        print(f"report: {jobs.send_report(findings, outbox) or 'no findings'}")
    else:
        print(jobs.raise_alert(audit.audit_mappings(edges, estate.mappings)) or "no missing mappings")
    return 0


if __name__ == "__main__":
    sys.exit(main())
