"""Command line for the batch jobs.

    python -m wearwatch.cli contracts --data DIR [--rows LO HI]
    python -m wearwatch.cli publish   --data DIR --target ROOT [--rows LO HI]
    python -m wearwatch.cli features  --data DIR --out PATH [--mode causal|closed] [--day D ...]
    python -m wearwatch.cli train     --data DIR --registry ROOT [--trees N]
                                      [--datasets ROOT --version V]
    python -m wearwatch.cli gate      --data DIR --registry ROOT
    python -m wearwatch.cli report    --data DIR --registry ROOT --out PATH
    python -m wearwatch.cli score     --data DIR --registry ROOT --model NAME --version V --out PATH
    python -m wearwatch.cli history   --data DIR --out PATH
    python -m wearwatch.cli serve     --data DIR --history PATH --registry ROOT --model NAME
                                      --version V --out PATH --checkpoint PATH

Tables in ``--data`` are Parquet or CSV. ``train`` uses a version that ``publish`` made below
``--datasets``, or else the tables as they are now. ``serve`` scores request files as they arrive in
the folder ``--data`` until it is stopped.
``contracts`` and ``gate`` exit with status 1 when a rule or the gate fails, so they can
stop a pipeline. The session comes from ``spark-submit`` or a local master.
"""

from __future__ import annotations

import argparse
import sys

from wearwatch.operators import contracts as c
from wearwatch.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wearwatch")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name, *extra):
        cmd = sub.add_parser(name)
        cmd.add_argument("--data", required=True, help="folder of Parquet or CSV tables")
        for flag, kwargs in extra:
            cmd.add_argument(flag, **kwargs)
        return cmd

    rows = ("--rows", {"nargs": 2, "type": int, "default": list(c.ROW_BAND)})
    add("contracts", rows)
    add("publish", ("--target", {"required": True}), rows)
    add("features", ("--out", {"required": True}), ("--mode", {"default": "closed"}),
        ("--day", {"action": "append"}))
    add("train", ("--registry", {"required": True}), ("--trees", {"type": int, "default": 200}),
        ("--datasets", {}), ("--version", {"type": int}))
    add("gate", ("--registry", {"required": True}))
    add("release", ("--registry", {"required": True}), ("--trees", {"type": int, "default": 200}),
        ("--datasets", {}))
    add("report", ("--registry", {"required": True}), ("--out", {"required": True}))
    add("score", ("--registry", {"required": True}), ("--model", {"required": True}),
        ("--version", {"type": int, "help": "default: the version that is served"}), ("--out", {"required": True}))
    add("history", ("--out", {"required": True}))
    add("serve", ("--history", {"required": True}), ("--registry", {"required": True}),
        ("--model", {"required": True}), ("--version", {"type": int, "required": True}),
        ("--out", {"required": True}), ("--checkpoint", {"required": True}))
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "contracts":
        from wearwatch.plans.validation import contract_report
        report = contract_report(spark, args.data, row_band=tuple(args.rows))
        report.show(truncate=False)
        return 0 if report.first().all_passed else 1
    if args.command == "publish":
        from wearwatch.plans.validation import publish_validated_dataset
        out = publish_validated_dataset(spark, args.data, args.target, tuple(args.rows))
        out.show(truncate=False)
        return 0 if out.first().dataset_version is not None else 1
    if args.command == "features":
        from wearwatch.sources import feature_store as fs
        from wearwatch.sources.tables import Tables
        readings = Tables(spark, args.data).readings()
        if args.mode == "closed":
            fs.materialize_closed_features(readings, args.out, args.day)
        else:
            fs.load_causal_store(readings, args.out)
        return 0
    if args.command == "train":
        from wearwatch.plans.training import train_holdout_model
        from wearwatch.sources.datasets import DATASET_NAME, DatasetVersion
        if (args.datasets is None) != (args.version is None):
            raise SystemExit("--datasets and --version go together")
        dataset = args.datasets and DatasetVersion(args.datasets, DATASET_NAME, args.version)
        train_holdout_model(spark, args.data, args.registry, args.trees, dataset).show(truncate=False)
        return 0
    if args.command == "gate":
        from wearwatch.plans.training import gate_latest_model
        gate = gate_latest_model(spark, args.data, args.registry)
        gate.show(truncate=False)
        return 0 if all(r.blessed for r in gate.collect()) else 1
    if args.command == "release":
        from wearwatch.operators.model import BoostParams
        from wearwatch.plans.releases import release_model, releases
        from wearwatch.sources.tables import Tables
        tables = Tables(spark, args.data)
        number = release_model(spark, tables.readings(), tables.labels(), tables.devices(), args.registry,
                               BoostParams(n_estimators=args.trees), args.datasets)
        made = releases(spark, args.registry).where(f"release = {number}")
        made.show(truncate=False)
        return 0 if made.first().status == "pass" else 1
    if args.command == "report":
        from wearwatch.plans.training import evaluation_report
        evaluation_report(spark, args.data, args.registry, args.out).show(truncate=False)
        return 0
    if args.command == "score":
        from wearwatch.plans.releases import served_version
        from wearwatch.plans.scoring import score_request_batch
        version = args.version or served_version(spark, args.registry, args.model)
        if version is None:
            raise SystemExit(f"no version of {args.model} is served; name one with --version")
        score_request_batch(spark, args.data, args.registry, args.model, version) \
            .write.mode("errorifexists").parquet(args.out)
        return 0
    if args.command == "history":
        from wearwatch.operators.requests import PreparedHistory
        from wearwatch.sources.tables import Tables
        PreparedHistory.of(Tables(spark, args.data).readings()).write(args.out)
        return 0
    if args.command == "serve":
        from wearwatch.plans.scoring import start_request_scoring
        start_request_scoring(spark, args.data, args.history, args.registry, args.model, args.version,
                              args.out, args.checkpoint, available_now=False).awaitTermination()
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
