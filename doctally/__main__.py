"""Command line: list queries, run one, or run the merge and report jobs.

    python -m doctally list
    python -m doctally run QUERY DATA_DIR [--show N] [--out PATH]
    python -m doctally merge DATA_DIR STORE_DIR
    python -m doctally upload DATA_DIR STORE_DIR UPLOAD_ID
    python -m doctally clean DATA_DIR STORE_DIR
    python -m doctally report DATA_DIR OUT_DIR [--store STORE_DIR]
    python -m doctally merge-report DATA_DIR STORE_DIR OUT_DIR
    python -m doctally stream DATA_DIR LANDING_DIR STORE_DIR CHECKPOINT_DIR
    python -m doctally workbooks FOLDER OUT_PATH
"""

from __future__ import annotations

import argparse
import sys

from doctally.catalog import QUERIES, describe


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="doctally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    merge = sub.add_parser("merge", help="fold every upload into the next ledger version")
    merge.add_argument("data_dir")
    merge.add_argument("store_dir")
    upload = sub.add_parser("upload", help="fold one upload into the next ledger version")
    upload.add_argument("data_dir")
    upload.add_argument("store_dir")
    upload.add_argument("upload_id", type=int)
    tidy = sub.add_parser("clean", help="write the ledger cleaned on its own as the next version")
    tidy.add_argument("data_dir")
    tidy.add_argument("store_dir")
    monthly = sub.add_parser("monthly", help="merge the uploads month after month into a ledger store of its own")
    monthly.add_argument("data_dir")
    monthly.add_argument("store_dir")
    both = sub.add_parser("merge-report", help="merge every upload, then write the default report")
    both.add_argument("data_dir")
    both.add_argument("store_dir")
    both.add_argument("out_dir")
    report = sub.add_parser("report", help="write the report of every accepted request")
    report.add_argument("data_dir")
    report.add_argument("out_dir")
    report.add_argument("--store", help="report the newest version of this ledger store instead of ledger_rows")
    stream = sub.add_parser("stream", help="fold upload records landing as Parquet files into the ledger")
    stream.add_argument("data_dir", help="folder with sheet_rows and ledger_rows")
    stream.add_argument("landing_dir", help="folder where upload records (sheet_files rows) land")
    stream.add_argument("store_dir")
    stream.add_argument("checkpoint_dir")
    stream.add_argument("--files-per-batch", type=int, default=1)
    books = sub.add_parser("workbooks", help="read every .xlsx/.xlsm file under a folder into long-form cells")
    books.add_argument("folder")
    books.add_argument("out_path")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in QUERIES:
            print(f"{name:40s} {describe(name)}")
        return 0

    from doctally.session import local_session

    spark = local_session()
    if args.command == "run":
        df = QUERIES[args.query](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "merge":
        from doctally.plans.jobs import run_merge

        result = run_merge(spark, args.data_dir, args.store_dir)
        print(f"ledger version {result.version}: {result.counts}")
    elif args.command == "report":
        from doctally.plans.jobs import run_reports

        run_reports(spark, args.data_dir, args.out_dir, store_root=args.store).show(100, truncate=False)
    elif args.command == "upload":
        from doctally.plans.jobs import run_single_upload

        result = run_single_upload(spark, args.data_dir, args.upload_id, args.store_dir)
        print(f"ledger version {result.version}: {result.counts}")
    elif args.command == "clean":
        from doctally.plans.jobs import run_dedup_ledger

        print(f"ledger version {run_dedup_ledger(spark, args.data_dir, args.store_dir)}")
    elif args.command == "monthly":
        from doctally.plans.jobs import run_monthly_merges

        print(f"ledger versions written: {run_monthly_merges(spark, args.data_dir, args.store_dir)}")
    elif args.command == "merge-report":
        from doctally.plans.jobs import run_merge_then_report

        result, status = run_merge_then_report(spark, args.data_dir, args.store_dir, args.out_dir)
        print(f"ledger version {result.version}: {result.counts}")
        status.show(100, truncate=False)
    elif args.command == "stream":
        from doctally.sources.tables import read_table, table_path
        from doctally.streaming import LedgerStream

        schema = read_table(spark, args.data_dir, "sheet_files").schema
        job = LedgerStream(
            spark, table_path(args.data_dir, "sheet_rows"), table_path(args.data_dir, "ledger_rows"), args.store_dir
        )
        query = job.start(args.landing_dir, args.checkpoint_dir, schema, args.files_per_batch, available_now=True)
        query.awaitTermination()
        print(f"ledger version {job.store.latest()}")
    elif args.command == "workbooks":
        from doctally.sources.workbook import read_workbooks

        read_workbooks(spark, args.folder).write.mode("overwrite").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
