"""Run one job by name from the command line, for spark-submit or an orchestrator task.

    spark-submit --py-files microlake.zip microlake/cli.py JOB TABLES_DIR OUTPUT_DIR

The job reads the tables in TABLES_DIR (``<name>.parquet``) and its result is written as
Parquet to OUTPUT_DIR, replacing it. Pipelines take their raw input in place of the tables and keep
their zones in OUTPUT_DIR:

    load-exam-files        raw yearly exam files (a glob) into the exam lake, replacing it
    load-exam-years        the same for a lake that exists: only the years in the files are replaced
    load-student-archives  a folder of ZIP archives into the student feature table
    load-new-archives      only the archives that earlier runs in the same OUTPUT_DIR did not load,
                           into a warehouse table that is derived anew
    capture-posts          a folder of post files into the keyword capture; a further run in the
                           same OUTPUT_DIR goes on where the last one ended
    publish-posts          the messages of a capture (its OUTPUT_DIR) without withdrawn ones, one
                           folder per day of creation

Exam files and archives go to the warehouse if ``spark.microlake.warehouse.url`` is set;
``load-new-archives`` needs it on a cluster. ``--list`` prints all names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from microlake.functions.codebooks import TRACKED_TERMS
from microlake.plans import (
    accounts, courses, exam, exam_comparisons, exam_questions, exam_reports, passenger, posts, releases,
    student, survival,
)
from microlake.plans.common import WAREHOUSE_URL_KEY, warehouse_connection
from microlake.streaming.capture import Capture, publish_messages, run_capture

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that runs over a tables folder, by name."""
    found: dict[str, Job] = {}
    for module in (exam, exam_reports, exam_questions, exam_comparisons, student, courses, releases,
                   passenger, survival, posts, accounts):
        for name, value in vars(module).items():
            if not inspect.isfunction(value) or value.__module__ != module.__name__:
                continue
            params = list(inspect.signature(value).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = value
    return found


def _connection(spark: SparkSession) -> dict[str, str] | None:
    return warehouse_connection(spark) if spark.conf.get(WAREHOUSE_URL_KEY, None) else None


def load_exam_files(spark: SparkSession, files: str, root: str, keep_other_years: bool = False) -> None:
    run = exam.exam_lake(spark, files, root, _connection(spark), keep_other_years=keep_other_years)
    print(f"{run.lines} lines read, {run.unreadable_lines} unreadable")


def load_exam_years(spark: SparkSession, files: str, root: str) -> None:
    load_exam_files(spark, files, root, keep_other_years=True)


def load_student_archives(spark: SparkSession, archives: str, root: str) -> None:
    student.features_from_archives(spark, archives, root, _connection(spark))


def load_new_archives(spark: SparkSession, archives: str, root: str) -> None:
    student.load_new_archives(spark, archives, root, warehouse_connection(spark))


def capture_posts(spark: SparkSession, source: str, root: str) -> None:
    stream = posts.post_stream_source(spark, source, schema=posts.POST_SCHEMA)
    run_capture(stream, Capture(root), TRACKED_TERMS)


def publish_posts(spark: SparkSession, captured: str, path: str) -> None:
    publish_messages(spark, Capture(captured), path, TRACKED_TERMS)


PIPELINES: dict[str, Callable[[SparkSession, str, str], None]] = {
    "load-exam-files": load_exam_files,
    "load-exam-years": load_exam_years,
    "load-student-archives": load_student_archives,
    "load-new-archives": load_new_archives,
    "capture-posts": capture_posts,
    "publish-posts": publish_posts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="microlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted([*registry, *PIPELINES])))
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in {**registry, **PIPELINES}:
        names = ", ".join(sorted([*registry, *PIPELINES]))
        parser.error(f"give a job ({names}), a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"microlake-{args.job}").getOrCreate()
    if args.job in PIPELINES:
        PIPELINES[args.job](spark, args.tables_dir, args.output_dir)
        return 0
    registry[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
