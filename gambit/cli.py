"""Command line: run one named archive job on a folder of text files.

    python -m gambit JOB INPUT_DIR OUTPUT_DIR

JOB is one of word_count, outcome_counts, outcome_share, player_rates_finished,
ply_distribution or player_rates_all, or a line-by-line variant:
outcome_counts_as_written, player_rates_finished_as_written or
player_rates_all_as_written. Every file under INPUT_DIR is read as one
archive (PGN text for the game jobs, any text for word_count) and the job's
text lines are written into OUTPUT_DIR, which must not exist yet.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gambit.operators.games import archive_games
from gambit.plans import jobs, line_jobs
from gambit.session import apply_sized_conf
from gambit.sources import fs
from gambit.sources.kv_text import OutputExistsError, write_lines
from gambit.sources.text_files import archive_folder_lines, scan_lines


def _games(spark: SparkSession, path: str) -> DataFrame:
    return archive_games(archive_folder_lines(spark, path))


def _raw_text(job: str, spark: SparkSession, path: str) -> DataFrame:
    """Text of a job that works on lines as they are stored: only LF ends a line."""
    return line_jobs.TEXT[job](archive_folder_lines(spark, path, line_sep="\n"))


# Job name -> (lines of its text output, whether the output is one ordered file).
JOBS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], bool]] = {
    "word_count": (lambda s, p: jobs.word_count_lines(jobs.word_count(scan_lines(s, p))), False),
    "outcome_counts": (lambda s, p: jobs.outcome_counts_lines(jobs.outcome_counts(_games(s, p))), False),
    "outcome_share": (lambda s, p: jobs.outcome_share_lines(jobs.outcome_share(_games(s, p))), False),
    "player_rates_finished": (
        lambda s, p: jobs.player_rates_finished_lines(jobs.player_rates_finished(_games(s, p))), False),
    "ply_distribution": (lambda s, p: jobs.ply_distribution_lines(jobs.ply_distribution(_games(s, p))), True),
    "player_rates_all": (lambda s, p: jobs.player_rates_all_lines(jobs.player_rates_all(_games(s, p))), False),
    **{name: (partial(_raw_text, name), False)
       for name in ("outcome_counts_as_written", "player_rates_finished_as_written", "player_rates_all_as_written")},
}


def run_named_job(spark: SparkSession, job: str, input_dir: str, output_dir: str) -> str:
    """Run ``job`` on ``input_dir`` and write its lines to the new folder ``output_dir``.

    Fails before writing anything if the job is unknown or the folder exists.
    """
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(sorted(JOBS))}")
    if fs.exists(spark, output_dir):
        raise OutputExistsError(output_dir)
    build, ordered = JOBS[job]
    write_lines(build(spark, input_dir), output_dir, single_file=ordered)
    return output_dir


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    job, input_dir, output_dir = args
    spark = SparkSession.builder.appName(f"gambit-{job}").getOrCreate()
    apply_sized_conf(spark, input_dir)
    try:
        run_named_job(spark, job, input_dir, output_dir)
    except (ValueError, OutputExistsError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0
