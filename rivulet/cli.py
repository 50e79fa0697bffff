"""Command-line entry points for the file-based jobs.

Run with ``spark-submit rivulet/cli.py <job> <arguments>`` (or
``python -m rivulet.cli``); the session comes from the submit settings.

Jobs:

    phrase-popularity INPUT RESULTS [--threshold 2.0]
    word-count INPUT OUTPUT [PARTITIONS]
    word-count-skip INPUT OUTPUT [--skip PATTERN_FILE] [--fold-case]
    copy-with-offsets INPUT OUTPUT [PARTITIONS]
    ratings-report INPUT [--table ratings]
    latency-report SETTINGS_FILE
    train-linear INPUT [PARTITIONS] [--iterations 100] [--step 1.0] [--reg l2] [--reg-param 0.01]
    rating-features RATINGS_CSV MOVIES_CSV
    archive BROKERS TOPIC TARGET CHECKPOINT
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rivulet", description="Run a rivulet job.")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("phrase-popularity")
    s.add_argument("input")
    s.add_argument("results")
    s.add_argument("--threshold", type=float, default=2.0)

    s = sub.add_parser("word-count")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("partitions", type=int, nargs="?")

    s = sub.add_parser("word-count-skip")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--skip")
    s.add_argument("--fold-case", action="store_true")

    s = sub.add_parser("copy-with-offsets")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("partitions", type=int, nargs="?")

    s = sub.add_parser("ratings-report")
    s.add_argument("input")
    s.add_argument("--table", default="ratings")

    s = sub.add_parser("latency-report")
    s.add_argument("settings")

    s = sub.add_parser("train-linear")
    s.add_argument("input")
    s.add_argument("partitions", type=int, nargs="?")
    s.add_argument("--iterations", type=int, default=100)
    s.add_argument("--step", type=float, default=1.0)
    s.add_argument("--reg", default="l2", choices=["none", "l1", "l2"])
    s.add_argument("--reg-param", type=float, default=0.01)

    s = sub.add_parser("rating-features")
    s.add_argument("ratings")
    s.add_argument("movies")

    s = sub.add_parser("archive")
    s.add_argument("brokers")
    s.add_argument("topic")
    s.add_argument("target")
    s.add_argument("checkpoint")
    return p


def run(spark: SparkSession, argv: list[str]) -> object:
    """Run the job named in ``argv`` and return its result."""
    a = _parser().parse_args(argv)
    if a.job == "phrase-popularity":
        from rivulet.plans.phrases import run_phrase_popularity
        return run_phrase_popularity(spark, a.input, a.results, a.threshold)
    if a.job == "word-count":
        from rivulet.plans.wordcount import run_word_count
        return run_word_count(spark, a.input, a.output, a.partitions)
    if a.job == "word-count-skip":
        from rivulet.plans.wordcount import run_word_count_skip_patterns
        counts, tokens = run_word_count_skip_patterns(spark, a.input, a.output, a.skip,
                                                      case_sensitive=not a.fold_case)
        print(f"tokens: {tokens}")
        return counts
    if a.job == "copy-with-offsets":
        from rivulet.plans.wordcount import copy_with_offsets
        lines, n = copy_with_offsets(spark, a.input, a.output, a.partitions)
        print(f"lines: {n}")
        return lines
    if a.job == "ratings-report":
        from rivulet.plans.ratings import ratings_report
        report = ratings_report(spark, a.input, a.table)
        report["top"].show(50, truncate=False)
        return report
    if a.job == "latency-report":
        from rivulet.plans.latency import run_latency_report
        return run_latency_report(spark, a.settings)
    if a.job == "train-linear":
        from rivulet.plans.regression import run_train_linear_regression
        result = run_train_linear_regression(spark, a.input, a.partitions, a.iterations, a.step,
                                             a.reg, a.reg_param)
        result.show(truncate=False)
        return result
    if a.job == "rating-features":
        from rivulet.plans.features import run_rating_features
        out = run_rating_features(spark, a.ratings, a.movies)
        print(f"users: {out['users']}, genres: {out['genres']}")
        return out
    if a.job == "archive":
        from rivulet.streaming.relay import run_archive
        return run_archive(spark, a.brokers, a.topic, a.target, a.checkpoint)
    raise ValueError(a.job)


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    _parser().parse_args(args)  # report usage errors before starting Spark
    spark = SparkSession.builder.appName("rivulet").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
