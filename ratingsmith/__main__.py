"""Run one job from the command line and write its result as Parquet.

    python -m ratingsmith <job> <data_dir> <out_dir>
    spark-submit --py-files ratingsmith.zip ratingsmith/__main__.py <job> <data_dir> <out_dir>

``python -m ratingsmith --list`` prints the job names.  The session comes
from the environment (``spark-submit`` settings or ``spark-defaults.conf``);
the result is written to ``out_dir``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.plans import analysis, evaluation, ingest, lookups, opinions, prepare, recommend, reports
from ratingsmith.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # leaderboards and statistics
    "item_stats": analysis.item_stats,
    "item_stats_with_catalog": analysis.item_stats_with_catalog,
    "best_items": analysis.best_items,
    "worst_items": analysis.worst_items,
    "genre_stats": analysis.genre_stats,
    "studio_stats": analysis.studio_stats,
    "top_genres": analysis.top_genres,
    "top_studios": analysis.top_studios,
    "ratings_leaderboards": analysis.ratings_leaderboards,
    "rating_histogram_per_item": analysis.rating_histogram_per_item,
    "titles_liked_together": opinions.titles_liked_together,
    "rank_items_fairly": opinions.rank_items_fairly,
    "compare_personal_taste": opinions.compare_personal_taste,
    "score_spread_per_item": opinions.score_spread_per_item,
    # preparation and checks
    "cast_ratings": prepare.cast_ratings,
    "cast_personal_ratings": prepare.cast_personal_ratings,
    "merge_personal_ratings": prepare.merge_personal_ratings,
    "personal_overlap_counts": prepare.personal_overlap_counts,
    "normalize_catalog": prepare.normalize_catalog,
    "explode_catalog_tags": prepare.explode_catalog_tags,
    "orphan_rated_titles": prepare.orphan_rated_titles,
    "unrated_catalog_titles": prepare.unrated_catalog_titles,
    "input_row_counts": prepare.input_row_counts,
    "load_and_profile_inputs": prepare.load_and_profile_inputs,
    "preview_inputs": prepare.preview_inputs,
    "validate_training_ratings": prepare.validate_training_ratings,
    "rated_items": prepare.rated_items,
    "unscored_users": prepare.unscored_users,
    "approx_distinct_raters_per_item": prepare.approx_distinct_raters_per_item,
    "approx_distinct_raters_per_genre": prepare.approx_distinct_raters_per_genre,
    "approx_rated_items_per_user": prepare.approx_rated_items_per_user,
    # metadata lookups
    "latest_lookup_per_item": lookups.latest_lookup_per_item,
    "item_metadata": lookups.item_metadata,
    "failed_lookups": lookups.failed_lookups,
    "display_titles": lookups.display_titles,
    "lookup_outcomes_by_status": lookups.lookup_outcomes_by_status,
    "items_pending_lookup": lookups.items_pending_lookup,
    "complete_catalog": lookups.complete_catalog,
    "upsert_item_metadata": lookups.upsert_item_metadata,
    "metadata_history": lookups.metadata_history,
    # recommender and its reports
    "fit_rating_factors": recommend.fit_rating_factors,
    "factor_candidate_pool": recommend.factor_candidate_pool,
    "factor_training_rmse": recommend.factor_training_rmse,
    "factor_holdout_rmse": recommend.factor_holdout_rmse,
    "recommend_series_and_films": recommend.recommend_series_and_films,
    "recommend_without_retraining": recommend.recommend_without_retraining,
    "recommend_for_all_raters": recommend.recommend_for_all_raters,
    "varied_recommendation_lists": recommend.varied_recommendation_lists,
    "explain_recommendations": recommend.explain_recommendations,
    "tune_rating_factors": evaluation.tune_rating_factors,
    "evaluate_recommendation_lists": evaluation.evaluate_recommendation_lists,
    "recommendation_coverage": recommend.recommendation_coverage,
    "enrich_model_recommendations": reports.enrich_model_recommendations,
    "model_recommendation_cards": reports.model_recommendation_cards,
    "export_model_reports": reports.export_model_reports,
    # CSV
    "catalog_csv_round_trip": ingest.catalog_csv_round_trip,
    # streaming, run until the input available now is processed
    "stream_item_stats": streaming.stream_item_stats,
    "stream_best_items": streaming.stream_best_items,
    "stream_validate_ratings": streaming.stream_validate_ratings,
    "stream_latest_lookup": streaming.stream_latest_lookup,
    "stream_lookup_outcomes_hourly": streaming.stream_lookup_outcomes_hourly,
    "lookup_retry_schedule": streaming.lookup_retry_schedule,
}


def run(spark: SparkSession, job: str, data_dir: str, out_dir: str) -> None:
    """Run ``job`` over ``data_dir`` and write its result to ``out_dir``."""
    JOBS[job](spark, data_dir).write.mode("errorifexists").parquet(out_dir)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratingsmith", description="Run one ratingsmith job.")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?", help="folder with anime, anime_ratings, own_ratings, api_payloads")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result (Parquet)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("job, data_dir and out_dir are required")
    spark = SparkSession.builder.appName(f"ratingsmith-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
