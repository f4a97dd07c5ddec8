"""End-to-end reporting on the trained model's lists.

``recommend.recommend_series_and_films`` gives each personal-list user up to
five unseen series and five unseen films.  These jobs take those lists on:
attach each title's cleaned metadata from its latest lookup (failures routed
to an error table), render the metadata cards, and export per-user CSV and
text reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith import session
from ratingsmith.operators import enrich
from ratingsmith.operators import lookups as lk
from ratingsmith.plans import inputs, recommend
from ratingsmith.sources import reports


def _model_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    # recommend_series_and_films returns a checkpointed table, safe to read twice
    return recommend.recommend_series_and_films(spark, data_dir)


def enrich_model_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every model list row with cleaned metadata or its error; errors also written apart."""
    enriched = enrich.enrich_recommendations(_model_lists(spark, data_dir), lk.latest_per_title(inputs.lookups(spark, data_dir)))
    _, errors = enrich.route_errors(enriched)
    errors.write.mode("errorifexists").parquet(out_dir or session.work_dir(spark, "enrichment_errors"))
    return enriched


def model_recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-line metadata card of every model recommendation with metadata."""
    enriched = enrich.enrich_recommendations(_model_lists(spark, data_dir), lk.latest_per_title(inputs.lookups(spark, data_dir)))
    return enrich.metadata_cards(enriched)


def export_model_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CSV and text reports of the model lists; returns the text report lines."""
    out = out_dir or session.work_dir(spark, "model_reports")
    lists = _model_lists(spark, data_dir)
    reports.write_lists_csv(lists, f"{out}/csv")
    lines = reports.report_lines(lists)
    reports.write_text_reports(lines, f"{out}/text")
    return lines
