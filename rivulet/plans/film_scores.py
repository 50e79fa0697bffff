"""Film scores that don't depend on how generous a film's raters are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.models.effects import item_effects
from rivulet.tables import load


def fair_film_scores(ratings: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``movieid, ratings, mean_rating, score`` for every rated film.

    All ratings with a user count, repeated ones too.  The score is the mean rating of
    the log plus the film's merit, fitted together with every user's generosity; the
    fewer ratings a film has, the closer ``penalty`` keeps it to the mean.
    """
    scores = item_effects(ratings, "userid", "movieid", "rating", penalty)
    return scores.toDF("movieid", "ratings", "mean_rating", "score")


def fair_film_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fair_film_scores(load(spark, tables_dir, "rating_log"))
