"""Recommend films that users haven't seen, from what they rated.

A rating is taken as the film's own appeal plus the user's taste in its genres.  The
taste is the factorization of :mod:`rivulet.models.user_factors`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.models.linear import train_test_split
from rivulet.models.persistence import save_parameters
from rivulet.models.user_factors import (FactorModel, fit_user_factors, genre_effects,
                                         predict_ratings)
from rivulet.operators.best_products import best_products
from rivulet.plans.features import encoded_genre_lists, genre_vocabulary, load_inputs
from rivulet.workspace import scratch_path


def film_appeal(ratings: DataFrame, films: DataFrame, shrink: float = 10.0) -> DataFrame:
    """``films`` with ``appeal``: how far a film's ratings lie above the mean, less where few rated it."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    appeal = ratings.groupBy("movieid").agg(
        (F.sum(F.col("rating") - F.lit(mean)) / (F.count("*") + shrink)).alias("appeal"))
    return films.join(appeal, "movieid", "left").withColumn("appeal", F.coalesce("appeal", F.lit(0.0)))


def _fit(ratings: DataFrame, films: DataFrame, genres: int, model_root: str, steps: int) -> tuple[FactorModel, DataFrame]:
    films = film_appeal(ratings, films)
    rest = ratings.join(films, "movieid").withColumn("rating", F.col("rating") - F.col("appeal"))
    return fit_user_factors(rest, genres, steps=steps, model_root=model_root), films


def _film_factors(films: DataFrame, model: FactorModel) -> DataFrame:
    p = model.genres

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, factors = genre_effects(batch.column("genre_indexes"), p)
            yield pa.RecordBatch.from_arrays(
                [batch.column("movieid"), pa.array(base + batch.column("appeal").to_numpy()),
                 pa.array(list(factors), pa.list_(pa.float64()))], names=["item", "score", "factors"])

    return films.select("movieid", F.array_distinct("genre_indexes").alias("genre_indexes"), "appeal").mapInArrow(
        run, "item bigint, score double, factors array<double>")


def recommend_films(ratings: DataFrame, movies: DataFrame, model_root: str, k: int = 10,
                    seed: int = 42) -> DataFrame:
    """``userid, rank, movieid, predicted``: the ``k`` unseen films each user would rate highest.

    Users with a rating of a catalogued film get recommendations; a film counts as seen
    if any row pairs it with the user.  The model is saved under ``model_root`` and goes
    on from the newest one there; users always count with all their present ratings.
    The error on a fifth of the ratings, held out from a first fit, goes to
    ``model_root/errors`` as ``rmse``, beside ``mean_rmse``, that of predicting the mean.
    """
    vocabulary = genre_vocabulary(movies)
    genres = vocabulary.count()
    films = encoded_genre_lists(movies, vocabulary).select(
        "movieid", F.coalesce("genre_indexes", F.array().cast("array<int>")).alias("genre_indexes"))
    known = (ratings.where("userid is not null and rating is not null")
             .select("userid", "movieid", F.col("rating").cast("double").alias("rating"))
             .join(films.select("movieid"), "movieid", "left_semi"))
    train, test = train_test_split(known, (0.8, 0.2), seed)
    model, appeal = _fit(train, films, genres, model_root, steps=6)
    mean = train.agg(F.avg("rating")).first()[0]
    error = F.col("prediction") + F.col("appeal") - F.col("rating")
    save_parameters(predict_ratings(test.join(appeal, "movieid"), model).agg(
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).alias("mean_rmse")), f"{model_root}/errors")
    # The held-out ratings join in; the genres' parameters need only a little further fitting.
    model, appeal = _fit(known, films, genres, model_root, steps=2)
    seen = ratings.where("userid is not null").groupBy(F.col("userid").alias("user")).agg(
        F.collect_set("movieid").alias("seen"))
    return best_products(model.users.join(seen, "user"), _film_factors(appeal, model), k).select(
        F.col("user").alias("userid"), "rank", F.col("item").alias("movieid"), F.col("value").alias("predicted"))


def recommend_films_from_tables(spark: SparkSession, tables_dir: str,
                                model_root: str | None = None) -> DataFrame:
    """Ten unseen films for every user; the model in ``model_root``, if given, is carried on."""
    return recommend_films(*load_inputs(spark, tables_dir),
                           model_root or scratch_path(spark, "taste-model"))
