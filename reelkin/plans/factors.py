"""Jobs that train matrix factorization models and generate recommendations from them.

Jobs that accept a ``model_dir`` load the model saved there. If it is omitted, they first train a
model and save it under ``model`` in the output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from reelkin.operators.factor_scoring import find_similar_items, get_top_items
from reelkin.operators.factors import DEFAULT_RANK, fit_factors, fold_in_users
from reelkin.operators.ratings import RATING_KEY, filter_valid_ratings
from reelkin.plans.inputs import Inputs
from reelkin.sources.models import load_factor_model, save_factor_model
from reelkin.sources.results import write_results
from reelkin.workspace import materialize, resolve_output_dir


def fit_rating_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Fit and save a factor model, then reload it and return its user and item factors.

    Raises ``RuntimeError`` if any prediction differs between the fitted and reloaded models.
    """
    model_path = f"{resolve_output_dir(spark, output_dir)}/model"
    ratings = materialize(Inputs(spark, data_dir).ratings())
    fitted_model = fit_factors(ratings, rank=rank)
    save_factor_model(fitted_model, model_path)

    loaded_model = load_factor_model(spark, model_path)
    comparison = loaded_model.predict(
        fitted_model.predict(ratings).withColumnRenamed("prediction", "expected")
    )
    if n_mismatches := comparison.where(
        ~col("prediction").eqNullSafe(col("expected"))
    ).count():
        raise RuntimeError(
            f"The model loaded from {model_path} changes {n_mismatches} predictions."
        )

    def label_factors(side: str, factors: DataFrame) -> DataFrame:
        return factors.select(
            lit(side).alias("side"), col(f"{side}_id").alias("id"), "factors"
        )

    return label_factors("user", loaded_model.users).unionByName(
        label_factors("item", loaded_model.items)
    )


def factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = DEFAULT_RANK,
    top_n: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend the top N unrated items to each existing user, ranked by predicted rating."""
    output_path = resolve_output_dir(spark, output_dir)
    ratings = materialize(Inputs(spark, data_dir).ratings())
    model = load_factor_model(
        spark, model_dir or _train_and_save(ratings, rank, output_path)
    )
    recommendations = get_top_items(model.users, model.items, ratings, "user_id", top_n)
    return write_results(recommendations, f"{output_path}/recommendations")


def factor_guest_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = DEFAULT_RANK,
    top_n: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend items to guests by folding them into a factor model trained without them.

    "Not seen" answers carry no preference signal, so they are excluded.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    model = load_factor_model(
        spark, model_dir or _train_and_save(inputs.ratings(), rank, output_path)
    )
    answers = filter_valid_ratings(inputs.answers())
    guest_factors = write_results(
        fold_in_users(model, answers), f"{output_path}/guest_factors"
    )
    return get_top_items(guest_factors, model.items, answers, "guest_id", top_n)


def predict_from_saved_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = DEFAULT_RANK,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the rating of each requested user-item pair using a saved factor model.

    Cold-start pairs, whose user or item is not in the model, are flagged ``is_cold`` and have a
    null prediction.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    model = load_factor_model(
        spark, model_dir or _train_and_save(inputs.ratings(), rank, output_path)
    )
    predictions = model.predict(inputs.table("lookup_pairs").dropna().distinct())
    result = predictions.select(
        *RATING_KEY, isnull("prediction").alias("is_cold"), "prediction"
    )
    return write_results(result, f"{output_path}/predictions")


def factor_similar_items(
    spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK, top_n: int = 10
) -> DataFrame:
    """Find each movie's nearest neighbors by latent factors, even if they share no raters."""
    inputs = Inputs(spark, data_dir)
    titles = inputs.titles()
    item_embeddings = fit_factors(inputs.ratings(), rank=rank).item_tastes()
    similar_items = find_similar_items(
        item_embeddings.join(titles, "item_id", "left_semi"), top_n
    )
    items_with_titles = similar_items.join(
        titles.withColumnRenamed("item_id", "dst"), "dst"
    )
    return items_with_titles.select("src", "rank", "dst", "title", "similarity")


def _train_and_save(ratings: DataFrame, rank: int, output_path: str) -> str:
    """Fit and save a model, and return its path."""
    save_factor_model(fit_factors(ratings, rank=rank), f"{output_path}/model")
    return f"{output_path}/model"
