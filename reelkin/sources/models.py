"""Save and load models as Parquet tables plus a ``summary``, which is written last."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from reelkin.operators.bands import BAND_COLUMNS, BAND_SCHEMA, assign_bands, band_costs
from reelkin.operators.chain import CHAIN_SCHEMA
from reelkin.operators.factors import FactorModel
from reelkin.operators.kmeans import DISTANCE_MEASURE, ClusterModel
from reelkin.sources.results import write_report, write_results, write_tables
from reelkin.sources.tables import SCHEMAS, read_table
from reelkin.workspace import scan_parquet


def _read_summary(spark: SparkSession, path: str, schema: str) -> Row:
    return read_table(spark, f"{path}/summary", schema, "json").first()


def save_cluster_model(model: ClusterModel, path: str) -> None:
    """Write centers, item positions, k, distance measure and training cost to a new directory."""
    write_tables(path, centers=model.centers, item_positions=model.item_positions)
    spark = model.centers.sparkSession
    write_report(
        spark, f"{path}/summary", k=model.k, cost=model.cost, measure=model.measure
    )


def load_cluster_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load a model saved by ``save_cluster_model``."""
    return ClusterModel(
        scan_parquet(spark, SCHEMAS["preset_centers"], f"{path}/centers"),
        scan_parquet(spark, "item_id long, item_idx int", f"{path}/item_positions"),
        **_read_summary(spark, path, "k int, cost double, measure string").asDict(),
    )


def save_bands(costs: DataFrame, path: str) -> DataFrame:
    """Write ``band_costs`` sorted by center, plus the distance measure and the total cost."""
    saved_df = write_results(costs.orderBy("center"), f"{path}/centers")
    k, cost = saved_df.agg(count("*"), zeroifnull(F.sum("cost"))).first()
    write_report(
        costs.sparkSession, f"{path}/summary", k=k, cost=cost, measure=DISTANCE_MEASURE
    )
    return saved_df


def load_bands(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``band_id`` and ``center`` of the bands saved by ``save_bands``."""
    return scan_parquet(spark, SCHEMAS["preset_bands"], f"{path}/centers")


def save_band_model(chain: DataFrame, bands: DataFrame, path: str) -> None:
    """Write ``chain`` with each edge assigned to its nearest band, then write ``bands``."""
    banded_chain = write_results(assign_bands(chain, bands), f"{path}/chain")
    costs = bands.select(*BAND_COLUMNS).join(
        band_costs(banded_chain), BAND_COLUMNS, "left"
    )
    save_bands(costs.fillna(0, ["n_edges", "cost"]), f"{path}/bands")


def load_band_model(spark: SparkSession, path: str) -> DataFrame:
    """Load the banded chain saved by ``save_band_model``. Raise if the save was incomplete."""
    _read_summary(spark, f"{path}/bands", "k int")
    return scan_parquet(spark, f"{CHAIN_SCHEMA}, {BAND_SCHEMA}", f"{path}/chain")


def save_factor_model(model: FactorModel, path: str) -> None:
    """Write the user and item factors, rank and regularization to a new directory."""
    write_tables(path, user_factors=model.users, item_factors=model.items)
    spark = model.users.sparkSession
    write_report(
        spark, f"{path}/summary", rank=model.rank, regularization=model.regularization
    )


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model saved by ``save_factor_model``."""
    return FactorModel(
        scan_parquet(
            spark, "user_id long, factors array<double>", f"{path}/user_factors"
        ),
        scan_parquet(
            spark, "item_id long, factors array<double>", f"{path}/item_factors"
        ),
        **_read_summary(spark, path, "rank int, regularization double").asDict(),
    )
