"""Compare current daytime prices between stations in the same town or within a radius."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.geo import cartesian
from barrelmart.functions.text import DISPLAY_BREAKS, title_case
from barrelmart.models.conventions import (
    DAY_RATE,
    STATION_KEYS,
    has_valid_coordinates,
    has_coordinates,
    has_valid_price,
)
from barrelmart.models.intermediate import (
    latest_prices,
    price_rollup_aggs,
    price_total_aggs,
)
from barrelmart.operators.groups import top_per_group
from barrelmart.operators.proximity import (
    CUBE,
    CUBE_CAPACITY,
    NeighbourResult,
    find_neighbours,
)
from barrelmart.sources.schemas import SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.workspace import checkpoint

_STATION_FUEL_KEYS = (*STATION_KEYS, "idproducto")


def _day_rates(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter((F.col("idtipohorario") == DAY_RATE) & has_valid_price())


def cheapest_in_town(snapshot: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` cheapest stations per town and fuel, with the number of stations ranked."""
    market_keys = ("provincia", "localidad", "idproducto")
    located = (
        _day_rates(snapshot)
        .filter(has_coordinates())
        .dropna(subset=["provincia", "localidad"])
    )
    normalised = located.withColumn(
        "provincia", title_case("provincia", DISPLAY_BREAKS)
    )
    prices = latest_prices(normalised, (*market_keys, *STATION_KEYS))
    return top_per_group(prices, market_keys, ["precio", *STATION_KEYS], k).select(
        *market_keys,
        F.col("rank").alias("price_rank"),
        *STATION_KEYS,
        "precio",
        "fecha_vigencia",
        F.col("group_size").alias("n_stations"),
    )


def _competitor_stats_from_pairs(neighbours: NeighbourResult) -> DataFrame:
    is_competitor = F.col("point.idempresa") != F.col("other.idempresa")
    competitor_price = F.when(is_competitor, F.col("other.precio"))
    return neighbours.pairs.select(
        "idproducto",
        "point.*",
        is_competitor.cast("long").alias("rivals"),
        competitor_price.alias("rival_sum"),
        competitor_price.alias("rival_min"),
    )


def _competitor_stats_from_cubes(neighbours: NeighbourResult) -> DataFrame:
    """Compute competitor statistics by subtracting the operator's own totals from each cube's.

    If the operator is the cheapest in the cube, the minimum comes from the next cheapest operator.
    """
    cube_keys = ["idproducto", *CUBE]
    members = neighbours.members.select(*cube_keys, "other.*")
    by_operator = checkpoint(
        members.groupBy(*cube_keys, "idempresa").agg(*price_total_aggs())
    )
    cheapest_operator = F.min(F.struct("min_price", "idempresa"))["idempresa"].alias(
        "leader"
    )
    cube_totals = by_operator.groupBy(*cube_keys).agg(
        *price_rollup_aggs(), cheapest_operator
    )
    is_cheapest = F.col("idempresa") == F.col("leader")
    runner_up = (
        by_operator.join(cube_totals.select(*cube_keys, "leader"), cube_keys)
        .groupBy(*cube_keys)
        .agg(F.min(F.when(~is_cheapest, F.col("min_price"))).alias("runner_up"))
    )
    own_totals = by_operator.select(
        *cube_keys, "idempresa", F.struct("n_prices", "price_sum").alias("own")
    )
    n_competitors = F.col("n_prices") - F.coalesce("own.n_prices", F.lit(0))
    competitor_price_sum = F.col("price_sum") - F.coalesce("own.price_sum", F.lit(0.0))
    return (
        neighbours.covered.select(*cube_keys, "point.*")
        .join(cube_totals.join(runner_up, cube_keys), cube_keys)
        .join(own_totals, [*cube_keys, "idempresa"], "left")
        .select(
            *_STATION_FUEL_KEYS,
            "precio",
            n_competitors.alias("rivals"),
            F.when(n_competitors > 0, competitor_price_sum).alias("rival_sum"),
            F.when(is_cheapest, F.col("runner_up"))
            .otherwise(F.col("min_price"))
            .alias("rival_min"),
        )
    )


def compare_competitor_prices(
    snapshot: DataFrame, radius_m: float = 2000.0, cube_capacity: int = CUBE_CAPACITY
) -> DataFrame:
    """Compare each station's fuel prices with those of other operators within ``radius_m``."""
    located = _day_rates(snapshot).filter(has_valid_coordinates())
    prices = checkpoint(
        latest_prices(located, _STATION_FUEL_KEYS).withColumns(
            cartesian("latitud", "longitud")
        )
    )
    neighbours = find_neighbours(prices, ["idproducto"], radius_m, cube_capacity)
    # Every point is its own neighbour, so stations without competitors still get a row.
    stats = _competitor_stats_from_pairs(neighbours)
    if neighbours.covered is not None:
        stats = stats.unionByName(
            _competitor_stats_from_cubes(neighbours), allowMissingColumns=True
        )
    return stats.groupBy(*_STATION_FUEL_KEYS, "precio").agg(
        F.sum("rivals").alias("n_rivals"),
        F.min("rival_min").alias("rival_min_price"),
        F.try_divide(F.sum("rival_sum"), F.sum("rivals")).alias("rival_mean_price"),
    )


def cheapest_stations_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three cheapest stations for each fuel in every town.

    Stations are ranked by their latest daytime price. Returns up to three rows per town and fuel,
    with the number of stations ranked.
    """
    return cheapest_in_town(read_table(spark, data_dir, SNAPSHOT))


def nearby_competitor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's current prices with those of other operators within two kilometres.

    Returns one row per station and fuel with its daytime price and its competitors' count, minimum
    price and mean price. Stations with out-of-range or (0, 0) coordinates are excluded.
    """
    return compare_competitor_prices(read_table(spark, data_dir, SNAPSHOT))
