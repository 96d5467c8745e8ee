"""Predict the country of blocks that do not resolve to one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import filter_valid_networks
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.logistic import LogisticModel
from ipatlas.session import run_in_parallel
from ipatlas.sources.reports import write_report
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint, new_folder_path

# Prefix lengths of the neighbourhoods used for voting, from the narrowest to the whole address space.
_PREFIX_LENGTHS = (24, 22, 20, 18, 16, 0)
_FEATURES = (*(f"share_{level}" for level in _PREFIX_LENGTHS), "is_registered")
_HOLDOUT_MODULUS = 5


def predict_block_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ``predicted_country`` and ``confidence`` for each current block with no country (``role`` ``unknown``).

    A fifth of the blocks with a country are held out and also scored (``role`` ``test``). The report in
    ``output_dir`` compares holdout accuracy with a baseline that always predicts the registered country.
    """
    tables = Tables(spark, data_dir)
    blocks, country_index = run_in_parallel(
        spark,
        lambda: filter_valid_networks(tables.blocks.current),
        lambda: tables.place_index("country_name"),
    )
    role_sql = f"""CASE WHEN country_name IS NULL THEN 'unknown'
                    WHEN shiftright(range_start, 32 - prefix_len) % {_HOLDOUT_MODULUS} = 0 THEN 'test'
                    ELSE 'train' END AS role"""
    located = country_index.attach(
        country_index.attach(blocks), prefix="registered_country_"
    )
    registered_sql = "registered_country_country_name AS registered"
    blocks = checkpoint(
        located.selectExpr(
            "block_ord",
            "range_start",
            "prefix_len",
            role_sql,
            "country_name",
            registered_sql,
        )
    )
    model_input = blocks.withColumn(
        "label", F.expr("IF(role = 'train', country_name, NULL)")
    ).drop("country_name")
    predictions = checkpoint(
        blocks.filter("role != 'train'").join(
            predict_countries(model_input), "block_ord", "left"
        )
    )

    metrics = predictions.filter("role = 'test'").selectExpr(
        "count(*) AS test_blocks",
        "avg(double(predicted_country <=> country_name)) AS accuracy",
        "avg(double(registered <=> country_name)) AS registered_accuracy",
    )
    write_report(
        spark,
        output_dir or new_folder_path(spark, "block-country"),
        **metrics.collect()[0].asDict(),
    )
    return predictions.selectExpr(
        "block_ord",
        "role",
        "predicted_country",
        "coalesce(confidence, 0) AS confidence",
    )


def predict_countries(blocks: DataFrame) -> DataFrame:
    """Return ``predicted_country`` and ``confidence`` for the blocks whose ``label`` is null.

    Candidates come from a block's labelled neighbouring networks and its ``registered`` country, and are scored
    by logistic regression. Each training block's own network is left out of the vote to avoid label leakage.
    """
    candidates = checkpoint(_build_candidate_features(blocks))
    model = LogisticModel.fit(
        candidates.filter("label IS NOT NULL"), _FEATURES, "candidate = label"
    )
    return (
        candidates.filter("label IS NULL")
        .withColumn("probability", model.probability())
        .groupBy("block_ord")
        .agg(
            F.expr(
                "min_by(candidate, struct(-probability, candidate)) AS predicted_country"
            ),
            F.expr("max(probability) / greatest(sum(probability), 1) AS confidence"),
        )
    )


def _build_candidate_features(blocks: DataFrame) -> DataFrame:
    """Build features per block and candidate country: the vote share at each prefix length, and ``is_registered``."""
    candidate_votes = (
        _count_neighbourhood_votes(blocks)
        .attach(
            _explode_to_neighbourhoods(blocks.repartition("block_ord")),
            ["level", "neighbourhood"],
            how="inner",
        )
        .selectExpr(
            "*", "explode(array_union(favourites, array(registered))) AS candidate"
        )
        .selectExpr(
            "*", "try_element_at(votes, candidate) - int(candidate <=> label) AS others"
        )
        .filter("others > 0")
    )
    # Adding one to the denominator down-weights sparse neighbourhoods. Rounding yields few distinct share values.
    share_sql = "others / (voters - int(label IS NOT NULL) + 1)"
    share_exprs = (
        F.expr(f"round(max(IF(level = {level}, {share_sql}, 0)), 1) AS share_{level}")
        for level in _PREFIX_LENGTHS
    )
    is_registered = F.expr("candidate <=> registered AS is_registered")
    return candidate_votes.groupBy(
        "block_ord", "label", "candidate", is_registered
    ).agg(*share_exprs)


def _count_neighbourhood_votes(blocks: DataFrame) -> LookupTable:
    """Count each neighbourhood's ``votes`` by country, and list the countries with the most votes or at least 10%."""
    networks = (
        blocks.filter("label IS NOT NULL")
        .select("range_start", "prefix_len", "label")
        .distinct()
    )
    return LookupTable.stored(
        _explode_to_neighbourhoods(networks)
        .groupBy("level", "neighbourhood", "label")
        .count()
        .groupBy("level", "neighbourhood")
        .agg(
            F.expr("map_from_entries(collect_list(struct(label, count))) AS votes"),
            F.expr("sum(count) AS voters"),
            F.expr("least(max(count), sum(count) / 10) AS enough"),
        )
        .selectExpr(
            "* EXCEPT (enough)",
            "map_keys(map_filter(votes, (country, n) -> n >= enough)) AS favourites",
        )
    )


def _explode_to_neighbourhoods(networks: DataFrame) -> DataFrame:
    exploded = networks.selectExpr(
        "*", f"explode(array({', '.join(map(str, _PREFIX_LENGTHS))})) AS level"
    )
    return exploded.selectExpr(
        "*", "shiftright(range_start, 32 - level) AS neighbourhood"
    )
