"""Track a drug's lineage across HCPCS codes through their shared packages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct, when

from vialmark.operators.graphs import connected_components, resolve_chains
from vialmark.operators.groups import attach_aggregates
from vialmark.operators.joins import as_of_join, lookup_join
from vialmark.plans.staging import stage_dated_rows
from vialmark.schemas import CODE_KEY
from vialmark.scratch import materialize


def code_families(feed: DataFrame) -> DataFrame:
    """Return each code with its family code and family size.

    A family is a connected component of codes that share packages, identified by its lowest code.
    """
    components = connected_components(_select_code_packages(feed), "hcpcs_code", "ndc2")
    families = materialize(components.withColumnRenamed("component", "family_code"))
    return attach_aggregates(families, ["family_code"], family_size=count("*"))


def code_succession(feed: DataFrame) -> DataFrame:
    """Return each code with its successor, the final code in its chain, and the hop count.

    A successor shares a package with the code and first appears after the code was last seen. The
    earliest candidate is chosen, with ties broken by the lowest code.
    """
    packages = materialize(
        _select_code_packages(feed)
        .groupBy("hcpcs_code", "ndc2")
        .agg(
            F.min("period_date").alias("first_seen"),
            F.max("period_date").alias("last_seen"),
        )
    )
    successors = materialize(_find_successors(packages))
    chains = resolve_chains(successors.toDF("start", "end")).toDF(
        "hcpcs_code", "final_code", "hops"
    )
    return (
        packages.select("hcpcs_code")
        .distinct()
        .join(successors, "hcpcs_code", "left")
        .join(chains, "hcpcs_code", "left")
        .withColumn("final_code", coalesce("final_code", "hcpcs_code"))
        .fillna({"hops": 0})
    )


def _select_code_packages(feed: DataFrame) -> DataFrame:
    """Select code, package and period from dated rows with a code; set empty ``ndc2`` to null."""
    package_id = when(col("ndc2") != "", col("ndc2")).alias("ndc2")
    rows_with_code = feed.filter(col("hcpcs_code") != "")
    return stage_dated_rows(rows_with_code).select(
        "hcpcs_code", package_id, "period_date"
    )


def _find_successors(packages: DataFrame) -> DataFrame:
    """Find successors with a forward as-of join per package, avoiding a pairwise join of codes."""
    active_ranges = attach_aggregates(
        packages, CODE_KEY, opens=F.min("first_seen"), closes=F.max("last_seen")
    ).filter(isnotnull("ndc2"))
    code_ends = active_ranges.select("hcpcs_code", "ndc2", col("closes").alias("month"))
    code_starts = active_ranges.groupBy("ndc2", col("opens").alias("month")).agg(
        F.min(struct("opens", "hcpcs_code")).alias("heir")
    )
    end_months = code_ends.select("ndc2", "month").distinct()
    candidates = as_of_join(end_months, code_starts, "ndc2", "month", forward=True)
    return (
        lookup_join(
            code_ends,
            materialize(candidates.filter(isnotnull("heir"))),
            ["ndc2", "month"],
            "inner",
        )
        .groupBy("hcpcs_code")
        .agg(F.min("heir")["hcpcs_code"].alias("successor_code"))
    )
