"""Collaboration network analysis of organisations and countries that share projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    upper,
)

from grantlake.operators.centrality import membership_rank
from grantlake.operators.components import connected_components
from grantlake.operators.cooccurrence import find_top_partners
from grantlake.operators.joins import lookup_join
from grantlake.plans.funding import participations_with_country
from grantlake.plans.lake import TableProvider
from grantlake.sources.scratch import materialize


def country_collaboration(tables: TableProvider) -> DataFrame:
    """Return the shared project count and Jaccard similarity for each pair of countries.

    Each project is reduced to its set of countries, regardless of its number of participants.
    Projects with the same set are aggregated before the set is exploded into pairs.
    """
    country_sets = materialize(
        participations_with_country(tables)
        .groupBy("project_id")
        .agg(sort_array(collect_set("country_key")).alias("countries"))
        .groupBy("countries")
        .count()
    )
    exploded = country_sets.select(
        "*", posexplode("countries").alias("at", "country_a")
    )
    totals = exploded.groupBy("country_a").agg(F.sum("count").alias("with_a"))
    remaining_countries = F.slice("countries", col("at") + 2, size("countries"))
    pairs = (
        exploded.select(
            "country_a", explode(remaining_countries).alias("country_b"), "count"
        )
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("projects"))
    )
    union_count = col("with_a") + col("with_b") - col("projects")
    return (
        pairs.join(totals, "country_a")
        .join(totals.toDF("country_b", "with_b"), "country_b")
        .select(*pairs.columns, (col("projects") / union_count).alias("overlap"))
    )


def organization_partners(links: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each organisation's top partners, ranked by shared project count and then by id."""
    partners = find_top_partners(_memberships(links), top_n)
    return partners.toDF("organisation_id", "rank", "partner_id", "shared_projects")


def organization_network_rank(
    links: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each organisation's centrality in the shared-project network. Scores sum to 1."""
    scores = membership_rank(_memberships(links), iterations, damping)
    return scores.toDF("organisation_id", "projects", "score")


def organization_identity_groups(organizations: DataFrame) -> DataFrame:
    """Resolve organisation ids into entities using connected components over shared VAT numbers.

    VAT numbers are compared case-insensitively on their ASCII letters and digits. Values without
    a digit are treated as placeholders and never match.
    """
    valid_orgs = organizations.dropna(subset="organisation_id")
    normalized_vat = upper(regexp_replace("vat_number", "[^A-Za-z0-9]", ""))
    org_vats = materialize(
        valid_orgs.select("organisation_id", normalized_vat.alias("vat")).distinct()
    )

    # Linking each id to the minimum id for its VAT number gives the same components as all pairs.
    valid_vats = org_vats.filter(col("vat").rlike("[0-9]"))
    min_ids = valid_vats.groupBy("vat").agg(
        F.min("organisation_id").alias("first_holder")
    )
    components = connected_components(
        lookup_join(valid_vats, min_ids, "vat").drop("vat")
    )

    groups = components.toDF("organisation_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = (
        org_vats.select("organisation_id")
        .distinct()
        .join(groups, "organisation_id", "left")
        .withColumn("group_id", coalesce("group_id", "organisation_id"))
    )
    return lookup_join(members, group_sizes, "group_id", "left").select(
        *groups.columns, coalesce("group_size", lit(1)).alias("group_size")
    )


def _memberships(links: DataFrame) -> DataFrame:
    return (
        links.select("project_id", "organisation_id")
        .dropna()
        .distinct()
        .toDF("group", "member")
    )
