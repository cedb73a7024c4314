"""Funding reports. Each organisation is counted once, regardless of its spelling variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from grantlake.functions.text import country_key
from grantlake.operators.columns import LINE_NO
from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import top_k_per_group
from grantlake.plans.gold import (
    PROGRAMS,
    TOPICS,
    distinct_participations,
    with_project_year,
)
from grantlake.plans.lake import TableProvider
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.scratch import materialize

# 2**14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def canonicalize_organizations(organizations: DataFrame, order_by: str) -> DataFrame:
    """Return each organisation with its first variant's name and country, and its variant count."""
    return (
        organizations.dropna(subset="organisation_id")
        .groupBy("organisation_id")
        .agg(
            F.min(struct(order_by, "name", "country")).alias("first"),
            count("*").alias("spellings"),
        )
        .select(
            "organisation_id",
            f"first.{order_by}",
            "first.name",
            country_key(col("first.country")).alias("country_key"),
            "spellings",
        )
    )


def participations_with_country(tables: TableProvider) -> DataFrame:
    """Return participations with the ``country_key`` of their organisation's first variant."""
    participations = distinct_participations(tables["organizations_project"])
    organizations = canonicalize_organizations(tables["organizations_info"], LINE_NO)
    country_lookup = materialize(organizations.select("organisation_id", "country_key"))
    return lookup_join(
        participations,
        country_lookup,
        "organisation_id",
        spread_by=participations.columns,
    )


def fact_funding_once(tables: TableProvider) -> DataFrame:
    """Build the funding fact with only each organisation's first key, so it is safe to sum."""
    participations = distinct_participations(tables["organizations_project"])
    organizations = materialize(
        canonicalize_organizations(tables["dim_organization"], "org_sk")
    )
    facts = with_project_year(
        participations, tables["dim_project"], spread_by=participations.columns
    )
    return lookup_join(
        facts, organizations, "organisation_id", spread_by=participations.columns
    ).select(
        "project_id",
        "org_sk",
        "organisation_id",
        "name",
        "country_key",
        "spellings",
        *participations.drop("project_id", "organisation_id").columns,
        "year",
    )


def reconcile_budgets(tables: TableProvider) -> DataFrame:
    """Compare each project's maximum EC contribution with the sum of its participants' grants."""
    allocations = (
        distinct_participations(tables["organizations_project"])
        .groupBy("project_id")
        .agg(
            count_distinct("organisation_id").alias("organisations"),
            count_if(col("ec_contribution").isNull()).alias("unknown_amounts"),
            F.sum("ec_contribution").alias("allocated"),
        )
    )
    difference = col("difference")
    budget_status = (
        when(difference.isNull(), "unknown")
        .when(difference > 0, "over")
        .when(difference < 0, "under")
        .otherwise("match")
    )
    return (
        _projects_with_id(tables, "ec_max_contribution")
        .join(allocations, "project_id", "left")
        .fillna(0, ["organisations", "unknown_amounts"])
        .withColumn(
            "difference", F.round(col("allocated") - col("ec_max_contribution"), 2)
        )
        .withColumn("verdict", budget_status)
    )


def funding_by_country_year(tables: TableProvider) -> DataFrame:
    """Total funding, projects and organisations by participant country and year, with subtotals."""
    participations = participations_with_country(tables)
    key_cols = participations.drop("country_key").columns
    facts = with_project_year(participations, tables["dim_project"], spread_by=key_cols)

    # A cube with two distinct counts would expand every row twelve times. Unpivoting projects and
    # organisations into members and pre-aggregating per member leaves one count and far fewer rows.
    null_amount = lit(None).cast("double")
    project_values = (lit(True), "project_id", "ec_contribution", "net_ec_contribution")
    organization_values = (lit(False), "organisation_id", null_amount, null_amount)
    stack_expr = stack(lit(2), *project_values, *organization_values)
    sums = [F.sum(name).alias(name) for name in ("funding", "net_funding")]
    level = lit(["country_year", "country", "year", "total"])[grouping_id().cast("int")]
    group_cols, key_cols = ["country_key", "year"], ["is_project", "member"]
    grouping_sets = [group_cols, group_cols[:1], group_cols[1:], []]
    member_totals = (
        facts.select(*group_cols, stack_expr.alias(*key_cols, "funding", "net_funding"))
        .groupBy(*key_cols, *group_cols)
        .agg(*sums)
        .groupingSets(
            [key_cols + columns for columns in grouping_sets], *key_cols, *group_cols
        )
        .agg(level.alias("level"), *sums)
    )
    grand_total_placeholder = create_local_dataframe(
        facts.sparkSession, [("total",)], "level string"
    )
    return (
        member_totals.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(
            count_if("is_project").alias("projects"),
            count_if(~col("is_project")).alias("organisations"),
            *sums,
        )
    )


def funding_by_program(tables: TableProvider) -> DataFrame:
    """Sum grants by programme and year, in full and split evenly among a project's programmes."""
    codes = PROGRAMS.project_codes(tables["legalBasis"])
    code_counts = codes.groupBy("project_id").agg(count("*").alias("codes"))
    return (
        _project_grants(tables)
        .join(code_counts, "project_id", "left")
        .join(codes, "project_id", "left")
        .groupBy("program_code", "year")
        .agg(
            count("*").alias("projects"),
            F.sum("grant").alias("funding"),
            F.sum(col("grant") / coalesce("codes", lit(1))).alias("funding_share"),
        )
    )


def topic_funding_trend(tables: TableProvider) -> DataFrame:
    """Aggregate projects and grants by topic and year, with prior-year and cumulative funding."""
    grants = _project_grants(tables).dropna(subset="year")
    topic_window = Window.partitionBy("topic_code").orderBy("year")
    return (
        lookup_join(TOPICS.project_codes(tables["topics"]), grants, "project_id")
        .groupBy("topic_code", "year")
        .agg(count("*").alias("projects"), F.sum("grant").alias("funding"))
        .withColumn(
            "previous_funding", first("funding").over(topic_window.rangeBetween(-1, -1))
        )
        .withColumn("cumulative_funding", F.sum("funding").over(topic_window))
    )


def top_organizations(tables: TableProvider, per_country: int = 10) -> DataFrame:
    """Return each country's top organisations by funding, with their share of its total."""
    org_funding = materialize(
        distinct_participations(tables["organizations_project"])
        .groupBy("organisation_id")
        .agg(
            count_distinct("project_id").alias("projects"),
            F.round(_sum_or_zero("ec_contribution"), 2).alias("funding"),
        )
        .join(
            canonicalize_organizations(tables["organizations_info"], LINE_NO),
            "organisation_id",
        )
        .dropna(subset="country_key")
    )
    totals = org_funding.groupBy("country_key").agg(
        F.round(F.sum("funding"), 2).alias("total")
    )
    top_orgs = top_k_per_group(
        org_funding, ["country_key"], [desc("funding"), "organisation_id"], per_country
    )
    return top_orgs.join(totals, "country_key").select(
        "country_key",
        "rank",
        "organisation_id",
        "name",
        "projects",
        "funding",
        try_divide("funding", "total").alias("share"),
    )


def build_participant_sketches(tables: TableProvider) -> DataFrame:
    """Build a HyperLogLog sketch of the organisations in each programme and year."""
    participants = (
        tables["organizations_project"].select("project_id", "organisation_id").dropna()
    )
    programs = PROGRAMS.project_codes(tables["legalBasis"]).join(
        _projects_with_id(tables, "year").dropna(), "project_id"
    )
    # Hash the ids first because the sketch ignores the empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("organisation_id"), SKETCH_BITS)
    return (
        lookup_join(participants.distinct(), programs, "project_id")
        .groupBy("program_code", "year")
        .agg(sketch.alias("sketch"))
    )


def estimate_participants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct organisations per programme and year; a null year covers all years."""
    grouping_sets = [["program_code", "year"], ["program_code"]]
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        estimate.alias("organisations")
    )


def contribution_quantiles(tables: TableProvider) -> DataFrame:
    """Compute the approximate median and upper percentiles of participants' grants by country."""
    quantiles = percentile_approx(
        "ec_contribution", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return (
        participations_with_country(tables)
        .dropna(subset="ec_contribution")
        .groupBy("country_key")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select("country_key", "n", *quantile_cols)
    )


def _project_grants(tables: TableProvider) -> DataFrame:
    """Return each project's year and the sum of its participants' grants, defaulting to 0."""
    grants = (
        distinct_participations(tables["organizations_project"])
        .groupBy("project_id")
        .agg(F.sum("ec_contribution").alias("grant"))
    )
    return (
        _projects_with_id(tables, "year")
        .join(grants, "project_id", "left")
        .fillna({"grant": 0.0})
    )


def _projects_with_id(tables: TableProvider, *columns: str) -> DataFrame:
    return (
        tables["dim_project"].dropna(subset="project_id").select("project_id", *columns)
    )


def _sum_or_zero(amount_col: str) -> Column:
    return coalesce(F.sum(amount_col), lit(0.0))
