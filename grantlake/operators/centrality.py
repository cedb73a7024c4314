"""PageRank over members that are linked through the groups they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from grantlake.operators.joins import ROWS_PER_SALT, lookup_join
from grantlake.sources.scratch import materialize, materialize_and_count

# Iterations per query plan. Within a plan, memberships are shuffled only once per direction.
ITERATIONS_PER_PLAN = 5


def membership_rank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return each ``member`` with its group count (``groups``) and PageRank ``score``.

    ``memberships`` must contain distinct ``group`` and ``member`` pairs. Each iteration distributes
    scores evenly from members to their groups, then from groups back to their members. Propagating
    through groups avoids enumerating member pairs. Scores sum to 1.
    """
    memberships = materialize(memberships)
    members, n_members = materialize_and_count(_index_nodes(memberships, "member"))
    groups = materialize(_index_nodes(memberships, "group"))
    edges = lookup_join(memberships, members, "member")
    edges = lookup_join(edges, groups, "group", spread_by=memberships.columns)
    edges = materialize(edges.drop("member", "group"))

    def propagate(scores: DataFrame, source: str, target: str) -> DataFrame:
        """Split each source's score across its edges, salting high-degree sources to avoid skew."""
        degree = col(f"{source}_degree")
        n_salts = ceil(degree / rows_per_salt)
        all_salts = explode(sequence(lit(0), n_salts - 1)).alias("salt")
        contributions = scores.select(
            f"{source}_id", (col("score") / degree).alias("share"), all_salts
        )
        return (
            edges.withColumn("salt", pmod(xxhash64(f"{target}_id"), n_salts))
            .join(contributions.hint("shuffle_hash"), [f"{source}_id", "salt"])
            .groupBy(f"{target}_id", f"{target}_degree")
            .agg(F.sum("share").alias("score"))
        )

    uniform_score = 1 / max(n_members, 1)
    scores = members.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        propagated = propagate(propagate(scores, "member", "group"), "group", "member")
        scores = propagated.withColumn(
            "score", (1 - damping) * uniform_score + damping * col("score")
        )
    member_scores = members.join(scores.select("member_id", "score"), "member_id")
    return member_scores.select("member", col("member_degree").alias("groups"), "score")


def _index_nodes(memberships: DataFrame, node_col: str) -> DataFrame:
    """Return members or groups with their degree and a numeric id, which joins faster than text."""
    degrees = memberships.groupBy(node_col).agg(count("*").alias(f"{node_col}_degree"))
    return degrees.withColumn(f"{node_col}_id", monotonically_increasing_id())
