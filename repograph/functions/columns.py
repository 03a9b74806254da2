"""Column expressions shared by the jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the keys under which the network store files each kind of network.
REPO_NETWORK_KEY_PREFIX = "RepoService_RepoNetwork_"
DEVELOPER_NETWORK_KEY_PREFIX = "RepoService_DeveloperNetwork_"

# Text reported for a requested network that has no neighbours.
NO_DATA_ERROR = "No valid data"

REPO = "repo"
DEVELOPER = "developer"
STATUS = "status"


def seed_name(owner: Column | str, repo: Column | str) -> Column:
    """``owner/repo``, the name a repository is looked up by.  Null if either part is null."""
    return F.concat(F.col(owner) if isinstance(owner, str) else owner, F.lit("/"),
                    F.col(repo) if isinstance(repo, str) else repo)


def network_key(kind: Column | str, center: Column | str) -> Column:
    """Store key of the network of ``kind`` ('repo' or 'developer') around ``center``."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    center = F.col(center) if isinstance(center, str) else center
    prefix = (
        F.when(kind == F.lit(REPO), F.lit(REPO_NETWORK_KEY_PREFIX))
        .when(kind == F.lit(DEVELOPER), F.lit(DEVELOPER_NETWORK_KEY_PREFIX))
    )
    return F.concat(prefix, center)


def legacy_name_guard(name: Column | str, rank: Column | str) -> Column:
    """True where a ranked neighbour may emit induced edges under the legacy rule.

    The legacy repo-network service compared a neighbour's rank with the length
    of its quoted *name* instead of the length of the list, so a neighbour only
    emits induced edges while ``rank <= length(name) + 1``.
    """
    name = F.col(name) if isinstance(name, str) else name
    rank = F.col(rank) if isinstance(rank, str) else rank
    return rank <= F.length(name) + F.lit(1)


def edge_share(weight: Column | str, out_weight: Column | str) -> Column:
    """``weight / out_weight`` with IEEE semantics for a zero denominator.

    Spark's ANSI division raises on zero and the legacy one returns null; the
    ranking keeps IEEE results instead: 0/0 is NaN and w/0 is +-infinity, which
    then spread through later rounds.
    """
    weight = F.col(weight) if isinstance(weight, str) else weight
    out_weight = F.col(out_weight) if isinstance(out_weight, str) else out_weight
    return F.when(out_weight == F.lit(0.0), weight * F.lit(float("inf"))).otherwise(weight / out_weight)


def nan_to_null(value: Column | str) -> Column:
    """Null where ``value`` is NaN; JSON has no NaN."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)
