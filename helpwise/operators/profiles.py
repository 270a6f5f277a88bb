"""Current visitor profiles from versioned profile rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["uid", "signup_at", "plan", "country", "locale", "updated_at"]


def current_profiles(site_users: DataFrame) -> DataFrame:
    """The row with the greatest ``updated_at`` per uid.

    ``max`` over a struct led by ``updated_at`` is computed partially on each
    task, so a visitor with many versions never gathers them in one place.
    """
    latest = F.max(F.struct("updated_at", *[c for c in PROFILE_COLUMNS if c != "updated_at"]))
    return site_users.groupBy("uid").agg(latest.alias("_p")).select(
        *[F.col(f"_p.{c}").alias(c) if c != "uid" else F.col("uid") for c in PROFILE_COLUMNS]
    )
