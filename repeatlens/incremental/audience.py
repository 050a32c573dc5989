"""The persisted at-risk audience consumed by marketing tools."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.schemas import AUDIENCE, CUSTOMER_KEY, PROBA
from repeatlens.sources.bucketed import KeyedTable
from repeatlens.sources.scratch import materialize

_MOVEMENT_SQL = "CASE WHEN earlier IS NULL THEN 'entered' WHEN current IS NULL THEN 'left' ELSE 'stayed' END AS movement"


class Audience:
    """A table with one row per at-risk customer, holding the spend and probability that qualified them."""

    def __init__(self, spark: SparkSession, path: str):
        self._members = KeyedTable(spark, path, AUDIENCE, CUSTOMER_KEY)

    def read(self) -> DataFrame:
        """Return the current audience members."""
        return self._members.read()

    def refresh(self, segment: DataFrame) -> DataFrame:
        """Sync the audience to ``segment`` with upserts and deletes, and return who entered, stayed or left.

        Only changed rows are written. The write is skipped if nothing changed.
        """
        previous, current = (
            members.selectExpr(
                CUSTOMER_KEY,
                f"true AS {side}",
                f"clv_target AS {side}_clv",
                f"{PROBA} AS {side}_proba",
            )
            for side, members in (("earlier", self.read()), ("current", segment))
        )
        movements = materialize(
            previous.join(current, CUSTOMER_KEY, "full").selectExpr(
                CUSTOMER_KEY,
                _MOVEMENT_SQL,
                "earlier_clv",
                "earlier_proba",
                "current_clv",
                "current_proba",
            )
        )
        changes = movements.filter(
            "movement != 'stayed' OR NOT (earlier_clv <=> current_clv AND earlier_proba <=> current_proba)"
        )
        if not changes.isEmpty():
            upserts = changes.filter("movement != 'left'")
            self._members.upsert(
                upserts.selectExpr(
                    CUSTOMER_KEY,
                    "current_clv AS clv_target",
                    f"current_proba AS {PROBA}",
                ),
                deleted=changes.filter("movement = 'left'"),
            )
        return movements
