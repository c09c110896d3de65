"""Generic DataFrame operators: order-aware deduplication, size-checked lookups, ranks."""

from tripyard.operators.ordering import first_per_key, last_value_per_key, order_key
from tripyard.operators.lookup import (
    BROADCAST_ROW_LIMIT, SmallTable, checkpoint_folder, materialize, sized_broadcast,
)
from tripyard.operators.ranking import dense_rank_by, rank_by, top_ranked

__all__ = [
    "first_per_key", "last_value_per_key", "order_key",
    "BROADCAST_ROW_LIMIT", "SmallTable", "checkpoint_folder", "materialize", "sized_broadcast",
    "dense_rank_by", "rank_by", "top_ranked",
]
